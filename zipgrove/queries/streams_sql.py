"""SQL for the expected output of the streaming jobs after all input has been processed."""

from __future__ import annotations

from zipgrove.queries.imports_sql import IMPORT_DELTA_DUMPS
from zipgrove.queries.settlements_sql import min_zip_rollup_sql
from zipgrove.queries.snapshot import POST_DELTA_DATE, FULL_DUMP_NAME
from zipgrove.queries.snapshot_sql import apply_deltas_sql, all_zips_sql, min_zips_sql

STREAM_DUMP_IMPORT = f"""
    SELECT table_name, region, count(*) AS rows_stored,
        count(*) FILTER (strftime(dump_date, 'full_%Y%m%d') != '{FULL_DUMP_NAME}') AS rows_from_deltas,
        max(updatedate) AS last_update
    FROM ({IMPORT_DELTA_DUMPS}) GROUP BY ALL
"""

STREAM_UPSERT_EDGES = f"SELECT * FROM {apply_deltas_sql('adm_hierarchy')}"

STREAM_DROP_RESENDS = """
    SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM houses_params_delta
"""

STREAM_EDGE_ZIP_MATCH = """
    SELECT e.delivery_id AS edge_delivery_id, z.delivery_id AS zip_delivery_id, region, objectid,
        dump_date, parentobjid, value AS zip_code,
        make_timestamp(epoch_us(greatest(e.received_at, z.received_at))) AS matched_at
    FROM adm_hierarchy_delta e JOIN houses_params_delta z USING (region, objectid, dump_date)
    WHERE isactive = 1 AND typeid = 5
      AND abs(epoch_us(e.received_at) - epoch_us(z.received_at)) <= 48 * 3600e6
"""

_ARRIVALS = (
    "(SELECT *, make_timestamp(epoch_us(received_at)) AS utc FROM houses_params_delta)"
)

STREAM_HOURLY_LOAD = f"""
    SELECT region, date_trunc('hour', utc) AS hour_start, count(*) AS deliveries,
        count(*) FILTER (typeid = 5) AS zip_rows,
        count(*) FILTER (utc::DATE > dump_date) AS late_rows,
        max(utc::DATE - dump_date) AS max_delay_days
    FROM {_ARRIVALS} GROUP BY ALL
"""

STREAM_LOAD_SESSIONS = f"""
    WITH paused AS (
        SELECT *, utc - lag(utc) OVER (PARTITION BY region ORDER BY utc) AS pause FROM {_ARRIVALS}
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY region ORDER BY utc) AS run
        FROM paused
    )
    SELECT region, min(utc) AS first_at, max(utc) AS last_at, count(*) AS deliveries,
        min(dump_date) AS oldest_dump, max(dump_date) AS newest_dump
    FROM numbered GROUP BY region, run
"""

STREAM_ZIP_CHANGES = f"""
    SELECT region, objectid, o.zip_code AS old_zip, n.zip_code AS new_zip
    FROM {min_zips_sql("houses_params", POST_DELTA_DATE)} o
    FULL JOIN {min_zips_sql(apply_deltas_sql("houses_params"), POST_DELTA_DATE)} n
    USING (region, objectid)
    WHERE old_zip IS DISTINCT FROM new_zip
"""

STREAM_SETTLEMENT_ZIPS = f"""
    SELECT region, objectid, zip_code
    FROM ({min_zip_rollup_sql(all_zips_sql(apply_deltas_sql("houses_params"), POST_DELTA_DATE))})
"""
