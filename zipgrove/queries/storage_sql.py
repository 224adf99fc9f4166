"""SQL for the storage queries."""

from __future__ import annotations

from zipgrove.queries.snapshot import HISTORICAL_DATE, REPORTING_DATE
from zipgrove.queries.snapshot_sql import (
    apply_deltas_sql,
    all_zips_sql,
    union_tables_sql,
)
from zipgrove.tables import REGIONAL_TABLES

INSTALL_STORAGE = """
    SELECT table_name, column_count::BIGINT AS column_count, partitions::BIGINT AS partition_count,
        CASE table_name
            WHEN 'housetypes' THEN (SELECT count(*) FROM housetypes)
            WHEN 'addressobjects'
                THEN (SELECT count(*) FROM addressobjects WHERE region BETWEEN 1 AND 99)
            ELSE 0 END AS row_count
    FROM (VALUES
        ('addressobjects', 16, 99), ('addr_obj_params', 10, 99), ('houses', 19, 99),
        ('houses_params', 10, 99), ('adm_hierarchy', 18, 99), ('mun_hierarchy', 13, 99),
        ('housetypes', 8, 0), ('addhousetypes', 8, 0), ('apartmenttypes', 8, 0),
        ('operationtypes', 8, 0), ('roomtypes', 8, 0), ('addressobjecttypes', 9, 0),
        ('paramtypes', 8, 0), ('objectlevels', 7, 0), ('ndockinds', 2, 0), ('ndoctypes', 4, 0)
    ) installed(table_name, column_count, partitions)
"""

CLUSTER_REGISTRY_TABLES = f"""
    SELECT table_name, region, count(*) AS row_count, count(DISTINCT objectid) AS objects,
        min(objectid) AS min_objectid, max(objectid) AS max_objectid
    FROM {union_tables_sql(*[table.name for table in REGIONAL_TABLES])} GROUP BY ALL
"""

APPEND_UNCHECKED = f"""
    SELECT region, count(*) - count(delivery_id) AS rows_before,
        count(delivery_id) AS rows_appended, count(*) AS rows_after,
        count(DISTINCT id) FILTER (copies > 1) AS repeated_ids
    FROM (
        SELECT *, count(*) OVER (PARTITION BY region, id) AS copies
        FROM {union_tables_sql("houses_params", "houses_params_delta")}
    ) GROUP BY region
"""

UPSERT_HOUSE_PARAMS = (
    f"SELECT * EXCLUDE (dump_date) FROM {apply_deltas_sql('houses_params')}"
)

_CONTENT_JSON = """
    to_json((objectid, changeid, changeidend, typeid, value, updatedate, startdate, enddate))
"""
DELTA_CHANGE_SUMMARY = f"""
    WITH ranked AS (
        SELECT region, id, dump_date, {_CONTENT_JSON} AS content, row_number() OVER (
            PARTITION BY region, id, dump_date ORDER BY updatedate DESC NULLS LAST, delivery_id DESC
        ) = 1 AS wins FROM houses_params_delta
        UNION ALL
        SELECT DISTINCT region, id, NULL::DATE, {_CONTENT_JSON}, true FROM houses_params
    ), compared AS (
        SELECT *, lag(content) OVER (PARTITION BY region, id, wins ORDER BY dump_date NULLS FIRST)
            AS previous
        FROM ranked
    )
    SELECT dump_date, region, count(*) AS deliveries,
        count(*) FILTER (wins AND previous IS NULL) AS inserted,
        count(*) FILTER (wins AND previous != content) AS updated,
        count(*) FILTER (wins AND previous = content) AS unchanged,
        count(*) FILTER (NOT wins) AS superseded
    FROM compared WHERE dump_date IS NOT NULL GROUP BY ALL
"""

RELOAD_REGIONS = f"""
    SELECT region, objectid, min(zip_code) AS value, DATE '{REPORTING_DATE}' AS as_of
    FROM {all_zips_sql()} WHERE region BETWEEN 1 AND 18 GROUP BY ALL
    UNION ALL
    SELECT region, objectid, min(zip_code), DATE '{HISTORICAL_DATE}'
    FROM {all_zips_sql(day=HISTORICAL_DATE)} WHERE region NOT BETWEEN 1 AND 18 GROUP BY ALL
"""

EXPORT_TO_DATABASE = "SELECT * FROM addressobjects"
