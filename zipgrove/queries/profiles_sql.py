"""SQL for the exact profiling queries."""

from __future__ import annotations

from zipgrove.queries.audits_sql import STREET_NAMES
from zipgrove.queries.snapshot import REPORTING_DATE
from zipgrove.queries.snapshot_sql import union_tables_sql
from zipgrove.tables import REGIONAL_TABLES

REGISTRY_SUMMARY = f"""
    SELECT ['region', 'table', NULL, 'all'][grouping(table_name, region) + 1] AS grain,
        table_name, region, count(*) AS row_count,
        count(DISTINCT (table_name, region, id)) AS versions,
        count(DISTINCT (table_name, region, objectid)) AS objects,
        count(DISTINCT (table_name, region, id))
            FILTER (DATE '{REPORTING_DATE}' BETWEEN startdate AND enddate) AS valid_versions,
        max(updatedate) AS last_update
    FROM {union_tables_sql(*[table.name for table in REGIONAL_TABLES])} GROUP BY ROLLUP (table_name, region)
"""

PARAM_SAMPLES = f"""
    SELECT upper(table_name[1]) AS source, region, typeid, min(value) AS value
    FROM {union_tables_sql("houses_params", "addr_obj_params")} WHERE typeid IN (5, 6, 10) GROUP BY ALL
"""

HOUSE_TYPE_PROFILE = """
    SELECT profile, row_number() OVER (
            PARTITION BY profile
            ORDER BY region, housetype NULLS LAST, addtype1 NULLS LAST, addtype2 NULLS LAST
        ) AS row_no, * EXCLUDE (profile)
    FROM (
        SELECT 'combination' AS profile, region, housetype, addtype1, addtype2 FROM houses
        UNION SELECT 'addtype2', NULL, NULL, NULL, addtype2 FROM houses
    )
"""

TOP_STREET_NAMES = f"""
    SELECT region,
        row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, folded) AS rank_no,
        folded AS name, count(*) AS street_count
    FROM {STREET_NAMES} GROUP BY region, folded QUALIFY rank_no <= 10
"""
