"""Reference SQL for the query that runs CLI commands."""

from __future__ import annotations

from zipgrove import tables
from zipgrove.queries.commands import POPULATED_TABLES
from zipgrove.queries.directories_sql import HOUSE_DIRECTORY_CITIES
from zipgrove.queries.lookups_sql import OBJECT_EDGE_LOOKUP
from zipgrove.queries.settlements_sql import HOUSE_ZIPS, LOCALITY_ZIPS


def _source(table: tables.Table) -> str:
    count_sql = (
        f"(SELECT count(*) FROM {table.name})" if table in POPULATED_TABLES else "0"
    )
    return f"SELECT '{table.name}', {count_sql}, {count_sql if table is tables.HOUSES else 0}, NULL"


RUN_STEPS_ON_WAREHOUSE = f"""
    SELECT 'house_directory' AS table_name, count(*) AS rows_before, count(*) AS rows_after,
        count(city_name) AS rows_with_city
    FROM ({HOUSE_DIRECTORY_CITIES})
    UNION ALL SELECT 'house_zips', count(*), count(*), NULL FROM ({HOUSE_ZIPS})
    UNION ALL SELECT 'locality_zips', count(*), count(*), NULL FROM ({LOCALITY_ZIPS})
    UNION ALL SELECT 'object_edge_lookup', count(*), count(*), NULL FROM ({OBJECT_EDGE_LOOKUP})
    UNION ALL {" UNION ALL ".join(map(_source, tables.DUMP_TABLES))}
"""
