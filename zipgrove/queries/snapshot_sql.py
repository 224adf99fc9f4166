"""SQL fragments shared across queries. Each function returns a parenthesized subquery."""

from __future__ import annotations

from datetime import date

from zipgrove.queries.snapshot import REPORTING_DATE


def valid_on_sql(table: str, day: date = REPORTING_DATE) -> str:
    return f"(FROM {table} WHERE DATE '{day}' BETWEEN startdate AND enddate)"


def active(table: str) -> str:
    return f"(FROM {table} WHERE isactive = 1)"


def latest_active_sql(table: str) -> str:
    return f"""(
        FROM {active(table)}
        QUALIFY row_number() OVER (PARTITION BY region, objectid ORDER BY id DESC) = 1
    )"""


def all_zips_sql(
    params_table: str = "houses_params", day: date = REPORTING_DATE
) -> str:
    return f"""(
        SELECT region, objectid, value AS zip_code FROM {valid_on_sql(params_table, day)} WHERE typeid = 5
    )"""


def min_zips_sql(
    params_table: str = "houses_params", day: date = REPORTING_DATE
) -> str:
    return f"""(
        SELECT region, objectid, min(zip_code) AS zip_code
        FROM {all_zips_sql(params_table, day)} WHERE zip_code IS NOT NULL GROUP BY ALL
    )"""


def attribute_sql(params_table: str, typeid: int, alias: str) -> str:
    return f"""(
        SELECT region, objectid, value AS {alias} FROM {valid_on_sql(params_table)} WHERE typeid = {typeid}
        QUALIFY row_number() OVER (
            PARTITION BY region, objectid ORDER BY startdate DESC, id DESC
        ) = 1
    )"""


def apply_deltas_sql(table: str) -> str:
    """Build SQL for a table with its change log upserted, keeping each delta row's dump_date."""
    return f"""(
        SELECT * EXCLUDE (delivery_id, received_at)
        FROM (FROM {table} UNION ALL BY NAME FROM {table}_delta)
        QUALIFY row_number() OVER (
            PARTITION BY region, id
            ORDER BY dump_date DESC NULLS LAST, updatedate DESC NULLS LAST, delivery_id DESC
        ) = 1
    )"""


def union_tables_sql(*tables: str) -> str:
    selects = [f"SELECT '{table}' AS table_name, * FROM {table}" for table in tables]
    return f"({' UNION ALL BY NAME '.join(selects)})"
