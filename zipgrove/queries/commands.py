"""Run individual pipeline steps as CLI commands against a stored registry."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipgrove import cli, tables
from zipgrove.jobs.directories import HOUSE_DIRECTORY, store_house_directory
from zipgrove.jobs.lineage import EDGE_LOOKUP
from zipgrove.jobs.settlements import HOUSE_ZIPS, LOCALITY_ZIPS
from zipgrove.jobs.storage import create_tables
from zipgrove.operators.aggregates import count_rows_by_table
from zipgrove.queries.snapshot import REPORTING_DATE, open_snapshot
from zipgrove.registry import Registry
from zipgrove.staging import run_concurrently, stage

POPULATED_TABLES = (*tables.REGIONAL_TABLES, tables.HOUSETYPES, tables.ADDHOUSETYPES)


def run_steps_on_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load a snapshot, run four commands on it, then truncate all source tables except houses.

    Returns row counts for the sixteen source and four output tables, before and after truncation.
    """
    registry, warehouse = open_snapshot(spark, folder)
    create_tables(warehouse)
    input_tables = [*POPULATED_TABLES, tables.CITY_INDEXES]
    run_concurrently(
        spark, *[partial(warehouse.append, t, registry.read(t)) for t in input_tables]
    )
    store_house_directory(Registry.from_warehouse(warehouse), warehouse, REPORTING_DATE)

    def run_command(command: str, *options: str) -> None:
        cli.execute(
            spark, cli.parse_arguments([command, str(warehouse.location), *options])
        )

    def get_row_counts(column_name: str) -> DataFrame:
        stored_tables = [
            *tables.DUMP_TABLES,
            HOUSE_ZIPS,
            LOCALITY_ZIPS,
            HOUSE_DIRECTORY,
            EDGE_LOOKUP,
        ]
        counts = count_rows_by_table(
            {table.name: warehouse.read(table) for table in stored_tables}
        )
        return stage(counts.withColumnRenamed("row_count", column_name))

    run_command("stage-house-zips", "--day", str(REPORTING_DATE))
    run_command("build-localities", "--day", str(REPORTING_DATE))
    run_command("name-cities")
    run_command("store-edges", f"{folder}/{tables.ADM_HIERARCHY_DELTA.name}.parquet")
    counts_before = get_row_counts("rows_before")
    run_command(
        "empty-tables",
        *[table.name for table in tables.DUMP_TABLES if table is not tables.HOUSES],
    )

    city_name_counts = warehouse.read(HOUSE_DIRECTORY).agg(
        F.lit(HOUSE_DIRECTORY.name).alias("table_name"),
        F.count("city_name").alias("rows_with_city"),
    )
    return counts_before.join(get_row_counts("rows_after"), "table_name").join(
        city_name_counts, "table_name", "left"
    )
