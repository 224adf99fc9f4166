"""Create the registry tables and optimize them after a load."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import REGION_CODES
from zipgrove.operators.aggregates import count_rows, union_with_label
from zipgrove.sources.warehouse import Warehouse
from zipgrove.staging import run_concurrently
from zipgrove.tables import DUMP_TABLES, REGIONAL_TABLES, Table


def create_tables(
    warehouse: Warehouse,
    tables: Sequence[Table] = DUMP_TABLES,
    regions: Iterable[int] = REGION_CODES,
) -> None:
    """Create missing tables and region partitions, preserving existing ones and their data."""
    regions = list(regions)
    for table in tables:
        warehouse.create(table)
        if table.partition and regions:
            warehouse.add_partitions(table, regions)


def describe_tables(
    warehouse: Warehouse, tables: Sequence[Table] = DUMP_TABLES
) -> DataFrame:
    """Return one row per table with table_name, column_count, partition_count and row_count."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        return df.agg(count_rows()).select(
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            F.lit(len(warehouse.partitions(table)))
            .cast("bigint")
            .alias("partition_count"),
            "row_count",
        )

    return union_with_label({table.name: describe_table(table) for table in tables})


def cluster_table(warehouse: Warehouse, table: Table) -> None:
    """Rewrite a table sorted by its lookup keys and refresh its statistics.

    The files within a region then cover disjoint key ranges, so lookups can skip most of them.
    This serves the same purpose for Parquet as a database index.
    """
    warehouse.rewrite(table, lambda df: df)
    warehouse.analyze(table)


def cluster_tables(
    warehouse: Warehouse, tables: Sequence[Table] = REGIONAL_TABLES
) -> None:
    run_concurrently(
        warehouse.spark, *[partial(cluster_table, warehouse, table) for table in tables]
    )


def empty_tables(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Truncate the given tables, preserving their schemas for the next import."""
    run_concurrently(
        warehouse.spark, *[partial(warehouse.truncate, table) for table in set(tables)]
    )
