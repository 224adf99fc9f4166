"""Helpers for snapshots: directories with one ``<table>.parquet`` per registry table.

A snapshot contains the loaded full dump of 2024-10-29, the change logs for the following month,
a user-supplied city list, and raw dumps stored in the ``dump_files`` table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from zipgrove.registry import Registry
from zipgrove.sources.dump_writer import unpack_files
from zipgrove.sources.files import Location
from zipgrove.sources.warehouse import Warehouse
from zipgrove.staging import create_scratch_folder
from zipgrove.tables import DUMP_FILES, DumpTable

FULL_DUMP_NAME = "full_20241029"

# As-of dates: the day after the full dump, the day after the last delta, and a historical date.
REPORTING_DATE = date(2024, 10, 30)
POST_DELTA_DATE = date(2024, 11, 30)
HISTORICAL_DATE = date(2019, 12, 31)

# Jobs that are sharded by region process these regions first.
FIRST_SHARD_REGIONS = list(range(1, 19))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark))


def open_snapshot(spark: SparkSession, folder: str) -> tuple[Registry, Warehouse]:
    """Return a registry of the snapshot's tables and an empty warehouse for derived tables."""
    return Registry.from_parquet(spark, folder), create_scratch_warehouse(spark)


@contextmanager
def unpacked_dumps(
    registry: Registry, of_full_dump: Sequence[DumpTable] | None = None
) -> Iterator[Location]:
    """Extract a snapshot's raw dumps to a directory on shared storage that is deleted on exit.

    If `of_full_dump` is given, extract only the full dump files matching those tables' prefixes.
    """
    files_df = registry.read(DUMP_FILES)
    if of_full_dump is not None:
        prefix_pattern = "|".join(table.prefix for table in of_full_dump)
        path = F.col("path")
        files_df = files_df.filter(
            path.startswith(f"{FULL_DUMP_NAME}/") & path.rlike(f"/({prefix_pattern})_")
        )
    dump_root = create_scratch_folder(files_df.sparkSession)
    try:
        (dump_root / FULL_DUMP_NAME).ensure()
        unpack_files(files_df, dump_root)
        yield dump_root
    finally:
        dump_root.discard()
