"""Queries that ingest a snapshot's XML dumps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipgrove import tables
from zipgrove.jobs import directories, settlements
from zipgrove.jobs.importing import QUARANTINE, Mode, check_dump, import_dump
from zipgrove.jobs.portions import BalancedImport, BatchedImport
from zipgrove.operators.aggregates import union_with_label
from zipgrove.plans.directories import with_house_counts
from zipgrove.queries.snapshot import (
    POST_DELTA_DATE,
    FIRST_SHARD_REGIONS,
    FULL_DUMP_NAME,
    REPORTING_DATE,
    open_snapshot,
    unpacked_dumps,
)
from zipgrove.registry import Registry
from zipgrove.sources.dump import (
    Dump,
    extract_dump_date,
    list_dump_folders,
    list_dump_files,
)
from zipgrove.sources.dump_writer import unpack_files
from zipgrove.sources.warehouse import collect_partition_values
from zipgrove.staging import run_concurrently, create_scratch_folder, stage

# Together with FIRST_SHARD_REGIONS, these shards cover every two-digit region folder.
LATER_SHARDS = (range(19, 29), range(29, 39), [0, *range(39, 100)])


def dump_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every dump file with its size, target table and whether it is truncated."""
    with unpacked_dumps(Registry.from_parquet(spark, folder)) as root:
        return stage(list_dump_files(root))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records that fail type validation in any dump and list the invalid attributes."""
    registry, warehouse = open_snapshot(spark, folder)
    with unpacked_dumps(registry) as root:
        checks = [
            partial(check_dump, Dump(dump_dir), warehouse)
            for dump_dir in list_dump_folders(root)
        ]
        run_concurrently(spark, *checks)
    return warehouse.read(QUARANTINE).drop("load_id", "record")


def import_full_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Load all sixteen tables from the full dump.

    Returns file and row counts per table and region folder.
    """
    registry, warehouse = open_snapshot(spark, folder)
    with unpacked_dumps(registry, tables.DUMP_TABLES) as root:
        return import_dump(Dump(root / FULL_DUMP_NAME), warehouse)


def import_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ten dictionary tables from the full dump and return the union of their rows."""
    registry, warehouse = open_snapshot(spark, folder)
    with unpacked_dumps(registry, tables.DICTIONARIES) as root:
        import_dump(Dump(root / FULL_DUMP_NAME, tables.DICTIONARIES), warehouse)
    dfs_by_table = {table.name: warehouse.read(table) for table in tables.DICTIONARIES}
    text_cols = ["name", "shortname", "code", "descr"]
    date_cols = ["updatedate", "startdate", "enddate"]
    union_df = union_with_label(dfs_by_table, "dictionary", pad=True)
    return union_df.select(
        "dictionary", "id", "level", *text_cols, *date_cols, "isactive"
    )


def import_region_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Load four region shards into shared tables concurrently and return the address objects.

    Each shard loads its regions of every regional table except houses. Only the first shard
    loads the dictionary tables.
    """
    registry, warehouse = open_snapshot(spark, folder)
    regional_tables = [
        table for table in tables.REGIONAL_TABLES if table is not tables.HOUSES
    ]
    with unpacked_dumps(registry, tables.DUMP_TABLES) as root:
        shards = [
            Dump(
                root / FULL_DUMP_NAME,
                [*regional_tables, *tables.DICTIONARIES],
                FIRST_SHARD_REGIONS,
            )
        ]
        shards += [
            Dump(root / FULL_DUMP_NAME, regional_tables, regions)
            for regions in LATER_SHARDS
        ]
        run_concurrently(
            spark, *[partial(import_dump, shard, warehouse) for shard in shards]
        )
    return warehouse.read(tables.ADDRESSOBJECTS)


def import_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the houses table from the snapshot, then truncate and reload it from the full dump."""
    registry, warehouse = open_snapshot(spark, folder)
    warehouse.append(tables.HOUSES, registry.houses)
    warehouse.truncate(tables.HOUSES)
    with unpacked_dumps(registry, [tables.HOUSES]) as root:
        import_dump(Dump(root / FULL_DUMP_NAME, [tables.HOUSES]), warehouse)
    return warehouse.read(tables.HOUSES)


def import_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Load house attributes in three batches, stopping after the first and then resuming."""
    registry, warehouse = open_snapshot(spark, folder)
    with unpacked_dumps(registry, [tables.HOUSES_PARAMS]) as root:
        dump = Dump(root / FULL_DUMP_NAME, [tables.HOUSES_PARAMS])
        BatchedImport(dump, warehouse, portions=3).run(stop_after=1)
        BatchedImport(dump, warehouse, portions=3).run()
    return warehouse.read(tables.HOUSES_PARAMS)


def import_even_portions(
    spark: SparkSession, folder: str, portions: int = 7
) -> DataFrame:
    """Load the full dump in size-balanced batches and return each file's batch and row count."""
    registry, warehouse = open_snapshot(spark, folder)
    with unpacked_dumps(registry, tables.DUMP_TABLES) as root:
        job = BalancedImport(Dump(root / FULL_DUMP_NAME), warehouse, portions)
        job.run()
    return job.files()


def import_delta_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full dump, upsert each delta and return the rows with their source dump date."""
    registry, warehouse = open_snapshot(spark, folder)
    with unpacked_dumps(registry) as root:
        for dump_dir in list_dump_folders(root):
            import_dump(Dump(dump_dir, tables.REGIONAL_TABLES), warehouse, Mode.CHECKED)
    columns = ["region", "id", "objectid", "updatedate", "enddate", "dump_date"]
    dfs_by_table = {
        table.name: warehouse.read(table).select(columns)
        for table in tables.REGIONAL_TABLES
    }
    return union_with_label(dfs_by_table)


def dump_to_settlement_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each settlement's zip code and classifier codes from the raw full dump."""
    registry, warehouse = open_snapshot(spark, folder)
    with unpacked_dumps(registry, settlements.RECIPE_TABLES) as root:
        settlements_df = settlements.dump_to_settlements(
            root / FULL_DUMP_NAME, warehouse, REPORTING_DATE
        )
    return settlements_df.select(
        *settlements.SETTLEMENT_ZIPS.columns, "okato", "oktmo", "kladr"
    )


def dump_to_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four directory tables from the raw full dump.

    Returns the house list and house count for each street.
    """
    registry, warehouse = open_snapshot(spark, folder)
    with unpacked_dumps(registry, directories.RECIPE_TABLES) as root:
        cities_df = registry.city_indexes
        directories.dump_to_directories(
            root / FULL_DUMP_NAME, cities_df, warehouse, day=REPORTING_DATE
        )
    house_lists_df = warehouse.read(directories.HOUSES_BY_STREET)
    return with_house_counts(
        house_lists_df, warehouse.read(directories.HOUSE_DIRECTORY)
    )


def update_from_delta_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build the settlement export from the full dump, then update it for each delta.

    Every delta is unpacked into the same landing folder. `changed_on` is the date of the
    latest dump that inserted or updated the row.
    """
    registry, warehouse = open_snapshot(spark, folder)
    with unpacked_dumps(registry, tables.REGIONAL_TABLES) as root:
        settlements.update_from_folder(
            root / FULL_DUMP_NAME, warehouse, POST_DELTA_DATE
        )

    path = F.col("path")
    deltas_df = registry.read(tables.DUMP_FILES).filter(path.startswith("delta_"))
    landing_dir = create_scratch_folder(spark) / "delta_xml"
    for dump_date in collect_partition_values(
        deltas_df.select(extract_dump_date(path).alias("day")).dropna(), "day"
    ):
        prefix = f"delta_{dump_date:%Y%m%d}/"
        files_df = deltas_df.filter(path.startswith(prefix))
        unpack_files(
            files_df.withColumn("path", F.substr(path, F.lit(len(prefix) + 1))),
            landing_dir.make(),
        )
        settlements.update_from_folder(
            landing_dir, warehouse, POST_DELTA_DATE, dump_date
        )
        landing_dir.discard()
    return warehouse.read(settlements.SETTLEMENT_EXPORT)
