"""Load XML dumps into the warehouse.

The XML is read and parsed once and staged as Parquet. The target tables, the quarantine table and
the load report are all populated from the staged data.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.operators.aggregates import count_rows, top_row_by_group
from zipgrove.sources.dump import (
    Dump,
    parse_records,
    extract_file_date,
    drop_truncated_file_records,
    get_rejected_rows,
    get_valid_rows,
)
from zipgrove.sources.warehouse import Warehouse, collect_partition_values
from zipgrove.staging import run_concurrently, scratch_scope, stage
from zipgrove.tables import DumpTable, Table

log = logging.getLogger(__name__)

# Both tables are partitioned by load id, so rerunning a load overwrites its entries.
LOADED_FILES = Table(
    "loaded_files",
    "load_id string, path string, table_name string, region bigint, size_bytes bigint, "
    "cut_off boolean, rows_read bigint, rows_loaded bigint",
    partition="load_id",
)
QUARANTINE = Table(
    "quarantine",
    "load_id string, path string, table_name string, raw_id string, raw_objectid string, "
    "bad_attributes string, record string",
    partition="load_id",
)

# Provenance columns added to the target tables in CHECKED and UPDATE modes.
PROVENANCE_DDL = "dump_date date, from_delta boolean"

# Merges deduplicate by key, keeping the record that ranks highest by these columns.
RECORD_RANK_COLUMNS = ("dump_date", "updatedate", "enddate", "objectid")


class Mode(Enum):
    """Write mode that determines how an import treats existing rows."""

    # Append records without deduplication. Loading a region twice duplicates its rows.
    APPEND = "append"
    # Overwrite the selected regions with the dump's records, without deduplication.
    REPLACE = "replace"
    # Merge, keeping one row per key. Adds the `PROVENANCE_DDL` columns so that merging dated dumps
    # is idempotent and order-independent. An undated dump falls back to UPDATE.
    CHECKED = "checked"
    # Upsert the latest delivery: its records overwrite the stored ones regardless of their dates.
    UPDATE = "update"


@scratch_scope()
def import_dump(
    dump: Dump,
    warehouse: Warehouse,
    mode: Mode = Mode.APPEND,
    dump_date: date | None = None,
) -> DataFrame:
    """Load the selected tables and regions of a dump and return the load report.

    Rejected records are quarantined and truncated files are skipped; neither fails the job.
    APPEND and REPLACE overwrite each lookup table for which the dump has a complete file. CHECKED
    and UPDATE require a delivery date (see `resolve_delivery_date`).
    """
    if mode is Mode.CHECKED and dump.date is None:
        mode = Mode.UPDATE
    delivery_date = (
        resolve_delivery_date(dump, dump_date)
        if mode in (Mode.CHECKED, Mode.UPDATE)
        else None
    )
    files, records = parse_dump(dump)
    load = (
        load_id(dump)
        if delivery_date in (None, dump.date)
        else f"{load_id(dump)}-{delivery_date}"
    )
    return store_records(
        files, records, warehouse, load, dump.tables, mode, dump.regions, delivery_date
    )


def resolve_delivery_date(dump: Dump, explicit_date: date | None = None) -> date:
    """Return `explicit_date`, else the folder name's date, else the latest file name date."""
    delivery_date = (
        explicit_date
        or dump.date
        or dump.files().agg(F.max(extract_file_date(F.col("path")))).first()[0]
    )
    if delivery_date is None:
        raise ValueError(
            f"Neither {dump.folder} nor its files are named by a date; give one"
        )
    return delivery_date


@scratch_scope()
def check_dump(dump: Dump, warehouse: Warehouse) -> DataFrame:
    """Dry-run `import_dump`: write only the quarantine and file metrics, and return the report."""
    files, records = parse_dump(dump)
    return account_for(files, records, warehouse, load_id(dump))


def parse_dump(dump: Dump) -> tuple[DataFrame, DataFrame]:
    """Stage and return the dump's file listing and the typed records of its complete files."""
    files = stage(dump.files())
    return files, stage_records(dump.tags(), files, dump.tables)


def stage_records(
    tags: DataFrame, files: DataFrame, tables: Sequence[DumpTable]
) -> DataFrame:
    return stage(
        parse_records(drop_truncated_file_records(tags, files), tables),
        partition_by="table_name",
    )


def store_records(
    files: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    load: str,
    tables: Sequence[DumpTable],
    mode: Mode,
    regions: Sequence[int] | None = None,
    dump_date: date | None = None,
) -> DataFrame:
    """Write staged records to their tables, audit them under id `load`, and return the report."""
    delivered_tables = collect_partition_values(
        files.filter(~F.col("cut_off")), "table_name"
    )

    def write_table(table: DumpTable) -> None:
        warehouse.create(table)
        if mode in (Mode.CHECKED, Mode.UPDATE):
            warehouse.add_columns(table, PROVENANCE_DDL)
        valid_df = get_valid_rows(records, table)
        if dump_date:
            valid_df = valid_df.withColumn("dump_date", F.lit(dump_date))
        # Break ties on the remaining columns so the result is independent of input order.
        rank_columns = [
            column for column in RECORD_RANK_COLUMNS if column in valid_df.columns
        ]
        rank_columns += valid_df.drop(*rank_columns).columns
        if mode is Mode.REPLACE and table.regional:
            warehouse.replace(table, valid_df, regions)
        elif table.name not in delivered_tables:
            log.debug("%s has no whole file of %s", load, table.name)
        elif mode is Mode.CHECKED:
            warehouse.merge(table, valid_df, rank_columns)
        elif mode is Mode.UPDATE:
            warehouse.merge(table, top_row_by_group(valid_df, table.key, rank_columns))
        elif table.regional:
            warehouse.append(table, valid_df, gather=False)
        else:
            warehouse.replace(table, valid_df)

    write_audit = partial(account_for, files, records, warehouse, load)
    return run_concurrently(
        warehouse.spark, write_audit, *[partial(write_table, table) for table in tables]
    )[0]


def build_load_report(loaded_files: DataFrame) -> DataFrame:
    """Count files and rows per table and region folder. The folder is "" for lookup tables."""
    folder = F.coalesce(F.lpad(F.col("region").cast("string"), 2, "0"), F.lit(""))
    return loaded_files.groupBy("table_name", folder.alias("folder")).agg(
        count_rows("files"),
        F.count_if("cut_off").alias("files_cut_off"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_loaded").alias("rows_loaded"),
    )


def load_id(dump: Dump) -> str:
    """Derive a deterministic load id from the dump's folder and selected tables and regions."""
    regions = None if dump.regions is None else sorted(set(dump.regions))
    selection = (str(dump.folder), sorted(table.name for table in dump.tables), regions)
    return f"{dump.folder.name}-{hashlib.sha256(repr(selection).encode()).hexdigest()[:12]}"


def account_for(
    files: DataFrame, records: DataFrame, warehouse: Warehouse, load: str
) -> DataFrame:
    """Record per-file metrics, quarantine rejected records, and return the load report."""
    row_counts = records.groupBy(F.col("file").alias("path")).agg(
        count_rows("rows_read"),
        F.count_if(F.col("fault").isNull()).alias("rows_loaded"),
    )
    file_metrics = files.join(row_counts.hint("merge"), "path", "left")
    file_metrics = file_metrics.fillna(0, ["rows_read", "rows_loaded"])

    def overwrite_load_partition(table: Table, df: DataFrame) -> None:
        warehouse.replace(table, df.withColumn("load_id", F.lit(load)), [load])

    run_concurrently(
        warehouse.spark,
        partial(overwrite_load_partition, LOADED_FILES, file_metrics),
        partial(overwrite_load_partition, QUARANTINE, get_rejected_rows(records)),
    )
    loaded_files = warehouse.read(LOADED_FILES, [load])
    totals = loaded_files.agg(
        count_rows(), F.count_if("cut_off"), F.sum("rows_read"), F.sum("rows_loaded")
    )
    log.info(
        "%s: %s files, %s cut off; %s records, %s sound",
        load,
        *totals.fillna(0).first(),
    )
    return build_load_report(loaded_files)
