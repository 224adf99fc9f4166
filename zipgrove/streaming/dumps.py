"""Streaming import, with validation, from a watched folder of dumps."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zipgrove.jobs.findings import report_findings
from zipgrove.jobs.importing import PROVENANCE_DDL, Mode, store_records
from zipgrove.operators.joins import semi_join, anti_join
from zipgrove.sources.dump import (
    parse_records,
    list_dump_folders,
    find_files,
    drop_truncated_file_records,
    stream_tags,
    with_truncation_flag,
)
from zipgrove.sources.files import Location
from zipgrove.sources.warehouse import Warehouse
from zipgrove.staging import stage
from zipgrove.streaming.feeds import for_each_batch
from zipgrove.tables import REGIONAL_TABLES, DumpTable, Table

log = logging.getLogger(__name__)

_FILE_DDL = (
    "path string, size_bytes bigint, table_name string, region bigint, cut_off boolean"
)
WATCHED_FILES = Table("watched_files", _FILE_DDL, None)
TRUNCATED_FILES = Table("cut_off_files", _FILE_DDL, None)


def watch_dumps(
    root: Location,
    warehouse: Warehouse,
    tables: Sequence[DumpTable] = REGIONAL_TABLES,
    bytes_per_batch: int = 1 << 40,
) -> DataStreamWriter:
    """Upsert each regional file into its table on arrival. Dumps may arrive out of order.

    Each file is read once, so it must be moved into place only when it is complete. Rejected
    records are quarantined, and truncated files are skipped and listed in TRUNCATED_FILES. Dumps
    are ordered by the date in their folder name, so an undated folder is skipped with a warning.

    When ingesting thousands of files, run the job within `session.many_files`.
    """
    dated_folders = {str(folder) for folder in list_dump_folders(root)}
    for folder in {
        path[:-3] for path in root.glob("*/[0-9][0-9]", folders=True)
    } - dated_folders:
        log.warning(
            "%s is not watched, as its name has no date; import it as an update", folder
        )

    def upsert_batch(records: DataFrame, batch_id: int) -> None:
        # The stream skips empty files, so list the folder to find them. Only new files are opened.
        listed_files = find_files(root, tables).hint("merge")
        new_files = anti_join(listed_files, warehouse.read(WATCHED_FILES), ["path"])
        warehouse.append(
            WATCHED_FILES, with_truncation_flag(new_files, root).hint("rebalance")
        )
        watched_files = warehouse.read(WATCHED_FILES)
        report_findings(
            warehouse, TRUNCATED_FILES, watched_files.filter("cut_off"), "cut-off files"
        )
        batch_paths = records.select(F.col("file").alias("path"))
        batch_files = stage(
            semi_join(watched_files.hint("merge"), batch_paths, ["path"])
        )
        complete_file_records = drop_truncated_file_records(records, watched_files)
        store_records(
            batch_files,
            complete_file_records,
            warehouse,
            f"watch-{batch_id}",
            tables,
            Mode.CHECKED,
        )

    for table in tables:
        warehouse.add_columns(table, PROVENANCE_DDL)
    records = parse_records(stream_tags(root, tables, bytes_per_batch), tables)
    return for_each_batch(
        records, warehouse, "watch_dumps", upsert_batch, partition_by="table_name"
    )
