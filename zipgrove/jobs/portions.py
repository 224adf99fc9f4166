"""Batched imports that can be interrupted at any point and resumed.

Each batch is identified by the ``portion`` column.
"""

from __future__ import annotations

import heapq
import logging
import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zipgrove.jobs.importing import (
    LOADED_FILES,
    account_for,
    load_id,
    build_load_report,
    stage_records,
)
from zipgrove.jobs.progress import JobCheckpoint
from zipgrove.operators.aggregates import count_rows
from zipgrove.operators.ordering import SkewAwareWindow
from zipgrove.session import many_files
from zipgrove.sources.dump import Dump, get_valid_rows
from zipgrove.sources.warehouse import Warehouse, collect_partition_values
from zipgrove.staging import run_concurrently, scratch_scope, stage
from zipgrove.tables import DumpTable, Table

log = logging.getLogger(__name__)

_PLAN_DDL = (
    "portion bigint, path string, table_name string, region bigint, size_bytes bigint, "
    "cut_off boolean"
)


def _job_name(kind: str, dump: Dump, portions: int) -> str:
    if portions < 1:
        raise ValueError("An import needs at least one portion")
    return re.sub("[^a-z0-9]", "_", f"{kind}_{load_id(dump)}_{portions}".lower())


class BatchedImport:
    """Load a dump's regional tables in path order, in batches of roughly equal byte size.

    Each batch overwrites the regions whose last file it contains, so readers never see a partially
    loaded region and retrying a batch cannot duplicate rows. Rows of a region that continues into
    the next batch are buffered in a staging table. Lookup tables are not loaded.
    """

    def __init__(self, dump: Dump, warehouse: Warehouse, portions: int):
        self.dump = replace(
            dump, tables=[table for table in dump.tables if table.regional]
        )
        self.warehouse = warehouse
        self.portions = portions
        self.name = _job_name("import", self.dump, portions)
        self._plan = Table(f"{self.name}_plan", _PLAN_DDL, partition=None)

    def run(self, stop_after: int | None = None) -> DataFrame:
        """Commit all pending batches, or only the next `stop_after` of them.

        Returns the load report for all batches committed so far.
        """
        checkpoint = JobCheckpoint(self.warehouse, self.name)
        checkpoint.once("plan", self._assign_files)
        batches = self._portions()
        commits = {
            self._load_id(batch): partial(self._commit, batch, next_batch)
            for batch, next_batch in zip_longest(batches, batches[1:])
        }
        for load in [load for load in commits if not checkpoint.is_done(load)][
            :stop_after
        ]:
            with scratch_scope():
                checkpoint.once(load, commits[load])
        if all(map(checkpoint.is_done, commits)):
            checkpoint.once("empty_side_tables", self._empty_side_tables)
        return build_load_report(
            self.warehouse.read(LOADED_FILES, filter(checkpoint.is_done, commits))
        )

    def _assign_files(self) -> None:
        """Assign each file to the batch that contains its byte midpoint.

        Sizes are padded by one byte so that empty files have a nonzero weight.
        """
        files = stage(self.dump.files())
        weight = F.col("size_bytes") + 1
        total_weight = files.agg(F.sum(weight)).first()[0] or 1
        files = SkewAwareWindow.measure(files, [], ["path"]).with_running_sum(
            files, "end", weight
        )
        batch_id = F.floor((F.col("end") - weight / 2) / total_weight * self.portions)
        self.warehouse.replace(self._plan, files.withColumn("portion", batch_id))

    def _portions(self) -> list[Row]:
        """Return one row per batch with its path range and two-digit region codes."""
        files = self.warehouse.read(self._plan)
        batches = files.groupBy("portion").agg(
            F.array(F.min("path"), F.max("path")).alias("paths"),
            F.collect_set("region").alias("regions"),
        )
        return sorted(batches.collect())

    def _commit(self, batch: Row, next_batch: Row | None) -> None:
        warehouse = self.warehouse
        batch_id = batch.portion
        files = warehouse.read(self._plan).filter(F.col("portion") == batch_id)
        tags = replace(self.dump, regions=batch.regions).tags(batch.paths)
        records = stage_records(tags, files, self.dump.tables)
        pending_region = min(next_batch.regions) if next_batch else None
        complete_regions = [
            region for region in batch.regions if region != pending_region
        ]

        def write_table(table: DumpTable) -> None:
            valid_df = get_valid_rows(records, table).select(
                F.lit(batch_id).alias("portion"), *table.columns
            )
            staging_table = self._side_table(table)
            if pending_region in batch.regions:
                warehouse.replace(
                    staging_table,
                    valid_df.filter(F.col("region") == pending_region),
                    [batch_id],
                )
            buffered_df = warehouse.read(staging_table).filter(
                F.col("portion") < batch_id
            )
            warehouse.replace(
                table, valid_df.unionByName(buffered_df), complete_regions
            )

        write_audit = partial(
            account_for, files, records, warehouse, self._load_id(batch)
        )
        run_concurrently(
            warehouse.spark,
            write_audit,
            *[partial(write_table, t) for t in self.dump.tables],
        )

    def _empty_side_tables(self) -> None:
        for table in self.dump.tables:
            self.warehouse.truncate(self._side_table(table))

    def _side_table(self, table: DumpTable) -> Table:
        return Table(
            f"{self.name}_{table.name}", f"portion bigint, {table.ddl}", "portion"
        )

    def _load_id(self, batch: Row) -> str:
        return f"{self.name}-{batch.portion}"


def assign_balanced_batches(sizes: Sequence[int], portions: int) -> list[int]:
    """Greedily assign sizes, largest first, to the smallest batch and return 1-based batch ids.

    The largest and smallest batch totals differ by at most the largest batch's smallest item.
    """
    batch_heap = [(0, batch_id) for batch_id in range(1, portions + 1)]
    assignments = [0] * len(sizes)
    for index in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        batch_size, assignments[index] = batch_heap[0]
        heapq.heapreplace(batch_heap, (batch_size + sizes[index], assignments[index]))
    return assignments


class BalancedImport:
    """Append a dump in batches balanced by byte size, without splitting files or deduplicating.

    A batch can contain files from any table and region, so a region may be loaded over several
    commits. Each commit appends its rows exactly once, even if the job is interrupted. Lookup
    tables delivered in the dump are truncated first.
    """

    def __init__(self, dump: Dump, warehouse: Warehouse, portions: int):
        self.dump = dump
        self.warehouse = warehouse
        self.name = _job_name("even_import", dump, portions)
        self._loads = {
            batch_id: f"{self.name}-{batch_id}" for batch_id in range(1, portions + 1)
        }
        self._plan = Table(f"{self.name}_plan", _PLAN_DDL, partition=None)

    def run(self, stop_after: int | None = None) -> DataFrame:
        """Commit all pending batches, or only the next `stop_after` of them.

        Returns the files, size_bytes, rows_read and rows_loaded totals of each committed batch.
        """
        checkpoint = JobCheckpoint(self.warehouse, self.name)
        checkpoint.once("plan", self._assign_files)
        pending_ids = [
            batch_id
            for batch_id, load in self._loads.items()
            if not checkpoint.is_done(load)
        ]
        for batch_id in pending_ids[:stop_after]:
            with many_files(self.warehouse.spark):
                checkpoint.once(self._loads[batch_id], partial(self._commit, batch_id))
        totals = [
            F.sum(name).alias(name)
            for name in ("size_bytes", "rows_read", "rows_loaded")
        ]
        report = (
            self.files()
            .groupBy("portion")
            .agg(count_rows("files"), *totals)
            .sort("portion")
        )
        for batch in report.collect():
            log.info("Portion %s: %s files, %s bytes, %s rows read, %s loaded", *batch)
        return report

    def files(self) -> DataFrame:
        """Return each file in the committed batches with its batch id and row counts."""
        loaded_files = self.warehouse.read(LOADED_FILES, self._loads.values())
        batch_id = (
            F.substring_index("load_id", "-", -1).try_cast("bigint").alias("portion")
        )
        count_columns = ["rows_read", "rows_loaded"]
        return loaded_files.select(
            "path", "table_name", "size_bytes", batch_id, *count_columns
        )

    def _assign_files(self) -> None:
        """Assign files to batches on the driver, where Spark also keeps its own file listing."""
        files = self.dump.files().toArrow().sort_by("path")
        assignments = assign_balanced_batches(
            files["size_bytes"].to_pylist(), len(self._loads)
        )
        files = files.append_column("portion", pa.array(assignments, pa.int64()))
        plan = self.warehouse.replace(
            self._plan, self.warehouse.spark.createDataFrame(files)
        )
        for table in self._delivered(plan):
            if not table.regional and not self.warehouse.read(table).isEmpty():
                self.warehouse.truncate(table)
        for table in self.dump.tables:
            self.warehouse.create(table)

    def _delivered(self, files: DataFrame) -> list[DumpTable]:
        table_names = collect_partition_values(
            files.filter(~F.col("cut_off")), "table_name"
        )
        return [table for table in self.dump.tables if table.name in table_names]

    @scratch_scope()
    def _commit(self, batch_id: int) -> None:
        warehouse = self.warehouse
        load = self._loads[batch_id]
        files = warehouse.read(self._plan).filter(F.col("portion") == batch_id)
        complete_paths = collect_partition_values(
            files.filter(~F.col("cut_off")), "path"
        )
        records = stage_records(
            self.dump.tags_of(complete_paths), files, self.dump.tables
        )

        def write_table(table: DumpTable) -> None:
            # Repartition first: each task reads many regions and would write a small file for each.
            warehouse.append(
                table, get_valid_rows(records, table), gather=True, load=load
            )

        run_concurrently(
            warehouse.spark,
            *[partial(write_table, table) for table in self._delivered(files)],
        )
        account_for(files, records, warehouse, load)
