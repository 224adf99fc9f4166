"""Staging of intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zipgrove.sources.files import Location, literal_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_THREADS = 20
_scratch_scope: ContextVar[list[Location] | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = Location(
        spark, f"file:{tempfile.gettempdir()}/zipgrove-{uuid.uuid4().hex}"
    )
    context.setCheckpointDir(str(temp_folder.make_temporary()))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = Location(
        spark, f"{get_shared_folder(spark)}/zipgrove-{uuid.uuid4().hex}"
    ).make_temporary()
    if (scope_folders := _scratch_scope.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data staged within a block or decorated function when it exits.

    Results must therefore be persisted elsewhere, such as in a warehouse.
    """
    scope_folders: list[Location] = []
    token = _scratch_scope.set(scope_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scope_folders:
            folder.discard()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame in a scratch folder and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives Spark accurate
    size statistics for deciding whether to use a broadcast join.
    """
    return write_and_read(rows, create_scratch_folder(rows.sparkSession), partition_by)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *[partial(stage, df) for df in dfs])


def write_and_read(
    rows: DataFrame, folder: Location, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet to an empty folder and read it back."""
    rows.write.parquet(str(folder), mode="append", partitionBy=partition_by)
    return folder.spark.read.schema(rows.schema).parquet(literal_glob(str(folder)))


@dataclass(frozen=True)
class IterationState:
    """The staged result of one iteration, with the number of rows still to be processed."""

    rows: DataFrame
    pending: int
    folder: Location

    @classmethod
    def first(cls, rows: DataFrame, pending: Column | bool = True) -> IterationState:
        """Stage rows, counting those that satisfy `pending` in the same Spark job."""
        observation = Observation()
        folder = create_scratch_folder(rows.sparkSession)
        observed_df = rows.observe(
            observation, F.count_if(F.lit(pending)).alias("pending")
        )
        staged_df = write_and_read(observed_df, folder)
        return cls(staged_df, observation.get["pending"], folder)

    def then(self, rows: DataFrame, pending: Column | bool = True) -> IterationState:
        """Stage the next state and delete this state's files, making its rows unreadable."""
        next_state = IterationState.first(rows, pending)
        self.folder.discard()
        return next_state


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        inherit_job_group = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
