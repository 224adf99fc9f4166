"""Helpers for reading streams, running streaming jobs and replaying a stored log as a stream.

Every job in this package returns a `DataStreamWriter` that checkpoints to the warehouse.
Start it with a trigger to run continuously, or `drain` it on a schedule. No job sets a watermark,
because deliveries can arrive any number of days late and must still be processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zipgrove.sources.files import UNLIMITED_FILE_AGE_OPTIONS, Location
from zipgrove.sources.warehouse import Warehouse
from zipgrove.staging import create_scratch_folder, scratch_scope, write_and_read
from zipgrove.tables import Table


def read_deliveries(
    folder: Location, log: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Read a delivery log as a stream from the Parquet files that land in a folder."""
    options = {"maxFilesPerTrigger": files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS}
    return (
        folder.spark.readStream.schema(log.schema)
        .options(**options)
        .parquet(str(folder))
    )


def drain(job: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    job.trigger(availableNow=True).start().awaitTermination()


def split_by_arrival_order(log: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a log into batches of roughly equal size, ordered by arrival time."""
    arrival_micros = F.unix_micros("received_at")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        log.agg(F.percentile_approx(arrival_micros, quantiles)).first()[0] or []
    )
    batch_index = sum(
        ((arrival_micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    return [log.filter(batch_index == i) for i in range(num_batches)]


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    partition_by: str | None = None,
) -> DataStreamWriter:
    """Build a job that stages each micro-batch and passes it, with its ID, to `process_batch`.

    The last batch is replayed after a failure, so `process_batch` must be idempotent.
    """

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(
                write_and_read(
                    batch_df, create_scratch_folder(warehouse.spark), partition_by
                ),
                batch_id,
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(stage_and_process)
    return writer.option(
        "checkpointLocation", f"{warehouse.location}/_checkpoints/{name}"
    )
