"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipgrove.functions.text import or_empty
from zipgrove.operators.aggregates import top_row_by_group
from zipgrove.operators.joins import broadcast_if_small
from zipgrove.staging import (
    create_scratch_folder,
    scratch_scope,
    get_shuffle_partitions,
    stage,
    write_and_read,
)

# Staged results no longer need their shuffle files, and tasks slice their Arrow batches anyway.
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def deduplicate_by_id(
    df: DataFrame, id_col: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Drop rows with a null ID and keep the greatest row per ID by `order_by` (default: all columns).

    If there are no duplicates, only the ID column is shuffled.
    """
    df = df.withColumn(id_col, F.col(id_col).cast("bigint")).filter(
        F.col(id_col).isNotNull()
    )
    total_count, distinct_count = df.agg(
        F.count(id_col), F.count_distinct(id_col)
    ).first()
    if total_count == distinct_count:
        return df
    return stage(top_row_by_group(df, [id_col], order_by or df.columns))


def deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return one non-null text per doc_id."""
    return deduplicate_by_id(
        documents.select("doc_id", or_empty("text").alias("text")), "doc_id"
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return one full row per doc_id, choosing the same text as `deduplicate_texts`."""
    nested_df = documents.select("doc_id", F.struct("*").alias("row"))
    return deduplicate_by_id(
        nested_df, "doc_id", [or_empty("row.text"), F.to_json("row")]
    ).select("row.*")


def semi_join_documents(df: DataFrame, include_df: DataFrame) -> DataFrame:
    """Return the rows whose doc_id is in the staged `include_df`.

    If `include_df` is small, it is broadcast to avoid shuffling `df`.
    """
    return df.join(
        broadcast_if_small(include_df.select("doc_id")), "doc_id", "left_semi"
    )


def anti_join_documents(df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Return the rows whose doc_id is not in the staged `exclude_df`."""
    return df.join(
        broadcast_if_small(exclude_df.select("doc_id")), "doc_id", "left_anti"
    )


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add the exclusive cumulative sum of `value` within each group, ordered by `draw`.

    The `draw` column is a 64-bit hash, so its leading bits split each group into evenly sized
    slices. Each slice is summed independently, then offset by the total of the preceding slices.
    The grouping columns must not contain nulls.
    """

    def preceding_window(partition_cols: Sequence[str], *order_cols: str):
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    slice_keys = [*group_cols, "_slice"]
    sliced_df = df.withColumn("_slice", F.shiftright("draw", 64 - slice_bits))
    slice_offset = F.coalesce(
        F.sum(F.sum(value)).over(preceding_window(group_cols, "_slice")), F.lit(0)
    )
    local_cumsum = F.coalesce(
        F.sum(value).over(preceding_window(slice_keys, "draw", *tiebreakers)), F.lit(0)
    )
    offsets_df = sliced_df.groupBy(*slice_keys).agg(slice_offset.alias("_carry"))
    return sliced_df.join(offsets_df, slice_keys).select(
        *df.columns, (F.col("_carry") + local_cumsum).alias(output_col)
    )


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce disk and memory usage. Results are unaffected."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for name, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and clean up intermediate data."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = create_scratch_folder(df.sparkSession)
        with scratch_scope(), frugal(df.sparkSession):
            return write_and_read(operator(df, *args, **kwargs), output_dir)

    return wrapper
