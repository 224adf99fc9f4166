"""Sorting and window operations over groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipgrove.operators.aggregates import count_rows
from zipgrove.staging import IterationState, get_shuffle_partitions, stage

# Minimum number of rows per slice when splitting a skewed group.
MIN_SLICE_ROWS_SETTING = "spark.zipgrove.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Up to this many range partitions are not coalesced, since a single task would write all regions'
# files sequentially. Above it, Spark coalesces small partitions to avoid writing many small files.
_FEW_TASKS = 32

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
# Approximate cap on slice boundaries regardless of input size, which bounds the broadcast size.
_MAX_SLICE_BOUNDARIES = 8000


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, keys))


def preview(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows sorted by all columns, with a 1-based row_no."""
    window = Window.orderBy(*map(F.asc_nulls_last, df.columns))
    first_rows = sort_rows(df, df.columns).limit(num_rows)
    return first_rows.select(
        F.row_number().over(window).cast("bigint").alias("row_no"), "*"
    )


def repartition_by_salted_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range partition by `keys` and a salt, so that a hot key is spread across many tasks.

    The salt is the source partition ID, so even identical rows can be split across partitions.
    """
    range_exprs = [F.asc_nulls_last(key) for key in [*keys, "_source"]]
    df = df.withColumn("_source", F.spark_partition_id())
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if num_partitions <= _FEW_TASKS:
        return df.repartitionByRange(num_partitions, *range_exprs).drop("_source")
    return df.repartitionByRange(*range_exprs).drop("_source")


def nulls_last(*columns: str) -> list[Column]:
    """Return sort keys for `SkewAwareWindow` that order each column with nulls last."""
    return [key for name in columns for key in (F.col(name).isNull(), F.col(name))]


def _positional_struct(columns: Sequence[Column | str]) -> Column:
    """Pack the columns into a struct that preserves their sort order and has null-safe equality."""
    fields = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.struct(
        *[field.alias(f"c{index}") for index, field in enumerate(fields or [F.lit(0)])]
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """Window functions over ordered groups that split skewed groups across tasks.

    Sampling identifies the groups that are too large for one task and their slice boundaries.
    Each slice is then processed independently and combined with a one-row aggregate of the
    preceding slices. The sample affects only the partitioning, never the result. Without skewed
    groups, this is a regular window.

    The order is ascending with nulls first, and must be unique within each group.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    cuts: DataFrame | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> SkewAwareWindow:
        """Detect skewed groups. `df` is counted and sampled, so it should be cheap to scan."""
        spark = df.sparkSession
        num_slices = min(
            _SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_SLICE_BOUNDARIES
        )
        min_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        total_rows = df.count()
        rows_per_slice = max(min_rows, total_rows // num_slices + 1)
        if total_rows <= rows_per_slice:
            return cls(keys, order)

        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample = df.select(
            _positional_struct(keys).alias("_group"),
            _positional_struct(order).alias("position"),
        ).sample(samples_per_slice / rows_per_slice, seed=0)
        row_number = F.row_number().over(
            Window.partitionBy("_group").orderBy("position")
        )
        skewed_groups = IterationState.first(
            sample.withColumn("place", row_number)
            .filter(F.col("place") % samples_per_slice == 0)
            .groupBy("_group")
            .agg(F.sort_array(F.collect_list("position")).alias("_cuts"))
        )
        return cls(keys, order, skewed_groups.rows if skewed_groups.pending else None)

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.with_running_sum(df, output_col, F.lit(1))

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of a non-null value within each group, including the current row."""

        def null_safe_add(left: Column, right: Column) -> Column:
            return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

        preceding_sums = self._over_earlier_rows(
            df, output_col, value, F.sum, null_safe_add
        )
        return preceding_sums.withColumn(
            output_col, null_safe_add(F.col(output_col), value)
        )

    def with_max_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the maximum value over the group's preceding rows, or null for its first row."""
        return self._over_earlier_rows(df, output_col, value, F.max, F.greatest)

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the last non-null value among the group's preceding rows."""
        sort_key = _positional_struct(self.order)
        keyed_value = F.when(value.isNotNull(), F.struct(sort_key, value.alias("v")))
        return self.with_max_before(df, output_col, keyed_value).withColumn(
            output_col, F.col(output_col)["v"]
        )

    def concatenate(
        self, df: DataFrame, output_col: str, text: Column, separator: str
    ) -> DataFrame:
        """Concatenate each group's non-null strings in order, yielding null if it has none.

        Slices are sorted and concatenated in parallel, so a group's final task only combines a few
        partial results.
        """

        def concat_sorted(sort_key: Column, value: Column) -> Column:
            entry = F.when(value.isNotNull(), F.struct(sort_key, value.alias("piece")))
            entries = F.collect_list(entry)
            concatenated = F.array_join(F.sort_array(entries)["piece"], separator)
            return F.when(F.size(entries) > 0, concatenated).alias(output_col)

        concat_expr = concat_sorted(_positional_struct(self.order), text)
        if self.cuts is None:
            return df.groupBy(*self.keys).agg(concat_expr)
        slices = self._sliced(df).groupBy(*self.keys, "_slice").agg(concat_expr)
        return slices.groupBy(*self.keys).agg(
            concat_sorted(F.col("_slice"), F.col(output_col))
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add _group and _slice, the count of boundaries up to the row (null if not skewed)."""

        def binary_search_step(index: Column, stride: Column) -> Column:
            boundary_reached = F.get("_cuts", index + stride - 1) <= _positional_struct(
                self.order
            )
            return F.when(boundary_reached, index + stride).otherwise(index)

        strides = F.lit(
            [
                1 << bit
                for bit in reversed(range((2 * _MAX_SLICE_BOUNDARIES).bit_length()))
            ]
        )
        slice_index = F.when(
            F.col("_cuts").isNotNull(),
            F.aggregate(strides, F.lit(0), binary_search_step),
        )
        return (
            df.withColumn("_group", _positional_struct(self.keys))
            .join(F.broadcast(self.cuts), "_group", "left")
            .withColumn("_slice", slice_index)
            .drop("_cuts")
        )

    def _over_earlier_rows(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def preceding_window(
            partition_cols: Sequence[str], order: Sequence[Column | str]
        ):
            window = Window.partitionBy(*partition_cols).orderBy(*order)
            return window.rowsBetween(Window.unboundedPreceding, -1)

        if self.cuts is None:
            return df.withColumn(
                output_col,
                aggregate(value).over(preceding_window(self.keys, self.order)),
            )

        sliced = stage(self._sliced(df))
        slice_totals = (
            sliced.filter(F.col("_slice").isNotNull())
            .groupBy("_group", "_slice")
            .agg(aggregate(value).alias("total"))
        )
        preceding_slices_agg = aggregate(F.col("total")).over(
            preceding_window(["_group"], ["_slice"])
        )
        within_slice_agg = aggregate(value).over(
            preceding_window([*self.keys, "_slice"], self.order)
        )
        prefix_totals = slice_totals.select(
            "_group", "_slice", preceding_slices_agg.alias("_carry")
        )
        return (
            sliced.withColumn(output_col, within_slice_agg)
            .join(F.broadcast(prefix_totals), ["_group", "_slice"], "left")
            .select(
                *df.columns,
                combine(F.col("_carry"), F.col(output_col)).alias(output_col),
            )
        )


def ordered_string_agg(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    separator: str,
    order: Sequence[str] = (),
    collation: str | None = None,
) -> DataFrame:
    """Concatenate a string column per group, sorted by `order` (nulls last) and then by value.

    Strings sort by code point, or by a Spark `collation` such as ``ru``. Duplicates are kept and
    nulls are skipped. `df` should be cheap to scan.
    """
    collation_keys = [F.collate(column, collation)] if collation else []
    window = SkewAwareWindow.measure(
        df, keys, [*nulls_last(*order), *collation_keys, column]
    )
    if window.cuts is None:
        return window.concatenate(df, column, F.col(column), separator)
    # Slice boundaries cannot split identical rows, so collapse them into one row with a count.
    value_counts = df.groupBy(*keys, *order, column).agg(count_rows("copies"))
    extra_copies = F.repeat(
        F.concat(F.lit(separator), column), (F.col("copies") - 1).cast("int")
    )
    return window.concatenate(
        value_counts, column, F.concat(column, extra_copies), separator
    )
