"""Grouping and set operations. Aggregations combine rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY
from zipgrove.operators.filters import (
    filter_active,
    filter_by_param_types,
    filter_valid_on,
)


class IntegrityError(ValueError):
    """Raised when data violates an integrity constraint enforced by a strict job."""


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. `pad` fills missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name", pad: bool = False
) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return union_all(labelled_dfs, pad)


def count_rows(name: str = "row_count") -> Column:
    return F.count(F.lit(1)).alias(name)


def count_rows_by_table(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return table_name and row_count for each DataFrame, including empty ones."""
    return union_with_label({name: df.agg(count_rows()) for name, df in dfs.items()})


def select_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct values of the key columns, treating nulls as equal."""
    return df.select(*keys).distinct()


def deduplicate_per_object(df: DataFrame) -> DataFrame:
    """Return distinct rows, partitioned by object key so that a join on it needs no shuffle.

    Use only on a few columns with low cardinality per object, regardless of its row count.
    """
    values = F.struct(*[column for column in df.columns if column not in OBJECT_KEY])
    grouped_df = df.groupBy(*OBJECT_KEY).agg(F.collect_set(values).alias("values"))
    return grouped_df.select(*OBJECT_KEY, F.inline("values"))


def min_by_group(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Return the minimum non-null value of each column per group. Strings compare by code point."""
    return df.groupBy(*keys).agg(*[F.min(column).alias(column) for column in columns])


def top_row_by_group(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[Column | str]
) -> DataFrame:
    """Return the highest-ranked row in each group. Nulls rank lowest."""
    value_columns = [column for column in df.columns if column not in keys]
    top_row = F.max_by(F.struct(*value_columns), F.struct(*rank_by)).alias("best")
    return df.groupBy(*keys).agg(top_row).select(*keys, "best.*").select(df.columns)


def mode_by_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent value of a column per group, breaking ties by smallest value."""
    counts_df = df.groupBy(*keys, column).agg(count_rows())
    mode = F.min_by(column, F.struct(-F.col("row_count"), column)).alias(column)
    return counts_df.groupBy(*keys).agg(mode)


def get_current_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return the object key and given columns of each object's active row with the highest id."""
    active_df = filter_active(df).select(*OBJECT_KEY, "id", *columns)
    return top_row_by_group(active_df, OBJECT_KEY, ["id"]).drop("id")


def pivot_params(
    params_df: DataFrame, day: date, typeids: Mapping[str, int]
) -> DataFrame:
    """Pivot to one row per object and one column per attribute type, with values as of `day`.

    If several rows are valid, the one with the latest startdate and then the highest id is used,
    even if its value is null.
    """
    sort_key = F.struct("startdate", "id")
    agg_exprs = [
        F.max_by("value", F.when(F.col("typeid") == typeid, sort_key)).alias(name)
        for name, typeid in typeids.items()
    ]
    valid_df = filter_valid_on(filter_by_param_types(params_df, typeids.values()), day)
    return valid_df.groupBy(*OBJECT_KEY).agg(*agg_exprs)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, ignoring keys that contain a null.

    `row_count` is the total number of rows per key and `variants` the number of distinct rows.
    """
    row_counts_df = (
        df.dropna(subset=list(keys)).groupBy(*df.columns).agg(count_rows("copies"))
    )
    key_counts_df = row_counts_df.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"), count_rows("variants")
    )
    return key_counts_df.filter(F.col("row_count") > 1)


def require_no_violations(violations_df: DataFrame, description: str) -> None:
    """Raise IntegrityError with a few example rows if `violations_df` is not empty."""
    examples = violations_df.take(3)
    if examples:
        raise IntegrityError(
            f"Found {description}, such as {[row.asDict() for row in examples]}"
        )
