"""Joins between registry tables.

A side is broadcast only after its size has been checked, by Spark or by `broadcast_if_small`.
Otherwise both sides are shuffled, and Spark splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, PARENT_KEY
from zipgrove.operators.aggregates import select_distinct_keys
from zipgrove.operators.filters import filter_by_param_types, filter_valid_on

MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_KEYS = 100_000


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size fits `max_bytes`. `df` should be cheap to scan."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + 8 * len(df.columns)
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= max_bytes else df


def hint_shuffle_if_large(df: DataFrame, num_keys: int) -> DataFrame:
    """Hint a sort-merge join if the other side of the next join has too many keys to broadcast.

    Spark estimates size from Parquet files, where keys take a fraction of their in-memory size.
    """
    return df.hint("merge") if num_keys > MAX_BROADCAST_KEYS else df


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. A lookup that was just
    grouped by the key, or a subsequent aggregation, would prevent that. One join key is therefore
    replaced with an equivalent expression before and after the join, which hides the partitioning
    from the optimiser.
    """
    first_key = F.col(keys[0])
    opaque_key = {keys[0]: F.when(first_key.isNotNull(), first_key)}
    return df.join(lookup.withColumns(opaque_key), list(keys), how).withColumns(
        opaque_key
    )


def join_objects(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the composite object key: region and objectid."""
    return left.join(right, OBJECT_KEY, how)


def join_parent(df: DataFrame, objects: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to the object referenced by its parentobjid."""
    return join_skewed_lookup(
        df, objects.withColumnRenamed("objectid", "parentobjid"), PARENT_KEY, how
    )


def join_params_as_of(
    objects: DataFrame, params: DataFrame, typeids: Iterable[int], day: date
) -> DataFrame:
    """Join each object row to its attributes (typeid, value) that are valid on `day`."""
    valid_params = filter_valid_on(filter_by_param_types(params, typeids), day)
    return join_objects(objects, valid_params.select(*OBJECT_KEY, "typeid", "value"))


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `other`, which may contain duplicates.

    Aggregate or deduplicate `df` before this join rather than after it. If `other` is small, Spark
    still filters first; otherwise, duplicate rows are combined before they are shuffled.
    """
    return join_skewed_lookup(
        df, select_distinct_keys(other, keys), keys, "left_semi"
    ).select(df.columns)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `other`."""
    return join_skewed_lookup(
        df, select_distinct_keys(other, keys), keys, "left_anti"
    ).select(df.columns)


def semi_join_objects(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose object key occurs in `other`."""
    return semi_join(df, other, OBJECT_KEY)


def join_address_objects(nodes: DataFrame, objects: DataFrame) -> DataFrame:
    """Left join each node to every version of its address object. Houses get one row of nulls."""
    versions = objects.select(
        *OBJECT_KEY, F.col("id").alias("version_id"), "typename", "name", "level"
    )
    return join_objects(nodes, versions.distinct(), "left")


def decode_types(df: DataFrame, dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the codes in the given columns with descriptions from their dictionary tables.

    Inactive entries are still decoded. Unknown and null codes become null.
    """
    output_cols = df.columns
    lookups = {
        dictionary: broadcast_if_small(dictionary.select("id", "descr"))
        for dictionary in set(dictionaries.values())
    }
    for column, dictionary in dictionaries.items():
        entries = lookups[dictionary].withColumnRenamed("id", column).distinct()
        df = join_skewed_lookup(df, entries, [column], "left")
        df = df.drop(column).withColumnRenamed("descr", column)
    return df.select(output_cols)


def resolve_unique_values(lookup: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return one row per key with its value, if unique, and an `ambiguous` flag."""
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    return lookup.groupBy(key_col).agg(
        F.when(min_value == max_value, min_value).alias(value_col),
        (~min_value.eqNullSafe(max_value)).alias("ambiguous"),
    )


def lookup_scalar(
    df: DataFrame, lookup: DataFrame, key_col: str, value_col: str, strict: bool = False
) -> DataFrame:
    """Set `value_col` to the unique non-null value that `lookup` has for each row's key.

    Rows are never added or dropped. Missing or conflicting values yield null. With `strict`,
    conflicting values fail the job instead, but only for keys that are actually looked up.
    """
    other_cols = [column for column in df.columns if column != value_col]
    unique_values = resolve_unique_values(
        broadcast_if_small(lookup.select(key_col, value_col)), key_col, value_col
    )
    joined = join_skewed_lookup(df.select(other_cols), unique_values, [key_col], "left")
    if strict:
        ambiguity_error = F.raise_error(
            F.concat(F.lit(f"More than one {value_col} for {key_col} "), key_col)
        )
        joined = joined.withColumn(
            value_col,
            F.when(F.col("ambiguous"), ambiguity_error).otherwise(F.col(value_col)),
        )
    return joined.select(*other_cols, value_col)
