"""Update and merge operations that take a table's existing rows and return the updated rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import VERSION_KEY
from zipgrove.operators.aggregates import top_row_by_group
from zipgrove.operators.joins import join_skewed_lookup, semi_join, anti_join

# Deliveries of the same row are ranked by these columns; the highest wins in any arrival order.
DELIVERY_RANK = ("dump_date", "updatedate", "delivery_id")


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply column assignments to the rows that match a condition."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching target rows with the non-key columns of `source`.

    `source` must have one row per key. Nulls in a matching source row overwrite target values.
    Unmatched rows keep their values, and the row count never changes.
    """
    value_columns = [column for column in source.columns if column not in keys]
    new_values = source.select(*keys, F.struct(*value_columns).alias("new"))
    joined = join_skewed_lookup(target, new_values, keys, "left")
    assignments = {column: F.col("new")[column] for column in value_columns}
    return update_where(joined, F.col("new").isNotNull(), assignments).select(
        target.columns
    )


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace stored rows that match `changes` by key, and insert the unmatched changes."""
    return anti_join(stored, changes, keys).unionByName(changes.select(stored.columns))


def upsert_by_rank(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    rank_columns: Sequence[str],
) -> DataFrame:
    """Upsert, keeping the top-ranked row per key so a stale change can't overwrite a newer row.

    If `changes` is small enough to broadcast, only the rows with affected keys are shuffled.
    """
    candidates = semi_join(stored, changes, keys).unionByName(
        changes.select(stored.columns)
    )
    return anti_join(stored, changes, keys).unionByName(
        top_row_by_group(candidates, keys, rank_columns)
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each row version, ordered by `DELIVERY_RANK`."""
    return top_row_by_group(deliveries, VERSION_KEY, DELIVERY_RANK)


def apply_deliveries(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest deliveries into a table. Each replaces the entire row, including nulls."""
    return upsert(stored, get_latest_deliveries(deliveries), VERSION_KEY)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the null-safe symmetric difference of the inputs, with status 'removed' or 'added'."""
    combined = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    status = F.when(F.min("is_new"), "added").when(~F.max("is_new"), "removed")
    compared = combined.groupBy(*old_df.columns).agg(status.alias("status"))
    return compared.filter(F.col("status").isNotNull()).select(
        "status", *old_df.columns
    )


def subtract_rows(df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Remove rows using a null-safe anti join on all columns of `exclude_df`."""
    join_key = F.struct(*exclude_df.columns).alias("row")
    return (
        df.select("*", join_key)
        .join(exclude_df.select(join_key), "row", "left_anti")
        .drop("row")
    )


def apply_row_changes(
    stored: DataFrame,
    changes: DataFrame,
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply the output of `diff_rows` to a table. The operation is idempotent.

    For added rows, `complete` can populate the table columns that the diff doesn't include.
    """
    unchanged = subtract_rows(stored, changes.drop("status"))
    added = changes.filter(F.col("status") == "added").drop("status")
    return unchanged.unionByName(complete(added), allowMissingColumns=True)
