"""Analyze the impact of delta deliveries on the attribute table and on house zips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, VERSION_KEY, ZIP
from zipgrove.functions.dates import is_valid_on
from zipgrove.operators.aggregates import (
    count_rows,
    select_distinct_keys,
    min_by_group,
    union_all,
)
from zipgrove.operators.filters import filter_by_param_types
from zipgrove.operators.joins import semi_join_objects, semi_join
from zipgrove.operators.updates import DELIVERY_RANK, apply_deliveries
from zipgrove.plans.zips import filter_zip_params, zip_rows


def summarize_delta_changes(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count inserted, updated, unchanged and superseded deliveries per dump and region.

    A row's latest delivery in each dump is compared with its latest delivery in the previous dump
    that contains the row, falling back to the stored row.
    """
    content = F.struct(*stored.drop(*VERSION_KEY).columns)
    latest_per_dump = deliveries.groupBy(*VERSION_KEY, "dump_date").agg(
        F.max_by(content, F.struct(*DELIVERY_RANK)).alias("content"),
        count_rows("deliveries"),
    )
    originals = stored.groupBy(*VERSION_KEY).agg(F.max(content).alias("original"))
    originals = semi_join(originals, deliveries, VERSION_KEY)
    # Each key has at most one row per dump, which bounds the window partition size.
    previous_content = F.lag("content").over(
        Window.partitionBy(*VERSION_KEY).orderBy("dump_date")
    )
    return (
        latest_per_dump.join(originals, VERSION_KEY, "left")
        .withColumn("before", F.coalesce(previous_content, "original"))
        .groupBy("dump_date", "region")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count_if(F.col("before").isNull()).alias("inserted"),
            F.count_if(F.col("before") != F.col("content")).alias("updated"),
            F.count_if(F.col("before") == F.col("content")).alias("unchanged"),
            F.sum(F.col("deliveries") - 1).alias("superseded"),
        )
    )


def find_affected_houses(
    params: DataFrame, deliveries: DataFrame, old_day: date, new_day: date
) -> DataFrame:
    """Find houses whose zips may differ between `old_day` (pre-merge) and `new_day` (post-merge).

    A house is affected if a delivery adds or replaces one of its zip rows, or if it has a zip row
    that is valid on only one of the two dates.
    """
    stored_zips = filter_by_param_types(params, [ZIP])
    was_valid, is_valid = (
        is_valid_on(day).eqNullSafe(True) for day in (old_day, new_day)
    )
    previously_valid_keys = select_distinct_keys(
        stored_zips.filter(was_valid), [*VERSION_KEY, "objectid"]
    )
    affected_dfs = [
        filter_zip_params(deliveries, new_day),
        semi_join(previously_valid_keys, deliveries, VERSION_KEY),
        stored_zips.filter(was_valid != is_valid),
    ]
    return union_all(df.select(*OBJECT_KEY) for df in affected_dfs).distinct()


def zip_changes(params: DataFrame, deliveries: DataFrame, day: date) -> DataFrame:
    """Return old_zip and new_zip for houses whose zip on `day` deliveries add, change or remove."""
    before = semi_join_objects(
        filter_zip_params(params, day),
        find_affected_houses(params, deliveries, day, day),
    )
    after = apply_deliveries(before, deliveries)
    snapshots = [
        zip_rows(before, day).withColumnRenamed("zip_code", "old_zip"),
        zip_rows(after, day).withColumnRenamed("zip_code", "new_zip"),
    ]
    zips = min_by_group(
        union_all(snapshots, pad=True), OBJECT_KEY, "old_zip", "new_zip"
    )
    return zips.filter(~F.col("old_zip").eqNullSafe(F.col("new_zip")))
