"""Data profiling for the registry tables, using exact statistics."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipgrove import codes
from zipgrove.functions.dates import is_valid_on
from zipgrove.operators.aggregates import (
    count_rows,
    select_distinct_keys,
    min_by_group,
    union_with_label,
)
from zipgrove.operators.filters import filter_by_param_types
from zipgrove.operators.ordering import SkewAwareWindow, nulls_last
from zipgrove.plans.consistency import get_normalized_street_names
from zipgrove.registry import Registry
from zipgrove.staging import stage
from zipgrove.tables import REGIONAL_TABLES


def registry_summary(registry: Registry, day: date) -> DataFrame:
    """Count rows, versions and objects at three grains: 'region' (per table), 'table' and 'all'."""
    common_columns = ["region", "id", "objectid", "updatedate", "startdate", "enddate"]
    rows = registry.stack(REGIONAL_TABLES, lambda df: df.select(common_columns))
    counts = {
        "row_count": F.count(F.lit(1)),
        "versions": F.count_distinct("id"),
        "objects": F.count_distinct("objectid"),
        "valid_versions": F.count_distinct(F.when(is_valid_on(day), F.col("id"))),
    }
    per_region = stage(
        rows.groupBy("table_name", "region").agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max("updatedate").alias("last_update"),
        )
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts]
    totals.append(F.max("last_update").alias("last_update"))
    summaries_by_grain = {
        "region": per_region,
        "table": per_region.groupBy("table_name").agg(*totals),
        "all": per_region.agg(*totals),
    }
    return union_with_label(summaries_by_grain, "grain", pad=True)


def profile_key_ranges(registry: Registry) -> DataFrame:
    """Return the row count, object count and objectid range per regional table and region."""
    rows = registry.stack(REGIONAL_TABLES, lambda df: df.select(*codes.OBJECT_KEY))
    return rows.groupBy("table_name", "region").agg(
        count_rows(),
        F.count_distinct("objectid").alias("objects"),
        F.min("objectid").alias("min_objectid"),
        F.max("objectid").alias("max_objectid"),
    )


def param_samples(
    registry: Registry, typeids: Iterable[int] = (codes.ZIP, codes.OKATO, codes.KLADR)
) -> DataFrame:
    """Return the minimum value as a sample of each parameter type, per region and source.

    source is 'H' for houses and 'A' for address objects.
    """
    params = union_with_label(
        {"H": registry.houses_params, "A": registry.addr_obj_params}, "source"
    )
    return min_by_group(
        filter_by_param_types(params, typeids), ["source", "region", "typeid"], "value"
    )


def house_type_profile(houses: DataFrame) -> DataFrame:
    """List the house type codes in use, numbered in sort order within each of two profiles.

    'combination' has the distinct code combinations per region, and 'addtype2' has the distinct
    values of that column.
    """
    columns = ["region", "housetype", "addtype1", "addtype2"]
    combinations = stage(select_distinct_keys(houses, columns))
    null_columns = dict.fromkeys(columns[:-1], F.lit(None).cast("bigint"))
    profiles = union_with_label(
        {
            "combination": combinations,
            "addtype2": combinations.withColumns(null_columns).distinct(),
        },
        "profile",
    )
    window = SkewAwareWindow.measure(profiles, ["profile"], nulls_last(*columns))
    return window.with_row_number(profiles, "row_no").select(
        "profile", "row_no", *columns
    )


def get_top_street_names(objects: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most common street names in each region.

    Names are compared ignoring case, extra whitespace and the Cyrillic yo/ye distinction.
    """
    counts = (
        get_normalized_street_names(objects)
        .groupBy("region", "name")
        .agg(count_rows("street_count"))
    )
    # Spark applies the limit within each task first, so each region's window partition stays small.
    rank_window = Window.partitionBy("region").orderBy(F.desc("street_count"), "name")
    return (
        counts.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("region", F.col("rank_no").cast("bigint"), "name", "street_count")
    )
