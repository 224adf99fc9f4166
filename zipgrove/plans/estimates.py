"""Approximate statistics from sketches and samples, which shuffle far less than exact counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipgrove import tables
from zipgrove.codes import OBJECT_KEY, PARENT_KEY
from zipgrove.operators.aggregates import count_rows, select_distinct_keys
from zipgrove.operators.filters import filter_active
from zipgrove.operators.hierarchy import get_parent_links
from zipgrove.operators.joins import join_skewed_lookup, join_objects
from zipgrove.plans.zips import get_non_null_zips
from zipgrove.registry import Registry
from zipgrove.staging import stage

# A HyperLogLog sketch with 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.1% of its input rows.
_MAX_ITEMS_TRACKED = 4000
# Sampling splits each region's houses into 2^12 hash buckets and ranks within each bucket.
_RANGE_BITS = 12


def _build_distinct_sketch(*columns: str) -> Column:
    """Build a mergeable distinct-count sketch, skipping rows where the last column is null."""
    hashed = F.when(F.col(columns[-1]).isNotNull(), F.xxhash64(*columns))
    return F.hll_sketch_agg(hashed, _SKETCH_BITS)


def profile_attributes(registry: Registry) -> DataFrame:
    """Count rows and estimate distinct objects and values per attribute table and type."""
    return (
        registry.stack([tables.HOUSES_PARAMS, tables.ADDR_OBJ_PARAMS])
        .filter(F.col("typeid").isNotNull())
        .groupBy("table_name", "typeid")
        .agg(
            count_rows(),
            F.hll_sketch_estimate(_build_distinct_sketch(*OBJECT_KEY)).alias(
                "approx_objects"
            ),
            F.hll_sketch_estimate(_build_distinct_sketch("value")).alias(
                "approx_values"
            ),
        )
    )


def edit_sketches(params: DataFrame) -> DataFrame:
    """Return the row count and a sketch of distinct houses per region and edit_year."""
    return (
        params.filter(F.col("updatedate").isNotNull())
        .groupBy("region", F.year("updatedate").cast("bigint").alias("edit_year"))
        .agg(count_rows(), _build_distinct_sketch(*OBJECT_KEY).alias("houses"))
    )


def estimate_changed_houses(sketches: DataFrame) -> DataFrame:
    """Estimate edited house counts from `edit_sketches`; a null region or year marks a total."""
    return sketches.cube("region", "edit_year").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("houses")).alias("approx_houses"),
    )


def estimate_street_size_quantiles(registry: Registry) -> DataFrame:
    """Estimate quantiles of the active house count per municipal parent, for each region."""
    links = get_parent_links(filter_active(registry.mun_hierarchy)).dropna(
        subset="parentobjid"
    )
    houses = select_distinct_keys(filter_active(registry.houses), OBJECT_KEY)
    sizes = join_objects(links, houses).groupBy(*PARENT_KEY).agg(count_rows("size"))
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("size", list(probabilities.values()))
    return sizes.groupBy("region").agg(
        count_rows("parents"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        F.max("size").alias("max_size"),
    )


def find_frequent_values(params: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find values that account for at least `min_share` of their attribute type's rows.

    Counts are approximate, so rarer values may be included, but none below half of `min_share`.
    """
    if min_share < 16 / _MAX_ITEMS_TRACKED:
        raise ValueError(
            f"A share of {min_share} is below what the sketch can tell apart"
        )
    cutoff = min_share * 0.75
    top_k = F.call_function(
        "approx_top_k", "value", F.lit(int(2 / min_share)), F.lit(_MAX_ITEMS_TRACKED)
    )
    return (
        params.dropna(subset=["typeid", "value"])
        .groupBy("typeid")
        .agg(top_k.alias("top"), count_rows("type_rows"))
        .select("typeid", F.inline("top").alias("value", "approx_count"), "type_rows")
        .filter(F.col("approx_count") >= F.col("type_rows") * cutoff)
    )


def audit_sample(
    params: DataFrame, day: date, seed: int = 0, one_in_n: int = 100
) -> DataFrame:
    """Sample exactly ceil(population / one_in_n) of the houses with a zip from each region.

    The houses with the smallest hash of seed and key are selected, so the sample is deterministic.
    Counts per hash bucket show which buckets can contribute, and only their houses are ranked.
    """
    houses = stage(get_non_null_zips(params, day)).withColumn(
        "draw", F.xxhash64(F.lit(seed), *OBJECT_KEY)
    )
    houses = houses.withColumn("range", F.shiftright("draw", 64 - _RANGE_BITS))
    region_window = Window.partitionBy("region")
    buckets = (
        houses.groupBy("region", "range")
        .agg(count_rows("houses"))
        .select(
            "region",
            "range",
            (
                F.sum("houses").over(region_window.orderBy("range")) - F.col("houses")
            ).alias("before"),
            F.sum("houses").over(region_window).alias("population"),
        )
    )
    sample_size = F.ceil(F.col("population") / one_in_n)
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("region", "range").orderBy("draw", "objectid")
    )
    return (
        join_skewed_lookup(
            houses, buckets.filter(F.col("before") < sample_size), ["region", "range"]
        )
        .withColumn("place", F.col("before") + rank_in_bucket)
        .filter(F.col("place") <= sample_size)
        .select("region", "objectid", "zip_code", "population")
    )
