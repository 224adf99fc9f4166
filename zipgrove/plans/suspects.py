"""Detect well-formed zips that are outliers for the house's location.

The likelihood of a house's zip is estimated from the other houses on its street. Street estimates
are smoothed toward the settlement, and settlement estimates toward the region. A zip is suspect if
the most common zip of its street or settlement is many times more likely. This avoids flagging
streets that really span several zips, while still covering a street with only one house.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, PARENT_KEY
from zipgrove.operators.aggregates import (
    count_rows,
    get_current_rows,
    select_distinct_keys,
)
from zipgrove.operators.filters import filter_active
from zipgrove.operators.joins import (
    broadcast_if_small,
    join_skewed_lookup,
    join_objects,
    join_parent,
)
from zipgrove.operators.ordering import SkewAwareWindow
from zipgrove.plans.settlements import settlement_zips
from zipgrove.plans.trees import resolve_street_settlements
from zipgrove.plans.zips import get_well_formed_zips
from zipgrove.registry import Registry
from zipgrove.staging import stage

# Smoothing pseudo-count: the weight, in houses, of the enclosing area's prior.
PRIOR_HOUSE_COUNT = 2.0

# The area is the settlement, or the street itself if it is outside any settlement.
_AREA_KEY = ["area", "region"]


def suspect_zips(registry: Registry, day: date, min_odds: float = 20.0) -> DataFrame:
    """Return active houses whose expected_zip is at least `min_odds` times as likely as their zip.

    score is the natural log of those odds, and rank_no ranks each region's houses by descending
    score. sets_settlement_zip flags a zip that `settlement_zips` assigns to the house's settlement.
    """
    houses = join_objects(
        select_distinct_keys(filter_active(registry.houses), OBJECT_KEY),
        get_well_formed_zips(registry.houses_params, day),
    )
    houses = stage(
        join_objects(houses, get_current_rows(registry.adm_hierarchy, "parentobjid"))
    )
    counts = houses.dropna().groupBy(*PARENT_KEY, "zip_code").agg(count_rows("houses"))
    counts = join_parent(counts, resolve_street_settlements(registry).drop("path"))
    counts = stage(
        counts.withColumn("area", F.coalesce("settlement_objectid", "parentobjid"))
    )

    area_zips = settlement_zips(registry, day).select(
        "region", F.col("objectid").alias("area"), F.col("zip_code").alias("area_zip")
    )
    has_settlement = F.col("settlement_objectid").isNotNull()
    outlier_zips = _score_street_zips(counts).filter(
        F.col("score") >= math.log(min_odds)
    )
    outlier_zips = join_skewed_lookup(
        outlier_zips, area_zips, _AREA_KEY, "left"
    ).withColumn(
        "sets_settlement_zip",
        has_settlement & F.col("zip_code").eqNullSafe(F.col("area_zip")),
    )
    suspects = stage(
        join_skewed_lookup(houses, outlier_zips, [*PARENT_KEY, "zip_code"])
    )
    score_window = SkewAwareWindow.measure(
        suspects, ["region"], [-F.col("score"), "objectid"]
    )
    return score_window.with_row_number(suspects, "rank_no").select(
        "region",
        "rank_no",
        "objectid",
        "parentobjid",
        "settlement_objectid",
        "zip_code",
        "expected_zip",
        "score",
        "sets_settlement_zip",
    )


def _score_street_zips(counts: DataFrame) -> DataFrame:
    """Compute an outlier score for each (street, zip) pair from its house count."""
    house_total = F.sum("houses")

    def add_total(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return join_skewed_lookup(
            df, counts.groupBy(*keys).agg(house_total.alias(name)), keys
        )

    region_totals = stage(
        counts.groupBy("region").agg(house_total.alias("region_houses"))
    )
    stats = join_skewed_lookup(counts, broadcast_if_small(region_totals), ["region"])
    stats = add_total(stats, ["zip_code", "region"], "region_zip_houses")
    stats = add_total(stats, _AREA_KEY, "area_houses")
    stats = stage(add_total(stats, [*_AREA_KEY, "zip_code"], "area_zip_houses"))

    def estimate_likelihood(street_count: Column, self_count: int) -> Column:
        """Return the likelihood up to a per-street factor; `self_count=1` leaves the house out."""
        region_share = (F.col("region_zip_houses") - self_count + 1) / F.col(
            "region_houses"
        )
        area_share = (
            F.col("area_zip_houses") - self_count + PRIOR_HOUSE_COUNT * region_share
        ) / (F.col("area_houses") - 1 + PRIOR_HOUSE_COUNT)
        return street_count - self_count + PRIOR_HOUSE_COUNT * area_share

    def get_top_zip(keys: list[str], street_count: Column, name: str) -> DataFrame:
        candidate = F.struct(
            (-estimate_likelihood(street_count, 0)).alias("negated"), "zip_code"
        )
        return stats.groupBy(*keys).agg(F.min(candidate).alias(name))

    with_candidates = join_skewed_lookup(
        stats, get_top_zip(PARENT_KEY, F.col("houses"), "of_street"), PARENT_KEY
    )
    with_candidates = join_skewed_lookup(
        with_candidates, get_top_zip(_AREA_KEY, F.lit(0), "of_area"), _AREA_KEY
    )
    candidates = F.array("of_street", "of_area")
    expected = F.array_min(
        F.filter(
            candidates, lambda candidate: candidate["zip_code"] != F.col("zip_code")
        )
    )
    return with_candidates.select(
        *[*PARENT_KEY, "settlement_objectid", "area", "zip_code"],
        expected["zip_code"].alias("expected_zip"),
        F.log(-expected["negated"] / estimate_likelihood(F.col("houses"), 1)).alias(
            "score"
        ),
    )
