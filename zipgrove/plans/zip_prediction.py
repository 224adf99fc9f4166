"""Predict a house's zip by a distance-weighted vote of its neighbours.

Long streets are split between post offices by house number range, so the nearest numbers vote. The
street's most common zip gets an extra vote, weighted to outweigh a single outlier neighbour.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, PARENT_KEY
from zipgrove.functions.text import leading_number
from zipgrove.operators.aggregates import (
    mode_by_group,
    count_rows,
    get_current_rows,
    select_distinct_keys,
)
from zipgrove.operators.hierarchy import select_parent_keys
from zipgrove.operators.joins import (
    broadcast_if_small,
    join_skewed_lookup,
    join_objects,
    join_parent,
    semi_join_objects,
)
from zipgrove.plans import holdout
from zipgrove.plans.zips import get_well_formed_zips
from zipgrove.registry import Registry
from zipgrove.staging import stage_all

# A neighbour d numbers away has weight DECAY ** d, which is negligible beyond MAX_NEIGHBOUR_OFFSET.
DECAY = 0.75
MAX_NEIGHBOUR_OFFSET = 6
STREET_WEIGHT = 0.9

_FALLBACK_GROUP_KEYS = {
    "street_zip": PARENT_KEY,
    "area_zip": ["area", "region"],
    "region_zip": ["region"],
}


def build_zip_examples(registry: Registry, day: date) -> DataFrame:
    """Return each active house with its number, parent, grandparent (area), label and split."""
    houses = get_current_rows(registry.houses, "housenum")
    houses = houses.select(*OBJECT_KEY, leading_number("housenum").alias("number"))
    labels = get_well_formed_zips(registry.houses_params, day).withColumnRenamed(
        "zip_code", "label"
    )
    edges = get_current_rows(registry.mun_hierarchy, "parentobjid")
    areas = semi_join_objects(edges, select_parent_keys(registry.mun_hierarchy))
    examples = join_objects(join_objects(houses, labels, "left"), edges, "left")
    examples = join_parent(
        examples, areas.withColumnRenamed("parentobjid", "area"), "left"
    )
    return holdout.with_split(examples)


def predict_zips(examples: DataFrame) -> DataFrame:
    """Return `predicted` and `baseline` zips for the houses in the test and missing splits.

    `examples` is the staged output of `build_zip_examples`. A house on a street with no training
    houses falls back to the most common zip of its area, then of its region. The baseline is the
    most common zip of the street, falling back to that of the region.
    """
    train = holdout.filter_training_rows(examples)
    address_key = [*PARENT_KEY, "number"]
    houses = holdout.filter_prediction_rows(examples)
    fallback_dfs = stage_all(
        *[mode_by_group(train, keys, "label") for keys in _FALLBACK_GROUP_KEYS.values()]
    )
    for (name, keys), labels in zip(
        _FALLBACK_GROUP_KEYS.items(), fallback_dfs, strict=True
    ):
        labels = broadcast_if_small(labels.withColumnRenamed("label", name))
        houses = join_skewed_lookup(houses, labels, keys, "left")

    neighbours = train.groupBy(*PARENT_KEY, F.col("number").alias("neighbour"), "label")
    offsets = F.explode(
        F.sequence(F.lit(-MAX_NEIGHBOUR_OFFSET), F.lit(MAX_NEIGHBOUR_OFFSET))
    )
    nearby_numbers = (
        select_distinct_keys(houses, [*address_key, "street_zip"])
        .dropna()
        .withColumn("offset", offsets)
    )
    # Spark's size estimate ignores the exploded offsets, so hint a merge join to avoid a broadcast.
    nearby_numbers = nearby_numbers.withColumn(
        "neighbour", F.col("number") + F.col("offset")
    ).hint("merge")
    is_street_zip = (F.col("label") == F.col("street_zip")).cast("int")
    votes = F.sum(F.col("houses") * F.pow(F.lit(DECAY), F.abs("offset")))
    top_voted_zips = (
        join_skewed_lookup(
            nearby_numbers,
            neighbours.agg(count_rows("houses")),
            [*PARENT_KEY, "neighbour"],
        )
        .groupBy(*address_key, "label", "street_zip")
        .agg((votes + is_street_zip * STREET_WEIGHT).alias("votes"))
        .filter(F.col("votes") > STREET_WEIGHT)
        .groupBy(*address_key)
        .agg(F.min_by("label", F.struct(-F.col("votes"), "label")).alias("elected_zip"))
    )

    houses = join_skewed_lookup(houses, top_voted_zips, address_key, "left")
    return houses.select(
        *OBJECT_KEY,
        "split",
        "label",
        F.coalesce("elected_zip", "street_zip", "area_zip", "region_zip").alias(
            "predicted"
        ),
        F.coalesce("street_zip", "region_zip").alias("baseline"),
    )
