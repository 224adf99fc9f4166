"""An autocomplete table for address forms, so that users select a street instead of typing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, PARENT_KEY, STREET
from zipgrove.functions.addresses import word_prefixes, tokenize_address
from zipgrove.operators.aggregates import (
    count_rows,
    get_current_rows,
    select_distinct_keys,
)
from zipgrove.operators.filters import filter_active, filter_by_levels
from zipgrove.operators.hierarchy import select_parent_keys
from zipgrove.operators.joins import join_objects
from zipgrove.registry import Registry


def build_street_suggestions(registry: Registry, count: int = 10) -> DataFrame:
    """Return the top `count` street suggestions for each parent object and word prefix (`typed`).

    A street is listed under its current administrative parent and indexed by every word of its
    current name. Normalize input with `tokenize_address` before looking it up. Streets are ranked
    by active house count descending, then by objectid. Each task applies the `count` limit before
    the shuffle, so a city with many streets does not cause skew.
    """
    edges = get_current_rows(registry.adm_hierarchy, "parentobjid")
    houses = join_objects(
        select_distinct_keys(filter_active(registry.houses), OBJECT_KEY), edges
    )
    house_counts = (
        select_parent_keys(houses).groupBy(*OBJECT_KEY).agg(count_rows("house_count"))
    )
    objects = get_current_rows(registry.addressobjects, "typename", "name", "level")
    streets = join_objects(filter_by_levels(objects, [STREET]), edges)
    rank_window = Window.partitionBy(*PARENT_KEY, "typed").orderBy(
        F.desc("house_count"), "objectid"
    )
    return (
        join_objects(streets, house_counts, "left")
        .fillna(0, ["house_count"])
        .withColumn("typed", F.explode(word_prefixes(tokenize_address("name"))))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= count)
        .select(
            *["region", "parentobjid", "typed", F.col("rank_no").cast("bigint")],
            *["objectid", "typename", "name", "house_count"],
        )
    )
