"""Lookups for individual objects, their ancestors and their codes."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove import codes
from zipgrove.codes import OBJECT_KEY
from zipgrove.operators.aggregates import select_distinct_keys, pivot_params
from zipgrove.operators.filters import (
    filter_active,
    filter_by_levels,
    region_first,
    filter_by_objectids,
)
from zipgrove.operators.hierarchy import find_ancestor_edges, collect_parent_ids
from zipgrove.operators.joins import (
    join_objects,
    join_params_as_of,
    join_parent,
    join_address_objects,
)
from zipgrove.registry import Registry
from zipgrove.staging import IterationState, stage

log = logging.getLogger(__name__)

# Real ancestor chains are about eight levels deep, so exceeding this depth indicates a cycle.
MAX_LINEAGE_DEPTH = 32

HOUSE_ATTRIBUTES = {
    "zip_code": codes.ZIP,
    "okato": codes.OKATO,
    "oktmo": codes.OKTMO,
    "cadastral": codes.CADASTRAL,
    "kladr": codes.KLADR,
}


def get_object_lineage(
    registry: Registry, requests: DataFrame, max_depth: int = MAX_LINEAGE_DEPTH
) -> DataFrame:
    """Return all current and historical administrative ancestor chains of the requested objects.

    Depth 1 holds an object's own edges. Inactive and expired edges are included, and each edge is
    joined to every version of its address object.
    """
    ancestor_edges = find_ancestor_edges(registry.adm_hierarchy, requests, max_depth)
    enriched_edges = join_address_objects(ancestor_edges, registry.addressobjects)
    return enriched_edges.select(
        *ancestor_edges.columns, "version_id", "typename", "name", "level"
    )


def lookup_lineage(
    registry: Registry, region: int, objectid: int, max_depth: int = MAX_LINEAGE_DEPTH
) -> DataFrame:
    """Run `get_object_lineage` for one object, logging a warning if a chain exceeds `max_depth`.

    Ancestors are collected breadth-first, so that every scan filters on known ids.
    """
    registry = registry.in_regions([region])
    visited, frontier = set(), {objectid}
    for _ in range(max_depth + 1):
        visited |= frontier
        frontier = collect_parent_ids(registry.adm_hierarchy, frontier) - visited
        if not frontier:
            break
    pruned_registry = registry.replacing(
        adm_hierarchy=stage(filter_by_objectids(registry.adm_hierarchy, visited)),
        addressobjects=filter_by_objectids(registry.addressobjects, visited),
    )
    lineage = get_object_lineage(
        pruned_registry,
        filter_by_objectids(pruned_registry.adm_hierarchy, [objectid]),
        max_depth,
    )
    if not unfinished_lineages(lineage, pruned_registry, max_depth).isEmpty():
        log.warning(
            "A chain of %s/%s goes on beyond depth %s", region, objectid, max_depth
        )
    return lineage


def unfinished_lineages(
    lineage: DataFrame, registry: Registry, max_depth: int = MAX_LINEAGE_DEPTH
) -> DataFrame:
    """Return region and start_objectid for objects with a chain truncated at `max_depth`."""
    frontier = IterationState.first(lineage.filter(F.col("depth") == max_depth))
    edges = (
        registry.adm_hierarchy if frontier.pending else registry.adm_hierarchy.limit(0)
    )
    truncated = join_parent(
        frontier.rows, select_distinct_keys(edges, OBJECT_KEY), "left_semi"
    )
    return select_distinct_keys(truncated, ["region", "start_objectid"])


def object_codes(
    registry: Registry,
    day: date,
    levels: Iterable[int] = (
        codes.REGION,
        codes.MUNICIPALITY,
        codes.CITY,
        codes.SETTLEMENT,
    ),
    typeids: Iterable[int] = (codes.OKATO, codes.KLADR),
) -> DataFrame:
    """Join active object rows at `levels` to their codes as of `day`, without deduplicating."""
    objects = filter_by_levels(filter_active(registry.addressobjects), levels)
    object_names = objects.select(*OBJECT_KEY, "typename", "name")
    return region_first(
        join_params_as_of(object_names, registry.addr_obj_params, typeids, day)
    )


def get_house_attributes(registry: Registry, day: date) -> DataFrame:
    """Return one row per active house: its zip, classifier codes and cadastral number on `day`."""
    houses = select_distinct_keys(filter_active(registry.houses), OBJECT_KEY)
    attributes = pivot_params(registry.houses_params, day, HOUSE_ATTRIBUTES)
    return region_first(join_objects(houses, attributes, "left"))
