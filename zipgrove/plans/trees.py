"""Hierarchy traversals: full addresses, ancestors, cycles and postal zones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove import codes, tables
from zipgrove.codes import OBJECT_KEY, PARENT_KEY
from zipgrove.functions.text import join_non_empty
from zipgrove.operators import graph
from zipgrove.operators.aggregates import (
    count_rows,
    get_current_rows,
    select_distinct_keys,
    top_row_by_group,
    min_by_group,
    union_all,
)
from zipgrove.operators.filters import (
    filter_active,
    is_active,
    is_reference_set,
    filter_by_param_types,
    filter_valid_on,
)
from zipgrove.operators.hierarchy import (
    ANCESTOR_KEY,
    Tree,
    ancestry,
    rename_to_ancestor_key,
    to_graph_edges,
    count_descendant_houses,
    get_parent_links,
    select_parent_keys,
    split_by_parent_count,
)
from zipgrove.operators.joins import (
    join_skewed_lookup,
    join_objects,
    join_parent,
    semi_join_objects,
    anti_join,
)
from zipgrove.plans.zips import get_non_null_zips, zip_rows
from zipgrove.registry import Registry
from zipgrove.staging import stage, stage_all

HIERARCHIES = (tables.ADM_HIERARCHY, tables.MUN_HIERARCHY)
_TREE_KEY = ["table_name", "region"]


def hierarchy_closure(hierarchy: DataFrame) -> DataFrame:
    """Return the transitive closure of active edges, with the shortest distance to each ancestor.

    An ancestor must have an active edge of its own. Self-pairs are excluded.
    """
    links = stage(get_parent_links(filter_active(hierarchy)))
    non_leaf_links = stage(semi_join_objects(links, select_parent_keys(links)))
    traversable_links = join_parent(
        non_leaf_links, select_distinct_keys(non_leaf_links, OBJECT_KEY), "left_semi"
    )
    ancestors = ancestry(traversable_links, non_leaf_links).withColumn(
        "distance", F.col("distance") + 1
    )
    single_parent, multi_parent = split_by_parent_count(links)
    pair_key = [*OBJECT_KEY, "ancestor_objectid"]
    return (
        join_parent(single_parent, ancestors)
        .select(*pair_key, "distance")
        .unionByName(
            min_by_group(join_parent(multi_parent, ancestors), pair_key, "distance")
        )
        .filter(F.col("objectid") != F.col("ancestor_objectid"))
    )


def build_place_paths(registry: Registry) -> DataFrame:
    """Build the `path` from each current address object up the current administrative edges.

    The path holds node (the objectid), typename, name and level for the object, then each ancestor.
    """
    objects = get_current_rows(registry.addressobjects, "typename", "name", "level")
    edges = semi_join_objects(
        get_current_rows(registry.adm_hierarchy, "parentobjid"), registry.addressobjects
    )
    paths = graph.walk_paths(
        to_graph_edges(join_objects(objects, edges, "left")), ["region"]
    )
    return paths.withColumnRenamed("node", "objectid")


def resolve_street_settlements(registry: Registry) -> DataFrame:
    """Return the `path` and settlement_objectid of each parent on a current administrative edge.

    settlement_objectid is the nearest city or settlement at or above the parent, if any. Unlike in
    `build_place_paths`, the path continues through objects that have no current row.
    """
    edges = stage(get_current_rows(registry.adm_hierarchy, "parentobjid"))
    parents = stage(select_parent_keys(edges).dropna().distinct())
    objects = get_current_rows(registry.addressobjects, "typename", "name", "level")
    nodes = join_objects(
        join_objects(parents, semi_join_objects(edges, parents), "left"),
        objects,
        "left",
    )
    settlements = F.filter(
        "path", lambda place: place["level"].isin(codes.CITY, codes.SETTLEMENT)
    )
    return graph.walk_paths(to_graph_edges(nodes), ["region"]).select(
        "region",
        F.col("node").alias("objectid"),
        "path",
        F.get(settlements, 0)["node"].alias("settlement_objectid"),
    )


def full_addresses(registry: Registry) -> DataFrame:
    """Build each active house's address, root first. It is complete if it starts at a region."""
    houses = join_objects(
        get_current_rows(registry.houses, "housenum"),
        get_current_rows(registry.adm_hierarchy, "parentobjid"),
        "left",
    )
    labels = F.transform(
        "path",
        lambda place: join_non_empty(" ", F.array(place["typename"], place["name"])),
    )
    places = build_place_paths(registry).select(
        *OBJECT_KEY,
        labels.alias("labels"),
        F.col("path.level").alias("levels"),
        F.element_at("path.node", -1).alias("top"),
    )
    # A path only returns to the house in a cycle, in which case the house is its last element.
    ends_at_house = (F.col("top") == F.col("objectid")).cast("int")
    depth = F.coalesce(F.array_size("labels") - ends_at_house, F.lit(0))
    address_parts = F.coalesce(F.reverse(F.slice("labels", 1, depth)), F.array())
    return join_parent(houses, places, "left").select(
        "region",
        "objectid",
        join_non_empty(", ", F.array_append(address_parts, F.col("housenum"))).alias(
            "address"
        ),
        depth.cast("bigint").alias("depth"),
        F.get("levels", depth - 1).eqNullSafe(codes.REGION).alias("complete"),
    )


def stored_path_audit(registry: Registry) -> DataFrame:
    """Return current edges of both hierarchies whose stored path disagrees with the parent links."""
    current_edges = registry.stack(
        HIERARCHIES, lambda df: get_current_rows(df, "parentobjid", "path")
    )
    edges = stage(current_edges)
    links = to_graph_edges(edges.drop("path"))
    parents = select_distinct_keys(
        links.withColumn("node", F.col("target")), ["node", *_TREE_KEY]
    )
    paths = graph.walk_paths(
        links.join(parents, parents.columns, "left_semi"), _TREE_KEY
    ).select(
        *_TREE_KEY,
        F.col("node").alias("parentobjid"),
        F.col("path.node").alias("above"),
    )
    ancestor_ids = F.array_remove(F.coalesce("above", F.array()), F.col("objectid"))
    path_ids = F.array_append(F.reverse(ancestor_ids), F.col("objectid")).cast(
        "array<string>"
    )
    return (
        join_skewed_lookup(edges, paths, ["parentobjid", *_TREE_KEY], "left")
        .select(
            *_TREE_KEY,
            "objectid",
            F.col("path").alias("stored_path"),
            F.array_join(path_ids, ".").alias("rebuilt_path"),
        )
        .filter(~F.col("stored_path").eqNullSafe(F.col("rebuilt_path")))
    )


def hierarchy_loops(registry: Registry) -> DataFrame:
    """Return objects on a cycle of active edges, grouped by strongly connected component."""
    edges = registry.stack(
        HIERARCHIES, lambda df: filter_active(df).select(*OBJECT_KEY, "parentobjid")
    )
    members = graph.find_cycle_members(to_graph_edges(edges), _TREE_KEY)
    sizes = members.groupBy(*_TREE_KEY, "loop_id").agg(count_rows("loop_size"))
    return join_skewed_lookup(members, sizes, [*_TREE_KEY, "loop_id"]).select(
        *_TREE_KEY, F.col("node").alias("objectid"), "loop_id", "loop_size"
    )


def blocked_houses(registry: Registry, day: date) -> DataFrame:
    """Return each ancestor that blocks the zip rollup, with the reason and affected house count.

    The reason is 'unknown' (not in the registry), 'inactive' or 'no_edge' (no active edge).
    """
    parent_id = F.when(is_reference_set("parentobjid"), F.col("parentobjid"))
    edges = registry.adm_hierarchy.withColumn("parentobjid", parent_id)
    tree = Tree.active(edges, registry.addressobjects)
    ancestors = ancestry(tree.passable, select_parent_keys(tree.links))
    blockers = stage(
        anti_join(ancestors, rename_to_ancestor_key(tree.passable), ANCESTOR_KEY)
    )
    blocked_counts = (
        count_descendant_houses(
            get_non_null_zips(registry.houses_params, day), tree.links, blockers
        )
        .groupBy(*OBJECT_KEY)
        .agg(
            F.sum("house_count").alias("house_count"),
            F.min("zip_code").alias("min_zip"),
        )
    )
    active_count = F.count_if(is_active()).alias("active")
    known_objects = registry.addressobjects.groupBy(*OBJECT_KEY).agg(active_count)
    reason = (
        F.when(F.col("active").isNull(), "unknown")
        .when(F.col("active") == 0, "inactive")
        .otherwise("no_edge")
    )
    return join_objects(blocked_counts, known_objects, "left").select(
        "region", "objectid", reason.alias("reason"), "house_count", "min_zip"
    )


def inherited_attributes(
    registry: Registry,
    day: date,
    typeids: Sequence[int] = (codes.ZIP, codes.OKATO, codes.OKTMO),
) -> DataFrame:
    """Resolve each missing attribute of an active house from its nearest ancestor with one, if any."""

    def filter_valid_params(params: DataFrame) -> DataFrame:
        return filter_valid_on(filter_by_param_types(params, typeids), day).filter(
            F.col("value").isNotNull()
        )

    attribute_key = [*OBJECT_KEY, "typeid"]
    existing_types = filter_valid_params(registry.houses_params).groupBy(*OBJECT_KEY)
    existing_types = existing_types.agg(F.collect_set("typeid").alias("has"))
    houses = select_distinct_keys(filter_active(registry.houses), OBJECT_KEY)
    requested_types = F.lit(list(typeids)).cast("array<bigint>")
    missing_attributes = join_objects(houses, existing_types, "left").select(
        *OBJECT_KEY,
        F.explode(
            F.coalesce(F.array_except(requested_types, "has"), requested_types)
        ).alias("typeid"),
    )

    edges = filter_active(registry.adm_hierarchy)
    place_params = filter_valid_params(registry.addr_obj_params).select(
        *attribute_key, "startdate", "id", "value"
    )
    values, links = stage_all(
        top_row_by_group(place_params, attribute_key, ["startdate", "id"]),
        get_parent_links(semi_join_objects(edges, select_parent_keys(edges))),
    )
    # Keep the two nearest sources: for a house on a cycle, the nearest may be the house itself.
    ancestors = graph.find_nearest_sources(
        to_graph_edges(values), to_graph_edges(links), ["region"], "typeid", count=2
    )
    ancestors = ancestors.withColumnsRenamed(
        {"node": "parentobjid", "source": "ancestor_objectid"}
    )
    source = F.struct(
        (F.col("distance") + 1).alias("distance"), "ancestor_objectid", "value"
    )
    nearest_sources = join_skewed_lookup(
        ancestors, rename_to_ancestor_key(values), [*ANCESTOR_KEY, "typeid"]
    )
    nearest_sources = nearest_sources.select(
        *PARENT_KEY, "typeid", source.alias("source")
    )
    with_parents = join_objects(missing_attributes, get_parent_links(edges), "left")
    candidates = join_skewed_lookup(
        with_parents, nearest_sources, [*PARENT_KEY, "typeid"], "left"
    ).withColumn(
        "source",
        F.when(F.col("source.ancestor_objectid") != F.col("objectid"), F.col("source")),
    )
    return min_by_group(candidates, attribute_key, "source").select(
        "region",
        "objectid",
        "typeid",
        "source.value",
        F.col("source.ancestor_objectid").alias("source_objectid"),
        "source.distance",
    )


def postal_zones(registry: Registry, day: date) -> DataFrame:
    """Assign each zip in use to a zone: a connected component of zips that share streets.

    A zone is identified by its minimum zip. Each zip of a house is linked to the house's minimum
    zip, which is linked to the minimum zip of each of its streets. This connects them all without
    generating every pair.
    """
    zips = zip_rows(registry.houses_params, day).dropna(subset="zip_code")
    links = get_parent_links(
        filter_active(registry.mun_hierarchy).filter(is_reference_set("parentobjid"))
    )
    house_min_zips = zips.groupBy(*OBJECT_KEY).agg(
        F.min("zip_code").alias("node"),
        (F.min("zip_code") < F.max("zip_code")).alias("several"),
    )
    # Only the few houses with multiple zips need their objectid; deduplicate the rest per street.
    street_zips = join_objects(links, house_min_zips)
    multi_zip_id = F.when(F.col("several"), F.col("objectid"))
    street_zips = stage(street_zips.withColumn("objectid", multi_zip_id).distinct())
    street_min_zips = street_zips.groupBy(*PARENT_KEY).agg(
        F.min("node").alias("target")
    )
    multi_zip_houses = select_distinct_keys(
        street_zips.filter("several"), [*OBJECT_KEY, "node"]
    )
    edge_dfs = [
        join_skewed_lookup(street_zips, street_min_zips, PARENT_KEY),
        join_skewed_lookup(
            zips.withColumnRenamed("zip_code", "target"), multi_zip_houses, OBJECT_KEY
        ),
    ]
    components = graph.connected_components(union_all(edge_dfs, pad=True), ["region"])
    zip_components = stage(components.withColumnRenamed("node", "zip_code"))
    zones = zip_components.groupBy("region", "component").agg(
        F.min("zip_code").alias("zone_zip"), count_rows("zone_size")
    )
    return (
        select_distinct_keys(zips, ["region", "zip_code"])
        .join(
            join_skewed_lookup(zip_components, zones, ["region", "component"]),
            ["region", "zip_code"],
            "left",
        )
        .select(
            "region",
            "zip_code",
            F.coalesce("zone_zip", "zip_code").alias("zone_zip"),
            F.coalesce("zone_size", F.lit(1)).alias("zone_size"),
        )
    )
