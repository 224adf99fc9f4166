"""Upward traversal of the administrative and municipal hierarchies.

Houses far outnumber address objects, so each traversal first aggregates houses by parent and then
iterates over the address objects only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, PARENT_KEY
from zipgrove.operators import graph
from zipgrove.operators.aggregates import (
    count_rows,
    select_distinct_keys,
    deduplicate_per_object,
    min_by_group,
    union_all,
)
from zipgrove.operators.filters import (
    filter_active,
    filter_valid_on,
    filter_by_objectids,
)
from zipgrove.operators.joins import (
    join_objects,
    join_parent,
    semi_join_objects,
    hint_shuffle_if_large,
    semi_join,
)
from zipgrove.staging import IterationState, run_concurrently, stage, stage_all

ANCESTOR_KEY = ["ancestor_objectid", "region"]

# Number of depth levels that `find_ancestor_edges` combines into one Spark job.
_DEPTHS_PER_PASS = 4


def get_parent_links(edges: DataFrame) -> DataFrame:
    """Return the distinct (region, objectid, parentobjid) links in the hierarchy rows."""
    return select_distinct_keys(edges, [*OBJECT_KEY, "parentobjid"])


def select_parent_keys(edges: DataFrame) -> DataFrame:
    """Select each row's parent as (region, objectid), without deduplicating."""
    return edges.select("region", F.col("parentobjid").alias("objectid"))


def collect_parent_ids(edges: DataFrame, objectids: Iterable[int]) -> set[int]:
    """Collect the parent IDs of a small set of objects. `edges` must cover a single region."""
    parents = (
        filter_by_objectids(edges, objectids).select("parentobjid").dropna().distinct()
    )
    return {row.parentobjid for row in parents.collect()}


def to_graph_edges(links: DataFrame) -> DataFrame:
    """Rename the link columns to the names that the `graph` module expects."""
    return links.withColumnsRenamed({"objectid": "node", "parentobjid": "target"})


def rename_to_ancestor_key(objects: DataFrame) -> DataFrame:
    return objects.withColumnRenamed("objectid", "ancestor_objectid")


def ancestry(links: DataFrame, self_paired_objects: DataFrame) -> DataFrame:
    """Pair each object with every ancestor_objectid reachable via `links` and its minimum distance.

    The objects in `self_paired_objects` are also paired with themselves, at distance 0.
    """
    ancestor_pairs = graph.find_reachable_pairs(
        to_graph_edges(links), ["region"]
    ).withColumnsRenamed({"node": "objectid", "target": "ancestor_objectid"})
    self_pair_cols = {
        "ancestor_objectid": F.col("objectid"),
        "distance": F.lit(0).cast("bigint"),
    }
    return ancestor_pairs.unionByName(
        select_distinct_keys(self_paired_objects, OBJECT_KEY).withColumns(
            self_pair_cols
        )
    )


def split_by_parent_count(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split links into those of single-parent objects and those of multi-parent objects.

    Only the few multi-parent objects can reach an ancestor twice, so only their rows need a
    shuffle after the join with ancestors. `links` must be distinct and staged, and all columns
    other than parentobjid must be constant per object.
    """
    links = links.dropna(subset="parentobjid")
    group_cols = [column for column in links.columns if column != "parentobjid"]
    parent_bounds = links.groupBy(*group_cols).agg(
        F.min("parentobjid").alias("parentobjid"),
        F.max("parentobjid").alias("last_parent"),
    )
    has_single_parent = F.col("parentobjid") == F.col("last_parent")
    multi_parent_links = semi_join_objects(
        links, parent_bounds.filter(~has_single_parent)
    )
    return (
        parent_bounds.filter(has_single_parent).drop("last_parent"),
        multi_parent_links,
    )


def count_descendant_houses(
    houses: DataFrame, links: DataFrame, ancestor_pairs: DataFrame
) -> DataFrame:
    """Count the distinct houses under each ancestor by zip code, even if several paths lead to it.

    `houses` has one zip_code per house, and `ancestor_pairs` is an `ancestry` result filtered to
    the ancestors of interest. Returns region, objectid (the ancestor), zip_code and house_count.
    """
    ancestor_pairs = ancestor_pairs.select(*OBJECT_KEY, "ancestor_objectid")
    house_links = stage(join_objects(links, houses))
    single_parent_links, multi_parent_links = split_by_parent_count(house_links)
    group_cols = ["region", "ancestor_objectid", "zip_code"]
    counts_by_parent = single_parent_links.groupBy(*PARENT_KEY, "zip_code").agg(
        count_rows("house_count")
    )
    multi_parent_houses = select_distinct_keys(
        join_parent(multi_parent_links, ancestor_pairs), [*group_cols, "objectid"]
    )
    return (
        join_parent(counts_by_parent, ancestor_pairs)
        .select(*group_cols, "house_count")
        .unionByName(
            multi_parent_houses.select(*group_cols, F.lit(1).alias("house_count"))
        )
        .groupBy("region", F.col("ancestor_objectid").alias("objectid"), "zip_code")
        .agg(F.sum("house_count").alias("house_count"))
    )


@dataclass(frozen=True)
class Tree:
    """A snapshot of the valid hierarchy rows and address object rows.

    An object is *passable* if it has rows in both. Values propagate up from houses only to and
    through passable objects, so an inactive street disconnects its houses from all its ancestors.
    """

    edges: DataFrame
    objects: DataFrame

    @classmethod
    def active(cls, edges: DataFrame, objects: DataFrame) -> Tree:
        """Build the tree from the currently active rows."""
        return cls(filter_active(edges), filter_active(objects))

    @classmethod
    def on_day(cls, edges: DataFrame, objects: DataFrame, day: date) -> Tree:
        """Build the tree as of `day`, regardless of which rows are currently active."""
        return cls(filter_valid_on(edges, day), filter_valid_on(objects, day))

    def only_through(self, condition: Column) -> Tree:
        """Return a tree in which traversal stops at the first object that fails `condition`."""
        return Tree(self.edges, self.objects.filter(condition))

    @cached_property
    def links(self) -> DataFrame:
        """The staged parent links of all objects, including houses."""
        return stage(get_parent_links(self.edges))

    @cached_property
    def passable(self) -> DataFrame:
        """The staged parent links of passable objects."""
        edges = hint_shuffle_if_large(self.edges, self.objects.count())
        return stage(get_parent_links(semi_join_objects(edges, self.objects)))

    def ancestry(self, candidates: DataFrame) -> DataFrame:
        """Pair each passable object with its passable ancestors (or itself) in `candidates`."""
        ancestors = rename_to_ancestor_key(semi_join_objects(self.passable, candidates))
        return stage(
            semi_join(ancestry(self.passable, self.passable), ancestors, ANCESTOR_KEY)
        )

    def at_parents(self, values: DataFrame) -> DataFrame:
        """Return the minimum house values per parent. No other traversal step processes houses."""
        value_cols = [column for column in values.columns if column not in OBJECT_KEY]
        links = deduplicate_per_object(self.edges.select(*OBJECT_KEY, "parentobjid"))
        return min_by_group(join_objects(links, values), PARENT_KEY, *value_cols)

    def propagate_up(self, values: DataFrame) -> DataFrame:
        """Return the minimum values over each passable object's descendant houses.

        `values` has one row per house: region, objectid and any number of value columns. An
        object that receives only nulls gets null; one that receives no values is omitted.
        """
        initial_values, passable = run_concurrently(
            values.sparkSession,
            lambda: stage(
                self.at_parents(values).withColumnRenamed("parentobjid", "node")
            ),
            lambda: self.passable,
        )
        propagated = graph.propagate_min(
            initial_values, to_graph_edges(passable), ["region"]
        )
        return semi_join_objects(
            propagated.withColumnRenamed("node", "objectid"), passable.hint("merge")
        )


def find_ancestor_edges(
    edges: DataFrame, start_objects: DataFrame, max_depth: int
) -> DataFrame:
    """Return every edge on a parent chain from `start_objects`, whose own edges have depth 1.

    Chains branch wherever an object has several edges, and cycles are followed up to `max_depth`.
    Returns distinct rows of region, start_objectid, depth, edge_id, objectid and parentobjid.
    Objects with the same parent share one traversal.
    """
    edge_versions = edges.select(
        *OBJECT_KEY, F.col("id").alias("edge_id"), "parentobjid"
    ).distinct()
    start_edges, inner_edges = stage_all(
        semi_join_objects(edge_versions, start_objects),
        semi_join_objects(edge_versions, select_parent_keys(edges)),
    )
    chains = join_objects(
        _traverse_parent_chains(
            select_parent_keys(start_edges).distinct(), inner_edges, max_depth
        ),
        inner_edges,
    )
    entry_points = start_edges.select(
        "region",
        F.col("objectid").alias("start_objectid"),
        F.col("parentobjid").alias("entry"),
    )
    direct_edges = start_edges.withColumns(
        {"start_objectid": F.col("objectid"), "depth": F.lit(1).cast("bigint")}
    )
    ancestor_edges = (
        entry_points.distinct()
        .join(chains, ["entry", "region"])
        .drop("entry")
        .distinct()
    )
    return direct_edges.unionByName(ancestor_edges).select(
        "region", "start_objectid", "depth", "edge_id", "objectid", "parentobjid"
    )


def _traverse_parent_chains(
    parents: DataFrame, edges: DataFrame, max_depth: int
) -> DataFrame:
    """Return the objectids at each depth, starting from each parent (the `entry`) at depth 2."""
    frontier = parents.withColumns({"entry": F.col("objectid"), "depth": F.lit(2)})
    visited_dfs = [frontier.filter(F.col("depth") <= max_depth)]
    for depths in batched(range(3, max_depth + 1), _DEPTHS_PER_PASS):
        batch_frontiers = []
        for depth in depths:
            next_level = join_objects(frontier, edges).dropna(subset="parentobjid")
            next_level = next_level.withColumns(
                {"objectid": F.col("parentobjid"), "depth": F.lit(depth)}
            )
            frontier = select_distinct_keys(next_level, [*OBJECT_KEY, "entry", "depth"])
            batch_frontiers.append(frontier)
        is_deepest = F.col("depth") == depths[-1]
        state = IterationState.first(union_all(batch_frontiers), is_deepest)
        visited_dfs.append(state.rows)
        if not state.pending:
            break
        frontier = state.rows.filter(is_deepest)
    return union_all(visited_dfs)
