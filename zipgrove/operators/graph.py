"""Graph algorithms implemented as iterative joins. All terminate on cycles without a depth limit.

Edges are directed from `node` to `target`. The `scope` columns, such as the region, identify
independent graphs. Each iteration is staged on shared storage, so losing an executor only
requires recomputing one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipgrove.operators.aggregates import (
    count_rows,
    select_distinct_keys,
    min_by_group,
    union_all,
)
from zipgrove.operators.joins import join_skewed_lookup, semi_join
from zipgrove.staging import IterationState, stage

# Number of hops that `propagate_min` combines into one Spark job.
_HOPS_PER_PASS = 3
# A graph that has not converged after this many passes is unusually deep, so add shortcut edges.
_PASSES_WITHOUT_SHORTCUTS = 2
# Number of initial passes in which `find_cycle_members` trims source and sink nodes.
_TRIM_PASSES = 3


def _reverse_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.select(
        *scope, F.col("target").alias("node"), F.col("node").alias("target")
    )


def _join_target_state(
    df: DataFrame, states: DataFrame, scope: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to the state of its target node, added as the struct column `ahead`."""
    state_cols = [column for column in states.columns if column not in scope]
    target_states = states.select(
        *scope, F.col("node").alias("target"), F.struct(*state_cols).alias("ahead")
    )
    return join_skewed_lookup(df, target_states, ["target", *scope], how)


def propagate_min(
    values: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Propagate values along edges and return each reached node's minimum, including its own value.

    `values` has one row per start node and any number of value columns. Aggregating at every hop
    bounds intermediate results by the size of the graph. In deep graphs, shortcut edges of doubling
    length make the number of passes logarithmic in the depth. Both inputs should be staged.

    Both sides of each join are about as large as the graph, so neither is ever broadcast.
    """
    node_key = ["node", *scope]
    value_cols = [column for column in values.columns if column not in node_key]
    is_improved = F.col("improved")
    state = IterationState.first(
        _propagate_frontier(values, values, edges, scope, value_cols), is_improved
    )
    shortcuts = min_by_group(edges, node_key, "target")
    num_passes = 1
    while state.pending:
        frontier = state.rows.filter(is_improved)
        pass_edges = edges
        if num_passes >= _PASSES_WITHOUT_SHORTCUTS:
            doubled_shortcuts = _join_target_state(
                shortcuts.hint("merge"), shortcuts, scope
            )
            shortcuts = stage(doubled_shortcuts.select(*node_key, "ahead.target"))
            frontier = state.rows
            pass_edges = edges.unionByName(shortcuts)
        state = state.then(
            _propagate_frontier(state.rows, frontier, pass_edges, scope, value_cols),
            is_improved,
        )
        num_passes += 1
    return state.rows.drop("improved")


def _propagate_frontier(
    state_df: DataFrame,
    frontier: DataFrame,
    edges: DataFrame,
    scope: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Propagate the frontier for one pass. Only nodes improved by the last hop stay active."""
    node_key = ["node", *scope]
    candidates = [state_df.select(*node_key, *value_cols, F.lit(True).alias("moved"))]
    for hop in range(1, _HOPS_PER_PASS + 1):
        messages = frontier.join(edges.hint("merge"), node_key).withColumn(
            "node", F.col("target")
        )
        frontier = min_by_group(messages.dropna(subset="node"), node_key, *value_cols)
        candidates.append(frontier.withColumn("moved", F.lit(hop < _HOPS_PER_PASS)))

    is_improved = ~F.max("moved")
    for column in value_cols:
        is_improved |= ~F.min(column).eqNullSafe(
            F.min(F.when(F.col("moved"), F.col(column)))
        )
    min_exprs = [F.min(column).alias(column) for column in value_cols]
    return (
        union_all(candidates)
        .groupBy(*node_key)
        .agg(*min_exprs, is_improved.alias("improved"))
    )


def find_reachable_pairs(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the transitive closure, without self-pairs, with each pair's shortest `distance`.

    Each iteration extends only the longest known paths, doubling the maximum path length.
    """
    pair_key = ["node", "target", *scope]
    is_not_self_pair = F.col("node") != F.col("target")
    direct_pairs = select_distinct_keys(edges.filter(is_not_self_pair), pair_key)
    state = IterationState.first(
        direct_pairs.withColumn("distance", F.lit(1).cast("bigint"))
    )
    max_distance = 1
    while state.pending:
        extended = _join_target_state(
            state.rows.filter(F.col("distance") == max_distance), state.rows, scope
        )
        extended = extended.select(
            *scope,
            "node",
            "ahead.target",
            (F.col("ahead.distance") + max_distance).alias("distance"),
        )
        max_distance *= 2
        shortest = min_by_group(
            state.rows.unionByName(extended.filter(is_not_self_pair)),
            pair_key,
            "distance",
        )
        state = state.then(shortest, F.col("distance") == max_distance)
    return state.rows


def find_nearest_sources(
    sources: DataFrame,
    edges: DataFrame,
    scope: Sequence[str],
    kind_col: str,
    count: int,
) -> DataFrame:
    """Return the `count` nearest reachable sources per node and kind, including the node itself.

    `sources` holds distinct nodes with their kind in `kind_col`. Returns `source` and `distance`,
    breaking ties by the smaller source. Each iteration doubles the search radius and keeps only
    the nearest sources so far, which avoids materialising all pairs of a long chain. `edges`
    should be staged.
    """
    group_key = ["node", kind_col, *scope]
    distance_window = Window.partitionBy(*group_key).orderBy("distance", "source")
    initial_cols = {"source": F.col("node"), "distance": F.lit(0).cast("bigint")}
    state = IterationState.first(sources.select(*group_key).withColumns(initial_cols))
    stride = 1
    while state.pending:
        if stride > 1:
            doubled_edges = _join_target_state(edges, edges, scope).select(
                "node", *scope, "ahead.target"
            )
            edges = stage(doubled_edges.distinct())
        candidates = _join_target_state(edges, state.rows, scope).select(
            *["node", f"ahead.{kind_col}", *scope, "ahead.source"],
            (F.col("ahead.distance") + stride).alias("distance"),
        )
        nearest = min_by_group(
            state.rows.unionByName(candidates), [*group_key, "source"], "distance"
        )
        nearest = nearest.withColumn("place", F.row_number().over(distance_window))
        stride *= 2
        # A node's nearest source is also among the nearest for every node on the path to it. So
        # if no source lies at the current search radius, none can lie beyond it.
        is_at_radius = F.col("distance") == stride - 1
        state = state.then(
            nearest.filter(F.col("place") <= count).drop("place"), is_at_radius
        )
    return state.rows


def walk_paths(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the `path` from each node, given one row and at most one target per node.

    A path is an array of structs in visit order, each holding a node and its other columns.
    It stops before a target that is missing from `nodes` or was already visited.
    """
    node_key = ["node", *scope]
    struct_cols = [
        column for column in nodes.columns if column not in (*scope, "target")
    ]
    has_target = F.col("target").isNotNull()
    initial_path = F.array(F.struct(*struct_cols)).alias("path")
    state = IterationState.first(
        nodes.select(*node_key, "target", initial_path), has_target
    )
    while state.pending:
        # Once a path revisits a node, all subsequent nodes are duplicates as well.
        num_distinct = F.array_size(F.array_union("path.node", "ahead.path.node"))
        extended_path = F.coalesce(
            F.slice(F.concat("path", "ahead.path"), 1, num_distinct), F.col("path")
        )
        next_target = F.col("ahead.target")
        extended = (
            _join_target_state(state.rows.filter(has_target), state.rows, scope, "left")
            .withColumn("path", extended_path)
            .withColumn(
                "target",
                F.when(~F.array_contains("path.node", next_target), next_target),
            )
        )
        state = state.then(
            state.rows.filter(~has_target).unionByName(extended.drop("ahead")),
            has_target,
        )
    return state.rows.select(*node_key, "path")


def find_chain_ends(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find the end of the chain from each node, using linear space regardless of chain length.

    Each node has one row, and its target is another row's node or null. Returns the `last` node
    visited, the chain's `length` in nodes, and whether it `loops` back to a visited node.
    `links` should be staged.
    """
    node_key = ["node", *scope]
    acyclic_walks, cyclic_walks = _run_pointer_jumping(links, scope)
    acyclic_walks = acyclic_walks.select(
        *node_key, "last", "length", F.lit(False).alias("loops")
    )
    if cyclic_walks is None:
        return acyclic_walks

    # Every cyclic walk now targets a cycle member, and every member is the target of some walk.
    member_keys = select_distinct_keys(
        cyclic_walks.withColumn("node", F.col("target")), node_key
    )
    members = stage(
        cyclic_walks.join(member_keys, node_key)
        .select(*node_key, "smallest")
        .join(links, node_key)
    )
    cycle_key = ["smallest", *scope]
    cycle_sizes = members.groupBy(*cycle_key).agg(count_rows("loop_size"))
    # A chain that enters a cycle at a given member ends at that member's predecessor in the cycle.
    exits = join_skewed_lookup(members, cycle_sizes, cycle_key).select(
        *scope, F.col("target").alias("last"), F.col("node").alias("exit"), "loop_size"
    )
    tails = links.join(cyclic_walks, node_key, "left_semi").join(
        members, node_key, "left_anti"
    )
    truncated_links = tails.unionByName(
        members.select(*node_key), allowMissingColumns=True
    )
    entries, _ = _run_pointer_jumping(truncated_links, scope)
    cyclic_ends = join_skewed_lookup(entries, exits, ["last", *scope]).select(
        *node_key,
        F.col("exit").alias("last"),
        (F.col("length") + F.col("loop_size") - 1).alias("length"),
        F.lit(True).alias("loops"),
    )
    return acyclic_walks.unionByName(cyclic_ends)


def _run_pointer_jumping(
    links: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Run pointer jumping from every node. Return the finished walks and the cyclic ones, if any.

    Each walk tracks its `last` and `smallest` node, its `length`, and its next `target`.
    Cyclic walks are extended until they have traversed their entire cycle.
    """
    node_key = ["node", *scope]
    has_target = F.col("target").isNotNull()
    initial_cols = {
        "last": F.col("node"),
        "smallest": F.col("node"),
        "length": F.lit(1).cast("bigint"),
    }
    state = IterationState.first(
        links.select(*node_key, "target").withColumns(initial_cols), has_target
    )
    finished = [state.rows.filter(~has_target)]

    def double_walks(current_state: IterationState) -> IterationState:
        """Double the unfinished walks. Only those are rewritten, so late iterations are cheap."""
        unfinished = current_state.rows.filter(has_target)
        joined = _join_target_state(
            unfinished, union_all([unfinished, *finished]), scope
        ).select(
            *node_key,
            "ahead.target",
            "ahead.last",
            F.least("smallest", "ahead.smallest").alias("smallest"),
            (F.col("length") + F.col("ahead.length")).alias("length"),
        )
        return IterationState.first(joined, has_target)

    # While any acyclic walk is pending, each iteration finishes at least one.
    walk_length, prev_pending = 1, None
    while state.pending not in (0, prev_pending):
        prev_pending = state.pending
        state = double_walks(state)
        walk_length = walk_length * 2
        finished.append(state.rows.filter(~has_target))
    if not state.pending:
        return union_all(finished), None

    max_node_count = state.rows.groupBy(*scope).count().agg(F.max("count")).first()[0]
    while walk_length < max_node_count:
        state = double_walks(state)
        walk_length = walk_length * 2
    return union_all(finished), state.rows


def find_cycle_members(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the nodes on cycles, with their strongly connected component's minimum as `loop_id`.

    Each node is labelled with the smallest node that reaches it and the smallest that it reaches.
    If the two labels match, it belongs to that node's component. An edge whose endpoints have
    different labels cannot be on a cycle, so it is dropped and the remaining graph is relabelled.
    """
    node_key = ["node", *scope]
    distinct_edges = select_distinct_keys(
        edges.dropna(subset="target"), [*node_key, "target"]
    )
    state = IterationState.first(_trim_edges(distinct_edges, scope))
    for _ in range(_TRIM_PASSES - 1):
        state = state.then(_trim_edges(state.rows, scope))

    member_dfs = [edges.select(*node_key, F.col("node").alias("loop_id")).limit(0)]
    while state.pending:
        labels = _compute_reachability_labels(state.rows, scope)
        min_reachable = F.col("above")
        min_reaching = F.col("below")
        labelled_edges = _join_target_state(
            join_skewed_lookup(state.rows, labels, node_key), labels, scope
        )
        labels_match = (min_reachable == F.col("ahead.above")) & (
            min_reaching == F.col("ahead.below")
        )
        candidate_edges = stage(labelled_edges.filter(labels_match).drop("ahead"))
        is_resolved = min_reachable == min_reaching
        member_dfs.append(
            candidate_edges.filter(is_resolved).select(
                *node_key, F.col("above").alias("loop_id")
            )
        )
        state = state.then(
            candidate_edges.filter(~is_resolved).select(*node_key, "target")
        )
    return union_all(member_dfs).distinct()


def _trim_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Drop edges from nodes with no incoming edge, then edges to nodes with no outgoing edge."""
    node_key = ["node", *scope]
    inner_edges = semi_join(edges, _reverse_edges(edges, scope), node_key)
    return _join_target_state(
        inner_edges, select_distinct_keys(inner_edges, node_key), scope, "left_semi"
    )


def _compute_reachability_labels(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each node with the smallest node that reaches it (`below`) and it reaches (`above`).

    Both minimums include the node itself.
    """
    reversed_edges = _reverse_edges(edges, scope)
    bidirectional_edges = edges.withColumn("forward", F.lit(True)).unionByName(
        reversed_edges.withColumn("forward", F.lit(False))
    )
    nodes = select_distinct_keys(bidirectional_edges, ["node", *scope]).select(
        "*",
        F.col("node").alias("label"),
        F.explode(F.array(F.lit(True), F.lit(False))).alias("forward"),
    )
    return (
        propagate_min(stage(nodes), bidirectional_edges, [*scope, "forward"])
        .groupBy("node", *scope)
        .agg(
            F.min(F.when(F.col("forward"), F.col("label"))).alias("below"),
            F.min(F.when(~F.col("forward"), F.col("label"))).alias("above"),
        )
    )


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each node that is connected to another with its `component`, a representative member.

    Edges are treated as undirected. Each iteration merges every node into the member of its
    neighbourhood with the smallest hash. Reseeding the hash each iteration shrinks any graph, long
    chains included, by a constant fraction on average (randomised contraction; Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    node_key = ["node", *scope]
    is_not_self_loop = F.col("node") != F.col("target")
    state = IterationState.first(
        select_distinct_keys(edges.filter(is_not_self_loop), [*node_key, "target"])
    )
    mappings = []
    while state.pending:
        bidirectional_edges = state.rows.unionByName(_reverse_edges(state.rows, scope))
        hashed_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(mappings)), endpoint).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("node", "target")
        ]
        mapping = stage(
            bidirectional_edges.groupBy(*node_key).agg(
                F.min(F.least(*hashed_endpoints))["node"].alias("component")
            )
        )
        mappings.append(mapping)
        contracted = _join_target_state(
            join_skewed_lookup(state.rows, mapping, node_key), mapping, scope
        ).select(
            *scope,
            F.least("component", "ahead.component").alias("node"),
            F.greatest("component", "ahead.component").alias("target"),
        )
        state = state.then(contracted.filter(is_not_self_loop).distinct())

    components = (
        mappings.pop()
        if mappings
        else state.rows.withColumnRenamed("target", "component")
    )
    for mapping in reversed(mappings):
        mapping_edges = mapping.withColumnRenamed("component", "target")
        joined = _join_target_state(mapping_edges, components, scope, "left")
        components = joined.select(
            *node_key, F.coalesce("ahead.component", "target").alias("component")
        )
    return components
