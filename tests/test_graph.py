"""Compare graph algorithms with brute force. Each test runs many graphs at once, one per region."""

import random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, uses_broadcast
from zipgrove.operators import graph
from zipgrove.staging import stage

SCOPE_COLUMNS = ["region"]
CHAIN_LENGTH = 150


def shuffled_chain(seed):
    nodes = random.Random(seed).sample(range(1, 1000), CHAIN_LENGTH)
    return list(zip(nodes, nodes[1:]))


def chain_with_cycle(seed, tail):
    """Return the edges of a long chain that enters a cycle after `tail` nodes."""
    chain = shuffled_chain(seed)
    return [*chain, (chain[-1][1], chain[tail][0])]


@pytest.fixture(scope="module")
def graphs():
    """Return edge lists with multiple parents, nested cycles, duplicates, nulls and long chains."""
    rng = random.Random(2)
    small_graphs = [
        [(rng.randrange(12), rng.choice([None, *range(12)])) for _ in range(size)]
        for size in range(30)
    ]
    return [*small_graphs, shuffled_chain(1), chain_with_cycle(2, tail=60)]


@pytest.fixture(scope="module")
def pointers():
    """Return graphs in which each node has exactly one target, either a node or null."""
    rng = random.Random(3)
    small_graphs = [
        {node: rng.choice([None, *range(size)]) for node in range(size)}
        for size in range(1, 25)
    ]
    chain = shuffled_chain(1)
    long_chains = [
        [*chain, (chain[-1][1], None)],
        chain_with_cycle(2, tail=60),
        chain_with_cycle(3, tail=0),
    ]
    return [*small_graphs, *map(dict, long_chains)]


def make_edges_df(spark, graphs):
    rows = [(region, *edge) for region, edges in enumerate(graphs) for edge in edges]
    schema = "region bigint, node bigint, target bigint"
    return stage(spark.createDataFrame(rows, schema).coalesce(2))


def shortest_distances(edges, start):
    """Return the shortest distance to each node reachable from `start` in one or more steps."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {target for node, target in edges if node in frontier} - {
            None,
            *distances,
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


def transitive_closure(edges):
    return {node: shortest_distances(edges, node) for node, _ in edges}


def follow_pointers(targets, node):
    path = []
    while node in targets and node not in path:
        path.append(node)
        node = targets[node]
    return path


def test_propagate_min(spark, graphs):
    rng = random.Random(4)
    values, expected = [], []
    for region, edges in enumerate(graphs):
        start_nodes = [node for node, _ in edges[:1] + edges[3::7]]
        initial_values = {node: rng.choice([None, *range(50)]) for node in start_nodes}
        values += [(region, node, value) for node, value in initial_values.items()]
        values_by_node = {}
        for node, value in initial_values.items():
            for target in {node, *shortest_distances(edges, node)}:
                values_by_node.setdefault(target, set()).add(value)
        for node, candidates in values_by_node.items():
            expected.append((region, node, min(candidates - {None}, default=None)))

    values_df = spark.createDataFrame(
        values, "region bigint, node bigint, value bigint"
    )
    result = graph.propagate_min(values_df, make_edges_df(spark, graphs), SCOPE_COLUMNS)
    assert to_multiset(result.select("region", "node", "value")) == to_multiset(
        expected
    )


def test_find_reachable_pairs(spark, graphs):
    expected = [
        (region, node, target, distance)
        for region, edges in enumerate(graphs)
        for node, distances in transitive_closure(edges).items()
        for target, distance in distances.items()
        if target != node
    ]
    result = graph.find_reachable_pairs(make_edges_df(spark, graphs), SCOPE_COLUMNS)
    assert to_multiset(
        result.select("region", "node", "target", "distance")
    ) == to_multiset(expected)


def test_find_cycle_members(spark, graphs):
    expected = []
    for region, edges in enumerate(graphs):
        closure = transitive_closure(edges)
        for node in closure:
            if cycle_members := [
                other for other in closure[node] if node in closure.get(other, ())
            ]:
                expected.append((region, node, min(cycle_members)))
    result = graph.find_cycle_members(make_edges_df(spark, graphs), SCOPE_COLUMNS)
    assert to_multiset(result.select("region", "node", "loop_id")) == to_multiset(
        expected
    )


def test_connected_components(spark, graphs):
    expected = set()
    for region, edges in enumerate(graphs):
        edges = [(a, b) for a, b in edges if b is not None and a != b]
        undirected_edges = edges + [(b, a) for a, b in edges]
        expected |= {
            (region, frozenset(reachable))
            for reachable in transitive_closure(undirected_edges).values()
        }

    members = {}
    for row in graph.connected_components(
        make_edges_df(spark, graphs), SCOPE_COLUMNS
    ).collect():
        members.setdefault((row.region, row.component), set()).add(row.node)
    assert {
        (region, frozenset(nodes)) for (region, _), nodes in members.items()
    } == expected


def test_walk_paths(spark, pointers):
    expected = [
        (region, node, follow_pointers(targets, node))
        for region, targets in enumerate(pointers)
        for node in targets
    ]
    result = graph.walk_paths(
        make_edges_df(spark, [targets.items() for targets in pointers]), SCOPE_COLUMNS
    )
    assert to_multiset(result.select("region", "node", "path.node")) == to_multiset(
        expected
    )


def check_chain_ends(spark, pointers):
    expected = []
    for region, targets in enumerate(pointers):
        for node in targets:
            path = follow_pointers(targets, node)
            expected.append(
                (region, node, path[-1], len(path), targets[path[-1]] is not None)
            )
    result = graph.find_chain_ends(
        make_edges_df(spark, [targets.items() for targets in pointers]), SCOPE_COLUMNS
    )
    assert to_multiset(
        result.select("region", "node", "last", "length", "loops")
    ) == to_multiset(expected)


def test_find_chain_ends(spark, pointers):
    check_chain_ends(spark, pointers)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(size=st.integers(1, 9))
def test_find_chain_ends_when_one_chain_spans_the_graph(spark, size):
    chain = {node: node + 1 for node in range(size - 1)}
    check_chain_ends(
        spark,
        [{**chain, size - 1: last_target} for last_target in [None, *range(size)]],
    )


def test_propagate_min_does_not_broadcast_the_graph(spark, staged):
    key_schema = "region bigint, node bigint"
    edges_df = spark.createDataFrame(
        [(1, n, n + 1) for n in range(9)], f"{key_schema}, target bigint"
    )
    values_df = spark.createDataFrame([(1, 0, 7)], f"{key_schema}, value bigint")
    result = graph.propagate_min(stage(values_df), stage(edges_df), ["region"])
    assert to_multiset(result.select("node", "value")) == to_multiset(
        (n, 7) for n in range(10)
    )
    assert not any(uses_broadcast(df) for df, _ in staged)
