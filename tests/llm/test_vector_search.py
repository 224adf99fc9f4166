import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset
from zipgrove.llm.vector_search import (
    PivotIndex,
    quantize_embedding,
    compute_score_upper_bounds,
)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def generate_clustered_vectors(rng, scale):
    """Generate tight clusters with many duplicate vectors and a few of mismatched dimensions."""
    centroids = [[rng.randrange(-scale, scale) for _ in range(6)] for _ in range(8)]
    vectors = [
        [x + rng.randrange(-2, 3) for x in rng.choice(centroids)] for _ in range(400)
    ]
    vectors += [centroids[0]] * 200 + [[0] * 6, [], [scale], [1] * 8]
    return dict(zip(rng.sample(range(-2000, 2000), len(vectors)), vectors))


@pytest.mark.parametrize("scale", [4, 100, 1 << 29])
def test_search_matches_brute_force(spark, scale):
    vectors = generate_clustered_vectors(random.Random(scale), scale)
    queries = dict([*vectors.items()][::7] + [*vectors.items()][-4:]) | {9999: [3] * 10}
    dirty_rows = [
        (None, [1]),
        (3000, None),
        (3001, [1, None]),
        next(iter(vectors.items())),
    ]
    index = PivotIndex.build(
        table(spark, [*vectors.items(), *dirty_rows]), page_rows=40
    )
    hits_df = index.search(table(spark, [*queries.items(), *dirty_rows]), k=10)
    assert to_multiset(hits_df) == to_multiset(brute_force.top_k(vectors, queries, 10))


def test_raising_score_thresholds_across_pages_preserves_ties(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    vectors = generate_clustered_vectors(random.Random(6), 4)
    queries = dict([*vectors.items()][::9])
    index = PivotIndex.build(table(spark, list(vectors.items())), page_rows=16)
    hits_df = index.search(table(spark, list(queries.items())), k=25)
    assert to_multiset(hits_df) == to_multiset(brute_force.top_k(vectors, queries, 25))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_vectors_when_k_exceeds_index_size(spark, count):
    vectors = {vec_id: [vec_id, -1] for vec_id in range(count)}
    vectors_df = table(spark, list(vectors.items()))
    hits_df = PivotIndex.build(vectors_df).search(vectors_df, 20)
    assert to_multiset(hits_df) == to_multiset(brute_force.top_k(vectors, vectors, 20))


def test_score_upper_bounds_are_valid_and_prune_distant_rings():
    rng = np.random.default_rng(10)
    pivot = np.array([100.0, 0, 0])
    ring = (pivot + rng.integers(-5, 6, (50, 3))).astype(int)
    queries = np.vstack([[0, 100, 0], rng.integers(-150, 150, (200, 3))])
    distances = np.linalg.norm(ring - pivot, axis=1)
    max_norm = np.linalg.norm(ring, axis=1).max()
    bounds = compute_score_upper_bounds(
        queries, pivot, distances.min(), distances.max(), max_norm
    )
    assert (bounds >= queries @ ring.T).all()
    assert bounds[0] < 1000


def test_quantize_returns_null_for_null_or_non_finite_values(spark):
    embeddings = [[0.5, -0.01], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(
        [[vector] for vector in embeddings], "embedding array<float>"
    )
    results = [
        row[0]
        for row in df.select(quantize_embedding(F.col("embedding"), 64)).collect()
    ]
    assert results == [[32, -1], [], None, None, None, None]
