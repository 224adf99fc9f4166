"""Exact maximum inner product search over integer vectors, using a pivot-distance index.

The index follows Jagadish et al., "iDistance", 2005. Vectors are sorted by their nearest pivot and
their distance to it, so consecutive vectors form a ring around the pivot. The triangle inequality
gives an upper bound on each ring's scores, and rings that cannot reach a query's top k are pruned.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipgrove.llm.arrays import (
    BatchIterator,
    flatten_list_array,
    is_run_start,
    counts_to_parent_indices,
    concat_ranges,
)
from zipgrove.llm.frames import deduplicate_by_id
from zipgrove.staging import get_shuffle_partitions, stage

# Pivots are fitted on a sample. These limits bound the sample size and the broadcast size.
MAX_PIVOTS = 1024
SAMPLES_PER_PIVOT = 32

_KMEANS_ITERATIONS = 5
_RINGS_PER_PAGE = 8
_QUERIES_PER_BLOCK = 512
_NO_SCORE_THRESHOLD = np.iinfo(np.int64).min

_ASSIGNED_VECTORS_SCHEMA = (
    "vec_id long, vector array<long>, pivot long, distance double"
)
_PAGES_SCHEMA = "pivot long, inner double, outer double, norm double, size long, first_id long, page binary"
_QUERY_BLOCKS_SCHEMA = "pivot long, near double, far double, block binary"
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Map each component to floor(scale * x); return null for any null or non-finite input."""

    def is_finite(x: Column) -> Column:
        return (F.abs(x) < float("inf")).eqNullSafe(True)

    quantized = F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    return F.when(F.forall(embedding, is_finite), quantized)


@dataclass(frozen=True)
class PivotIndex:
    """An index of staged `pages`, each holding vectors of one pivot sorted by distance to it.

    Input rows are (vec_id, vector). Rows with a null id, vector or component are dropped. Duplicate
    ids keep their greatest vector, and short vectors are zero-padded. A vector with a norm of
    2 ** 31 or more raises an error, since its scores would overflow 64 bits.
    """

    pages: DataFrame
    pivots: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, page_rows: int = 4096) -> PivotIndex:
        """Build the index. The range key includes vec_id, so identical vectors can span pages."""
        vectors = stage(_filter_valid_vectors(vectors))
        num_vectors, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        num_pivots = min(2 * num_vectors // page_rows + 1, MAX_PIVOTS)
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(num_pivots * SAMPLES_PER_PIVOT)
            .toArrow()
        )
        pivots = _fit_pivots(
            _to_matrix(sample["vector"].combine_chunks(), width or 1), num_pivots
        )
        assigned = stage(_assign_pivots(vectors, pivots, np.arange(len(pivots))))
        paginate = partial(_build_pages, width=pivots.shape[1], page_rows=page_rows)
        return cls(
            stage(
                _range_partition_and_sort(assigned, page_rows).mapInArrow(
                    paginate, _PAGES_SCHEMA
                )
            ),
            pivots,
        )

    def search(self, queries: DataFrame, k: int, skip_own: bool = True) -> DataFrame:
        """Return up to k top-scoring rows per query: query_id, rank (1-based), vec_id and score.

        Ties go to the smaller vec_id. With `skip_own`, the row with the query's id is excluded.
        Queries are processed in blocks. A seed page from the nearest pivot gives each query a
        threshold, a lower bound on its k-th score, so it only scans pages that can reach it. The
        threshold rises as a task scans successive pages for the block.
        """
        spark = queries.sparkSession
        extents = self.pages.groupBy("pivot").agg(
            F.min("inner"), F.max("outer"), F.max("norm")
        )
        extents = np.array(extents.collect()).reshape(-1, 4)
        if not len(extents):
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score long"
            )
        searcher = _PartitionSearcher(
            spark.sparkContext.broadcast((self.pivots, extents)), k, skip_own
        )

        assigned = stage(
            _assign_pivots(
                _filter_valid_vectors(queries),
                self.pivots,
                extents[:, 0].astype(np.int64),
            )
        )
        sorted_queries = _range_partition_and_sort(assigned, _QUERIES_PER_BLOCK)
        blocks = stage(
            sorted_queries.mapInArrow(searcher.form_blocks, _QUERY_BLOCKS_SCHEMA)
        )
        largest_page_id = F.min(F.struct(-F.col("size"), "first_id"))["first_id"].alias(
            "first_id"
        )
        seed_pages = self.pages.groupBy("pivot").agg(largest_page_id)
        seed_pages = self.pages.join(F.broadcast(seed_pages), ["pivot", "first_id"])
        routed = stage(
            blocks.join(seed_pages, "pivot").mapInArrow(
                searcher.route, _QUERY_BLOCKS_SCHEMA
            )
        )

        ranges_overlap = (F.col("outer") >= F.col("near")) & (
            F.col("inner") <= F.col("far")
        )
        hits = (
            self._meetings(routed)
            .filter(ranges_overlap)
            .mapInArrow(searcher.gather, _HITS_SCHEMA)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _meetings(self, blocks: DataFrame) -> DataFrame:
        """Join each query block to every page of its pivot, salting the join key to handle skew.

        Pivots with more pages get more salt buckets (`lane`). The sort-merge join emits all pages
        of a bucket for one block before moving on to the next block.
        """
        num_partitions = get_shuffle_partitions(blocks.sparkSession)
        num_salts = F.ceil(
            F.count("*") * num_partitions / max(self.pages.count(), num_partitions)
        ).cast("int")
        salt_counts = F.broadcast(
            self.pages.groupBy("pivot").agg(num_salts.alias("lanes"))
        )
        page_salt = F.pmod(F.hash("first_id"), "lanes")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        join_keys = ["pivot", "lane"]
        pages = (
            self.pages.join(salt_counts, "pivot")
            .withColumn("lane", page_salt)
            .drop("lanes")
        )
        blocks = (
            blocks.join(salt_counts, "pivot")
            .withColumn("lane", all_salts)
            .drop("lanes")
        )
        pages = pages.repartition(num_partitions, *join_keys).hint("merge")
        return blocks.repartition(num_partitions, *join_keys).join(pages, join_keys)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select("vec_id", F.col("vector").cast("array<bigint>"))
    return deduplicate_by_id(
        vectors.filter(F.forall("vector", lambda x: x.isNotNull())), "vec_id"
    )


def _range_partition_and_sort(df: DataFrame, run_rows: int) -> DataFrame:
    """Range-partition and sort staged rows, coalescing so that each partition can fill a few runs."""
    sort_keys = ["pivot", "distance", "vec_id"]
    num_partitions = df.count() // (2 * run_rows) + 1
    return (
        df.repartitionByRange(*sort_keys)
        .coalesce(num_partitions)
        .sortWithinPartitions(*sort_keys)
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each row to `width`.

    Truncation does not affect scores, since the extra components would only be multiplied by zeros.
    """
    values, counts = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), max(width, counts.max(initial=0))), np.int64)
    matrix[
        counts_to_parent_indices(counts), concat_ranges(np.zeros_like(counts), counts)
    ] = values
    if _compute_norms(matrix).max(initial=0) >= 2**31:
        raise OverflowError("Scores would not fit into 64 bits; scale the vectors down")
    return matrix[:, :width]


def _compute_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix.astype(np.float64), axis=-1)


def _find_nearest_pivots(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2 * matrix @ pivots.T).argmin(axis=1)


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations. Pivots affect only pruning, never the results."""
    pivots = sample[:num_pivots].astype(np.float64)
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        nearest = _find_nearest_pivots(sample, pivots)
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _assign_pivots(
    vectors: DataFrame, pivots: np.ndarray, candidate_ids: np.ndarray
) -> DataFrame:
    """Add each vector's nearest `pivot` among `candidate_ids` and its `distance` to that pivot."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(
        pivots[candidate_ids]
    )

    def add_pivot_columns(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], broadcast_pivots.value.shape[1])
            nearest = _find_nearest_pivots(matrix, broadcast_pivots.value)
            batch = batch.append_column("pivot", pa.array(candidate_ids[nearest]))
            yield batch.append_column(
                "distance",
                pa.array(_compute_norms(matrix - broadcast_pivots.value[nearest])),
            )

    return vectors.mapInArrow(add_pivot_columns, _ASSIGNED_VECTORS_SCHEMA)


def _iter_pivot_runs(
    batches: BatchIterator, max_rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches into runs of at most `max_rows` rows that share a pivot."""
    for batch in batches:
        pivots = batch["pivot"].to_numpy()
        for start, end in pairwise([*np.flatnonzero(is_run_start(pivots)), len(batch)]):
            for offset in range(start, end, max_rows):
                yield int(pivots[start]), batch[offset : min(offset + max_rows, end)]


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one binary value, downcasting integers to the narrowest dtype that fits."""
    buffer = io.BytesIO()
    for array in arrays:
        if array.dtype.kind == "i":
            signed_bound = min(
                int(array.min(initial=0)), -int(array.max(initial=0)) - 1
            )
            array = array.astype(np.min_scalar_type(signed_bound))
        np.save(buffer, array)
    return buffer.getvalue()


def _deserialize_arrays(value: pa.BinaryScalar) -> list[np.ndarray]:
    content = value.as_py()
    buffer, arrays = io.BytesIO(content), []
    while buffer.tell() < len(content):
        array = np.load(buffer)
        arrays.append(array.astype(np.int64) if array.dtype.kind == "i" else array)
    return arrays


def _build_pages(batches: BatchIterator, width: int, page_rows: int) -> BatchIterator:
    for pivot, run in _iter_pivot_runs(batches, page_rows):
        ids = run["vec_id"].to_numpy()
        distances = run["distance"].to_numpy()
        matrix = _to_matrix(run["vector"], width)
        norms = _compute_norms(matrix)
        page = {
            "pivot": pivot,
            "inner": distances[0],
            "outer": distances[-1],
            "norm": norms.max(),
            "size": len(run),
            "first_id": ids[0],
            "page": _serialize_arrays(ids, matrix, distances, norms),
        }
        yield pa.RecordBatch.from_pylist([page])


def compute_score_upper_bounds(
    queries: np.ndarray,
    pivot: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    max_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each query's score in each ring, from its radii and maximum norm.

    The tighter of two bounds is used. First, |q - x| is at least the query's distance to the ring,
    and 2 q.x = |q|^2 + |x|^2 - |q - x|^2. Second, q.x <= q.pivot + |q| * outer_radius.
    """
    query_norm = _compute_norms(queries)[:, None]
    pivot_distance = _compute_norms(queries - pivot)[:, None]
    ring_distance = np.maximum(
        np.maximum(pivot_distance - outer_radius, inner_radius - pivot_distance), 0
    )
    distance_bound = (query_norm**2 + max_norm**2 - ring_distance**2) / 2
    radius_bound = (queries @ pivot)[:, None] + query_norm * outer_radius
    tolerance = 1e-9 * (query_norm + max_norm + outer_radius) ** 2
    return np.minimum(distance_bound, radius_bound) + tolerance


def _compute_inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute exact inner products, using faster floating-point arithmetic when it is lossless."""
    if max_abs_score < 2**52:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    return queries @ vectors.T


@dataclass(frozen=True)
class _PartitionSearcher:
    """Executor-side search logic. A block is (query ids, vectors, score thresholds, tie-break ids)."""

    directory: Broadcast
    k: int
    skip_own: bool

    def form_blocks(self, batches: BatchIterator) -> BatchIterator:
        pivots, _ = self.directory.value
        for pivot, run in _iter_pivot_runs(batches, _QUERIES_PER_BLOCK):
            thresholds = np.full(len(run), _NO_SCORE_THRESHOLD)
            queries = _to_matrix(run["vector"], pivots.shape[1])
            block = _serialize_arrays(
                run["vec_id"].to_numpy(), queries, thresholds, thresholds
            )
            row = {"pivot": pivot, "near": 0.0, "far": np.inf, "block": block}
            yield pa.RecordBatch.from_pylist([row])

    def route(self, batches: BatchIterator) -> BatchIterator:
        """Set thresholds from the seed page, then route each query to the pivots it cannot prune."""
        pivots, extents = self.directory.value
        for block, _ in self._expand_all(batches):
            _, queries, thresholds, _ = block
            for pivot, (inner, outer, max_norm) in zip(
                extents[:, 0].astype(int), extents[:, 1:]
            ):
                is_active = (
                    compute_score_upper_bounds(
                        queries, pivots[pivot], inner, outer, max_norm
                    )[:, 0]
                    >= thresholds
                )
                if not is_active.any():
                    continue
                squared_norm_sums = (
                    _compute_norms(queries[is_active]) ** 2 + max_norm**2
                ) * (1 + 1e-9) + 1
                search_radius = np.sqrt(
                    np.maximum(squared_norm_sums - 2.0 * thresholds[is_active], 0)
                )
                pivot_distance = _compute_norms(queries[is_active] - pivots[pivot])
                row = {
                    "pivot": int(pivot),
                    "near": (pivot_distance * (1 - 1e-9) - search_radius).min(),
                    "far": (pivot_distance * (1 + 1e-9) + search_radius).max(),
                    "block": _serialize_arrays(*(array[is_active] for array in block)),
                }
                yield pa.RecordBatch.from_pylist([row])

    def gather(self, batches: BatchIterator) -> BatchIterator:
        for (query_ids, *_), (rows, ids, scores) in self._expand_all(batches):
            yield pa.record_batch(
                {"query_id": query_ids[rows], "vec_id": ids, "score": scores}
            )

    def _expand_all(self, batches: BatchIterator) -> Iterator[tuple[list, np.ndarray]]:
        """Yield each block with updated thresholds and its top-k hits across its consecutive pages.

        This way a query emits at most k hits per salt bucket rather than k per page.
        """
        pivots, _ = self.directory.value
        joined_rows = (
            row
            for batch in batches
            for row in zip(batch["block"], batch["page"], batch["pivot"].to_pylist())
        )
        for serialized_block, block_rows in groupby(joined_rows, itemgetter(0)):
            block = _deserialize_arrays(serialized_block)
            hits = np.zeros((3, 0), np.int64)
            for _, page, pivot in block_rows:
                page_hits = self._expand(
                    block, _deserialize_arrays(page), pivots[pivot]
                )
                hits = self._keep_best(block, np.hstack([hits, page_hits]))
            yield block, hits

    def _keep_best(self, block: list, hits: np.ndarray) -> np.ndarray:
        """Return each query's top-k hits and update its threshold in place from the k-th hit."""
        *_, thresholds, tiebreak_ids = block
        rows, ids, scores = hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        is_kth = ranks == self.k - 1
        thresholds[rows[is_kth]], tiebreak_ids[rows[is_kth]] = (
            scores[is_kth],
            ids[is_kth],
        )
        return hits[:, ranks < self.k]

    def _expand(self, block: list, page: list, pivot: np.ndarray) -> np.ndarray:
        """Scan a page's rings best-first until no upper bound reaches its query's threshold.

        Returns the top-k candidates as (row in the block, vec_id, score).
        """
        query_ids, queries, initial_thresholds, tiebreak_ids = block
        ids, vectors, distances, norms = page
        ring_offsets = np.unique(
            np.linspace(0, len(ids), _RINGS_PER_PAGE + 1).astype(int)
        )
        radii = distances[ring_offsets[:-1]], distances[ring_offsets[1:] - 1]
        bounds = compute_score_upper_bounds(
            queries, pivot, *radii, np.maximum.reduceat(norms, ring_offsets[:-1])
        )
        max_abs_score = _compute_norms(queries).max() * norms.max()

        top_scores = np.repeat(initial_thresholds[:, None], self.k, axis=1)
        thresholds = initial_thresholds
        hits = [np.zeros((3, 0), np.int64)]
        while (needs_scan := bounds >= thresholds[:, None]).any():
            ring = np.where(needs_scan, bounds, -np.inf).max(axis=0).argmax()
            active_rows = np.flatnonzero(needs_scan[:, ring])
            ring_slice = slice(ring_offsets[ring], ring_offsets[ring + 1])
            bounds[:, ring] = -np.inf
            scores = _compute_inner_products(
                queries[active_rows], vectors[ring_slice], max_abs_score
            )
            if self.skip_own:
                scores[query_ids[active_rows, None] == ids[ring_slice]] = (
                    _NO_SCORE_THRESHOLD
                )
            top_scores[active_rows] = np.partition(
                np.hstack([top_scores[active_rows], scores]), -self.k
            )[:, -self.k :]
            thresholds = top_scores.min(axis=1)
            rows, columns = np.nonzero(
                scores
                >= np.maximum(thresholds[active_rows, None], _NO_SCORE_THRESHOLD + 1)
            )
            hits.append(
                np.stack(
                    [active_rows[rows], ids[ring_slice][columns], scores[rows, columns]]
                )
            )

        rows, hit_ids, scores = hits = np.concatenate(hits, axis=1)
        passes_tiebreak = (scores > initial_thresholds[rows]) | (
            hit_ids <= tiebreak_ids[rows]
        )
        return hits[:, (scores >= thresholds[rows]) & passes_tiebreak]
