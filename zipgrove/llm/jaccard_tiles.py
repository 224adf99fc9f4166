"""Executor-side Jaccard join logic: compare two blocks of documents using matrix operations.

Each row of a tile assigns a document to a bucket (the `room` column). A pair is compared only in
the first bucket that both documents share. Pairs within one clique are known matches and skipped.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zipgrove.llm.arrays import (
    to_record_batch,
    counts_to_offsets,
    flatten_list_array,
    to_list_array,
    counts_to_parent_indices,
    portions,
    concat_ranges,
    release_memory,
)
from zipgrove.llm.shingles import SimilarityConfig, build_shingle_sets

BUCKET_ENTRY_COLUMNS = ["doc_id", "n_shingles", "room", "earlier", "clique"]
LINKS_SCHEMA = "doc_id long, n_links long, target long"

# Elements shared by more pairs than this are counted with a dense matrix product instead.
_MAX_SPARSE_PAIRS = 256
_PAIR_BATCH_SIZE = 1 << 20
_COLUMN_BATCH_SIZE = 1 << 12


def find_clique(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return documents close enough to a centroid that any two match, even across blocks.

    The centroid is the set of shingles found in most of the block's documents, so blocks of the
    same group agree on it. Its hash is returned as `centre`. The intersection of two sets is at
    least the centroid minus the shingles missing from each, and their union is at most the
    centroid plus the extra shingles in each.
    """
    batch = to_record_batch(block)
    tokens, sizes = flatten_list_array(_build_shingle_sets(batch, similarity))
    tokens, codes, doc_freqs = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    in_centroid = 2 * doc_freqs > len(batch)
    centroid = tokens[in_centroid]
    overlaps = np.bincount(
        counts_to_parent_indices(sizes)[in_centroid[codes]], minlength=len(batch)
    )
    n_missing = len(centroid) - overlaps
    n_extra = sizes - overlaps
    in_clique = 100 * (len(centroid) - 2 * n_missing) >= similarity.percent * (
        len(centroid) + 2 * n_extra
    )
    centroid_hash = pa.repeat(hashlib.sha256(centroid).digest()[:16], len(batch))
    return pa.table({"doc_id": batch["doc_id"], "centre": centroid_hash}).filter(
        in_clique
    )


def filter_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the bucket entries that have a candidate match, using only size and prefix filters."""
    left, right = _split_tile(tile)
    candidates = _find_candidate_pairs(left, right, similarity)
    candidate_batches = [
        left.filter(candidates.any(axis=1)),
        right.filter(candidates.any(axis=0)),
    ]
    return pa.Table.from_batches(candidate_batches).select(BUCKET_ENTRY_COLUMNS)


def verify(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs against their full shingle sets.

    Returns each matched document with its link count in this tile, weighting each match by its
    `copies`. `target` is the smallest doc_id in the document's connected component in this tile.
    """
    left, right = _split_tile(tile)
    left_sets = _build_shingle_sets(left, similarity)
    overlaps = count_overlaps(
        left_sets,
        left_sets if right is left else _build_shingle_sets(right, similarity),
    )
    sizes = left["n_shingles"].to_numpy()[:, None], right["n_shingles"].to_numpy()
    is_match = _find_candidate_pairs(left, right, similarity) & similarity.links(
        overlaps, *sizes
    )

    doc_ids = np.concatenate([left["doc_id"].to_numpy(), right["doc_id"].to_numpy()])
    doc_ids, nodes = np.unique(doc_ids, return_inverse=True)
    link_counts = [
        is_match @ right["copies"].to_numpy(),
        left["copies"].to_numpy() @ is_match,
    ]
    n_links = np.zeros(len(doc_ids), np.int64)
    np.add.at(n_links, nodes, np.concatenate(link_counts))
    rows, columns = np.nonzero(is_match)
    release_memory()
    roots = _find_component_roots(len(doc_ids), nodes[rows], nodes[len(left) + columns])
    return pa.table(
        {"doc_id": doc_ids, "n_links": n_links, "target": doc_ids[roots]}
    ).filter(n_links > 0)


def _split_tile(tile: pa.Table) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a tile into its two blocks. A diagonal tile returns the same object twice."""
    batch = to_record_batch(tile)
    low = batch["low"][0].as_py()
    high = batch["high"][0].as_py()
    is_low = batch["block"].to_numpy() == low
    return (
        (batch, batch) if low == high else (batch.filter(is_low), batch.filter(~is_low))
    )


def _build_shingle_sets(
    block: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.ListArray:
    sets = build_shingle_sets(block["text"], similarity.shingle_words)
    return to_list_array(
        np.concatenate([np.zeros(0, np.uint64), *sets]), block["n_shingles"].to_numpy()
    )


def _find_candidate_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of this tile's pairs that pass the prefix filter for every token ordering.

    The overlap of two sets is at most their prefix overlap plus the length of the longer suffix.
    The suffix alone never reaches the threshold, so a pair must share a prefix token in each
    ordering.
    """

    def get_column_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return left[name].to_numpy()[:, None], right[name].to_numpy()

    sizes = get_column_pair("n_shingles")
    is_candidate = np.equal(*get_column_pair("room")) & similarity.links(
        np.minimum(*sizes), *sizes
    )
    if left is right:
        is_candidate &= np.less(*get_column_pair("doc_id"))
    cliques = [
        pc.coalesce(block["clique"], block["doc_id"]).to_numpy()
        for block in (left, right)
    ]
    is_candidate &= cliques[0][:, None] != cliques[1]
    is_candidate &= count_overlaps(left["earlier"], right["earlier"]) == 0
    for order in range(similarity.orders):
        if is_candidate.any():
            prefixes = [
                _get_prefixes(block, order, similarity.orders)
                for block in (left, right)
            ]
            left_lengths, right_lengths = (
                prefix.value_lengths().to_numpy() for prefix in prefixes
            )
            max_suffix_length = np.maximum(
                sizes[0] - left_lengths[:, None], sizes[1] - right_lengths
            )
            is_candidate &= similarity.links(
                count_overlaps(*prefixes) + max_suffix_length, *sizes
            )
    return is_candidate


def _get_prefixes(block: pa.RecordBatch, order: int, n_orders: int) -> pa.ListArray:
    if order == 0:
        return block["lead"]
    tokens, counts = flatten_list_array(block["others"])
    lengths = counts // (n_orders - 1)
    return to_list_array(
        tokens[
            concat_ranges(
                counts_to_offsets(counts)[:-1] + (order - 1) * lengths, lengths
            )
        ],
        lengths,
    )


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the pairs of equal elements for every combination of a left and a right list."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    rows, columns = (
        counts_to_parent_indices(side.value_lengths().to_numpy())
        for side in (left, right)
    )
    left_codes, right_codes = np.split(encoded.indices.to_numpy(), [len(rows)])
    left_counts = np.bincount(left_codes, minlength=len(encoded.dictionary))
    right_counts = np.bincount(right_codes, minlength=len(encoded.dictionary))
    is_frequent = left_counts * right_counts > _MAX_SPARSE_PAIRS
    overlaps = np.zeros((len(left), len(right)), np.int64)

    postings = columns[np.argsort(right_codes)]
    posting_starts = counts_to_offsets(right_counts)[left_codes]
    match_counts = np.where(is_frequent, 0, right_counts)[left_codes]
    for chunk in portions(match_counts, _PAIR_BATCH_SIZE):
        flat_indices = np.repeat(rows[chunk] * len(right), match_counts[chunk])
        flat_indices += postings[
            concat_ranges(posting_starts[chunk], match_counts[chunk])
        ]
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )

    frequent_codes = np.flatnonzero(is_frequent)
    for start in range(0, len(frequent_codes), _COLUMN_BATCH_SIZE):
        batch_codes = frequent_codes[start : start + _COLUMN_BATCH_SIZE]
        code_to_column = np.full(len(is_frequent), -1)
        code_to_column[batch_codes] = np.arange(len(batch_codes))
        left_matrix = _build_incidence_matrix(
            rows, code_to_column[left_codes], (len(left), len(batch_codes))
        )
        right_matrix = _build_incidence_matrix(
            columns, code_to_column[right_codes], (len(right), len(batch_codes))
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Count the occurrences of each (row, column) pair, ignoring negative column indices."""
    flat_indices = (rows * shape[1] + columns)[columns >= 0]
    return (
        np.bincount(flat_indices, minlength=shape[0] * shape[1])
        .astype(np.float32)
        .reshape(shape)
    )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
