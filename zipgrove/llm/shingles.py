"""Word shingles and per-document prefix-filter signatures under several global orderings.

Two sets with a Jaccard similarity of at least t share one of their first n - ceil(t * n) + 1
elements under any global ordering, so each ordering gives a filter with no false negatives.
If both prefixes are extended by e elements, they share at least e + 1 (Wang, Li and Feng, "Can we
beat the prefix filtering?", 2012).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from zipgrove.llm.arrays import (
    GOLDEN_GAMMA,
    BatchIterator,
    counts_to_offsets,
    to_list_array,
    is_run_start,
    concat_ranges,
    mix64,
    split_words,
    slice_text_batches,
)

# The first ordering's prefix is extended by one token per this many shingles in the set.
SHINGLES_PER_EXTRA_TOKEN = 25

# Shingles use roughly 30 times the memory of the source text.
_SLICE_BYTES = 1 << 20
_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, lead array<long>, others array<int>"
)
_COUNTER_BLOCKS = 64
_COUNTS_SCHEMA = "block int, counts binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection over shingles of `shingle_words` words.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `percent`.
    `orders` and `counters` (a power of two) only affect how many candidates are verified.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3
    counters: int = 1 << 21

    def __post_init__(self):
        if not (self.shingle_words > 0 and 0 < self.percent <= 100 and self.orders > 0):
            raise ValueError(f"Not a usable similarity: {self}")

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size needs to meet the similarity threshold."""
        return -(-self.percent * sizes // 100)

    def links(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (left_sizes + right_sizes - overlap)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit tokens.

    A text with at least one but fewer than `width` words produces a single shingle. A token is a
    hash whose top byte decreases with shingle length, so long shingles, which rarely match by
    chance, sort first.
    """
    vocabulary, word_ids, word_counts = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
    )

    # Pad after each text so that its windows do not extend into the next text.
    offsets = counts_to_offsets(word_counts + width - 1)
    positions = concat_ranges(offsets[:-1], word_counts)
    padded_size = offsets[-1]
    hashes = np.zeros(padded_size + width, np.uint64)
    lengths = np.zeros(padded_size + width, np.uint32)
    hashes[positions] = word_hashes[word_ids]
    lengths[positions] = np.minimum(pc.binary_length(vocabulary).to_numpy(), 255)[
        word_ids
    ]
    shingle_hashes = np.zeros(padded_size, np.uint64)
    shingle_lengths = np.zeros(padded_size, np.uint32)
    for i in range(width):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += hashes[i : i + padded_size]
        shingle_lengths += lengths[i : i + padded_size]
    tokens = (255 - np.minimum(shingle_lengths, 255)).astype(np.uint64) << 56 | mix64(
        shingle_hashes
    ) >> 8

    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_tokens = (
        np.sort(tokens[start : start + n])
        for start, n in zip(offsets.tolist(), window_counts.tolist())
    )
    return [doc_tokens[is_run_start(doc_tokens)] for doc_tokens in sorted_tokens]


def compute_frequency_grades(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Count all shingles in hashed counters and return a frequency grade (0 to 15) per counter.

    The grade is the log2 of the count above the noise floor caused by hash collisions.
    """
    partial_counts = texts.select("text").mapInArrow(
        partial(_count, similarity=similarity), _COUNTS_SCHEMA
    )
    totals = np.zeros(
        (_COUNTER_BLOCKS, similarity.counters // _COUNTER_BLOCKS), np.float32
    )
    for block, counts in (
        partial_counts.repartition("block")
        .mapInArrow(_sum_counter_blocks, _COUNTS_SCHEMA)
        .collect()
    ):
        totals[block] = np.frombuffer(counts, np.float32)
    median_count = np.median(totals)
    excess = np.maximum(totals.ravel() - (median_count + 6 * np.sqrt(median_count)), 1)
    return np.minimum(np.log2(excess), 15).astype(np.uint8)


def _count(batches: BatchIterator, similarity: SimilarityConfig) -> BatchIterator:
    counts = np.zeros(similarity.counters, np.float32)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokens = np.concatenate(
            build_shingle_sets(batch["text"], similarity.shingle_words)
        )
        np.add.at(counts, _get_counter_indices(tokens, len(counts)), np.float32(1))
    if counts.any():
        yield _build_counts_batch(dict(enumerate(counts.reshape(_COUNTER_BLOCKS, -1))))


def _sum_counter_blocks(batches: BatchIterator) -> BatchIterator:
    totals = {}
    for batch in batches:
        for block, counts in zip(
            batch["block"].to_pylist(), batch["counts"], strict=True
        ):
            totals[block] = totals.get(block, 0) + np.frombuffer(
                counts.as_buffer(), np.float32
            )
    yield _build_counts_batch(totals)


def _build_counts_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([counts.tobytes() for counts in blocks.values()], pa.binary())
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int32()), "counts": counts}
    )


def _get_counter_indices(tokens: np.ndarray, num_counters: int) -> np.ndarray:
    return (tokens & (num_counters - 1)).view(np.int64)


def compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's doc_id, n_shingles, shingle set `digest` (null if empty) and prefixes.

    All orderings sort frequent shingles last. To break ties, the first ordering prefers long
    shingles and each of the others uses its own hash. `lead` is the first ordering's prefix,
    including its extra tokens. `others` concatenates the remaining prefixes, truncated to 32 bits,
    which can only add false positives.
    """
    grades = texts.sparkSession.sparkContext.broadcast(
        compute_frequency_grades(texts, similarity)
    )
    return texts.mapInArrow(
        partial(_compute_signature_batches, similarity=similarity, grades=grades),
        _SIGNATURES_SCHEMA,
    )


def _compute_signature_batches(
    batches: BatchIterator, similarity: SimilarityConfig, grades: Broadcast
) -> BatchIterator:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        tokens, sizes = np.concatenate(shingle_sets), np.array(
            [len(tokens) for tokens in shingle_sets]
        )
        sort_keys = np.stack(
            [tokens, *(mix64(tokens + seed) for seed in range(1, similarity.orders))]
        )
        sort_keys >>= 4
        sort_keys |= (
            grades.value[_get_counter_indices(tokens, similarity.counters)].astype(
                np.uint64
            )
            << 60
        )

        prefix_lengths = np.minimum(sizes - similarity.least_overlap(sizes) + 1, sizes)
        extended_lengths = np.minimum(
            prefix_lengths + sizes // SHINGLES_PER_EXTRA_TOKEN, sizes
        )
        sorted_keys = [
            np.sort(sort_keys[:, start:end])
            for start, end in pairwise(counts_to_offsets(sizes))
        ]
        lead_prefixes = np.concatenate(
            [
                doc_keys[0, :length]
                for doc_keys, length in zip(sorted_keys, extended_lengths)
            ]
        )
        other_prefixes = np.concatenate(
            [
                doc_keys[1:, :length].ravel()
                for doc_keys, length in zip(sorted_keys, prefix_lengths)
            ]
        )
        digests = [
            hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
            for shingles in shingle_sets
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "lead": to_list_array(lead_prefixes.view(np.int64), extended_lengths),
            "others": to_list_array(
                other_prefixes.astype(np.int32),
                prefix_lengths * (similarity.orders - 1),
            ),
        }
        yield pa.record_batch(columns)
