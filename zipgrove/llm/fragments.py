"""Merge words that were obfuscated by splitting them into fragments, such as "nit wit".

Any run of adjacent fragments whose concatenation is in the corpus vocabulary is a merge candidate
and is scored by the language model. Words are compared by 64-bit polynomial hashes, which can be
extended incrementally, one word at a time.
"""

from __future__ import annotations

import re
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.llm.arrays import (
    GOLDEN_GAMMA,
    BatchIterator,
    counts_to_offsets,
    to_byte_buffer,
    is_run_start,
    counts_to_parent_indices,
    concat_ranges,
    mix64,
    slice_text_batches,
)
from zipgrove.llm.deobfuscation import (
    CLOSING,
    LEETSPEAK,
    SPACER_COST,
    SEPARATOR_CHARS,
    UNHINTED_COST,
    Decoder,
    TokenizedTexts,
    join_word_groups,
)

# Text allowed before a run's first fragment and after its last: punctuation, plus any text beyond
# a punctuation character that is not used for obfuscation, such as an apostrophe.
_OBFUSCATION_CHARS = re.escape("".join(LEETSPEAK) + SEPARATOR_CHARS.strip())
_BREAK_PATTERN = rf"[^\pL\pN\pM {_OBFUSCATION_CHARS}]"
_BEFORE = rf"^([^ ]*{_BREAK_PATTERN})?[^\pL\pN ]*"
_AFTER = rf"[^\pL\pN ]*({_BREAK_PATTERN}[^ ]*)?$"
_LETTERS_PER_CELL = 8
# Runs are extended in batches of this size so that their arrays fit in the CPU cache.
_RUN_BATCH_SIZE = 1 << 16


class Vocabulary(NamedTuple):
    """The task-local view of the corpus vocabulary.

    `cells` is a Bloom filter of all words and their prefixes, so it has no false negatives.
    `cached` holds the sorted hashes of the most frequent words.
    """

    cells: np.ndarray
    cached: np.ndarray
    has_all_words: bool

    def may_begin(self, hashes: np.ndarray) -> np.ndarray:
        cell_indices, bitmasks = _bloom_positions(hashes, len(self.cells))
        return self.cells[cell_indices] & bitmasks == bitmasks

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        return self.may_begin(~hashes)

    def has_cached(self, hashes: np.ndarray) -> np.ndarray:
        return self.cached.searchsorted(hashes, "right") > self.cached.searchsorted(
            hashes
        )


class _WordParts(NamedTuple):
    """The alphabetic parts that words contribute to a run, and each word's part index (or -1)."""

    letters: pa.Array
    as_first: np.ndarray
    as_last: np.ndarray
    is_plain: np.ndarray


def hash_word_counts(word_counts: DataFrame) -> DataFrame:
    """Replace each word in the output of `count_words` with its hash, returning (word, n)."""

    def hash_partition(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"word": _hash_words(batch["text"])[0].view(np.int64), "n": batch["n"]}
            )

    return word_counts.mapInArrow(hash_partition, "word long, n long")


def build_bloom_filter(word_counts: DataFrame, max_cells: int) -> np.ndarray:
    """Build `Vocabulary.cells`. An undersized filter causes more false-positive lookups."""
    total_bytes = word_counts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_cells = min(total_bytes // _LETTERS_PER_CELL + 1, max_cells)

    def build_partial_filter(batches: BatchIterator) -> BatchIterator:
        cells = np.zeros(num_cells, np.uint64)
        for batch in slice_text_batches(batches):
            word_hashes = _hash_words(batch["text"])[0]
            prefix_hashes = _hash_prefixes(batch["text"])
            np.bitwise_or.at(
                cells,
                *_bloom_positions(np.append(~word_hashes, prefix_hashes), num_cells),
            )
        nonzero = np.flatnonzero(cells)
        yield pa.record_batch({"cell": nonzero, "bits": cells[nonzero].view(np.int64)})

    partial_filters = word_counts.select("text").mapInArrow(
        build_partial_filter, "cell long, bits long"
    )
    merged = (
        partial_filters.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return cells.view(np.uint64)


def find_merge_edits(
    tokens: TokenizedTexts,
    decoder: Decoder,
    vocabulary: Vocabulary,
    num_scored: int = 0,
) -> pa.RecordBatch:
    """Return the edits that merge runs of fragments. `reading` is null on a count cache miss.

    Runs made up entirely of the first `num_scored` distinct words are already known not to merge.
    """
    positions, windows = _extract_context_windows(tokens, num_scored)
    parts = _extract_word_parts(windows.distinct)
    starts, sizes, hashes = _find_candidate_runs(windows, parts, vocabulary)
    run_offsets = counts_to_offsets(sizes)[:-1]
    part_indices = parts.as_last[windows.codes[concat_ranges(starts, sizes)]]
    part_indices[run_offsets] = parts.as_first[windows.codes[starts]]

    encoded_hashes = pa.array(hashes).dictionary_encode()
    hash_codes = encoded_hashes.indices.to_numpy()
    representatives = np.zeros(len(encoded_hashes.dictionary), np.int64)
    representatives[hash_codes] = np.arange(len(hashes))
    fragments = parts.letters.take(
        part_indices[
            concat_ranges(run_offsets[representatives], sizes[representatives])
        ]
    )
    merged_costs = decoder.costs(
        join_word_groups(fragments, sizes[representatives], "")
    )[hash_codes]
    encoded_parts = pa.array(part_indices).dictionary_encode()
    part_costs = decoder.costs(parts.letters.take(encoded_parts.dictionary))[
        encoded_parts.indices.to_numpy()
    ]
    gains = _compute_merge_gain(
        np.bincount(counts_to_parent_indices(sizes), part_costs, len(sizes)),
        merged_costs,
        sizes,
    )

    selected = np.flatnonzero((gains > 0) | np.isnan(gains))
    is_cached = vocabulary.has_cached(hashes[selected])
    if vocabulary.has_all_words:
        selected = selected[is_cached]
        is_cached = is_cached[is_cached]
    starts = positions[starts[selected]]
    sizes = sizes[selected]
    gains = gains[selected]
    merged = pc.replace_substring(tokens.stretches(starts, sizes), " ", "")
    replacements = pc.if_else(np.isnan(gains), pa.scalar(None, merged.type), merged)
    unverified_hashes = pa.array(hashes[selected].view(np.int64), mask=is_cached)
    return tokens.edits(starts, sizes, replacements, gains, unverified_hashes)


def read_fragments(decoder: Decoder, stretch: str) -> tuple[str, float]:
    """Return the replacement and gain for one span from `find_merge_edits`."""
    first, *middle, last = stretch.split(" ")
    parts = [_leading_letters(first[::-1])[::-1], *middle, _leading_letters(last)]
    gain = _compute_merge_gain(
        sum(map(decoder.cost, parts)), decoder.cost("".join(parts)), len(parts)
    )
    return stretch.replace(" ", ""), float(gain)


def _compute_merge_gain(
    split_costs: np.ndarray, merged_costs: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain from merging each run into one word.

    The result is rounded so that floating-point summation order cannot break ties.
    """
    return np.round(
        split_costs - merged_costs - UNHINTED_COST - SPACER_COST * (sizes - 1), 6
    )


def _extract_context_windows(
    tokens: TokenizedTexts, num_scored: int
) -> tuple[np.ndarray, TokenizedTexts]:
    """Return the positions that can share a run with an unscored word, and those windows as texts.

    Interior words of a run are purely alphabetic, so a run never extends past the next word that
    contains a non-letter.
    """
    if not num_scored:
        return np.arange(len(tokens.codes)), tokens
    is_text_start = is_run_start(counts_to_parent_indices(tokens.counts))
    phrase_ids = np.cumsum(is_text_start | ~_is_alpha(tokens.distinct)[tokens.codes])
    unscored = np.flatnonzero(tokens.codes >= num_scored)
    joins_next = np.isin(
        phrase_ids,
        phrase_ids[np.append(unscored, unscored[unscored > 0] - 1)],
        kind="table",
    )
    joins_previous = np.roll(joins_next, 1) & ~is_text_start
    positions = np.flatnonzero(joins_next | joins_previous)
    counts = np.diff(np.flatnonzero(~joins_previous[positions]), append=len(positions))
    encoded = pa.array(tokens.codes[positions]).dictionary_encode()
    return positions, TokenizedTexts(
        tokens.distinct.take(encoded.dictionary), encoded.indices.to_numpy(), counts
    )


def _extract_word_parts(words: pa.Array) -> _WordParts:
    # Fast path: most words are letters with optional trailing punctuation and need no regex.
    trimmed = pc.utf8_rtrim(words, CLOSING)
    is_alpha = _is_alpha(trimmed)
    is_unchanged = pc.equal(trimmed, words).to_numpy(zero_copy_only=False)
    non_alpha_words = words.filter(~is_alpha)
    stripped = pa.concat_arrays(
        [
            pc.replace_substring_regex(non_alpha_words, pattern, "")
            for pattern in (_BEFORE, _AFTER)
        ]
    )
    as_last = np.arange(len(words))
    as_first = np.where(is_unchanged, as_last, -1)
    part_indices = np.where(
        _is_alpha(stripped), len(words) + np.arange(len(stripped)), -1
    )
    as_first[~is_alpha], as_last[~is_alpha] = np.split(part_indices, 2)
    return _WordParts(
        pa.concat_arrays([trimmed, stripped]),
        as_first,
        as_last,
        is_alpha & is_unchanged,
    )


def _find_candidate_runs(
    tokens: TokenizedTexts, parts: _WordParts, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return the starts, sizes and hashes of the runs that may form a vocabulary word.

    Each run is extended for as long as it may be a prefix of a vocabulary word.
    """
    part_hashes, part_multipliers = _hash_words(parts.letters)
    first_parts = parts.as_first[tokens.codes]
    next_parts = parts.as_last[tokens.codes]
    has_next = np.roll(
        (next_parts >= 0) & ~is_run_start(counts_to_parent_indices(tokens.counts)), -1
    )
    is_extendable = parts.is_plain[tokens.codes] & has_next

    all_starts = np.flatnonzero((first_parts >= 0) & has_next)
    candidates = [(all_starts[:0], all_starts[:0], part_hashes[:0])]
    for offset in range(0, len(all_starts), _RUN_BATCH_SIZE):
        starts = all_starts[offset : offset + _RUN_BATCH_SIZE]
        size = 1
        hashes = part_hashes[first_parts[starts]]
        multipliers = part_multipliers[first_parts[starts]]
        while len(starts):
            hashes = hashes + multipliers * part_hashes[next_parts[starts + size]]
            prefix_matches = np.flatnonzero(vocabulary.may_begin(hashes))
            starts = starts[prefix_matches]
            hashes = hashes[prefix_matches]
            multipliers = multipliers[prefix_matches]
            last_positions, size = starts + size, size + 1
            word_matches = np.flatnonzero(vocabulary.may_have(hashes))
            candidates.append(
                (
                    starts[word_matches],
                    np.full(len(word_matches), size),
                    hashes[word_matches],
                )
            )
            extendable = np.flatnonzero(is_extendable[last_positions])
            starts = starts[extendable]
            hashes = hashes[extendable]
            multipliers = (
                multipliers[extendable]
                * part_multipliers[next_parts[last_positions[extendable]]]
            )
    return [np.concatenate(column) for column in zip(*candidates, strict=True)]


def _hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's polynomial hash and multiplier.

    For concatenated words, hash(a + b) = hash(a) + multiplier(a) * hash(b).
    """
    prefix_sums, offsets, powers = _cumulative_hashes(words)
    return np.diff(prefix_sums[offsets]), powers[np.diff(offsets)]


def _hash_prefixes(words: pa.Array) -> np.ndarray:
    """Return the hash of every prefix of every word."""
    prefix_sums, offsets, _ = _cumulative_hashes(words)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def _cumulative_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the prefix sums of per-byte hash terms, the word offsets and the hash base's powers."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    powers = GOLDEN_GAMMA ** np.arange(lengths.max(initial=0) + 1, dtype=np.uint64)
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        byte_hashes[data] * powers[concat_ranges(np.zeros_like(lengths), lengths)],
        out=prefix_sums[1:],
    )
    return prefix_sums, offsets, powers


def _bloom_positions(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter cell index and the mask of its three bits in that cell."""
    mixed, one = mix64(hashes), np.uint64(1)
    bitmasks = (
        one << (mixed & 63) | one << (mixed >> 6 & 63) | one << (mixed >> 12 & 63)
    )
    return ((mixed >> 32) * np.uint64(num_cells) >> 32).view(np.int64), bitmasks


def _is_alpha(words: pa.Array) -> np.ndarray:
    return pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)


def _leading_letters(word: str) -> str:
    return "".join(takewhile(str.isalpha, word))
