"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each suspicious text span (`stretch`) is expanded into a
lattice of candidate characters, and Viterbi decoding selects the most likely decoded text
(`reading`) under a character language model.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.llm.arrays import (
    BatchIterator,
    to_binary_array,
    counts_to_offsets,
    to_byte_buffer,
    to_fixed_binary_array,
    to_list_array,
    is_run_start,
    counts_to_parent_indices,
    portions,
    concat_ranges,
    split_words,
    slice_text_batches,
)
from zipgrove.llm.viterbi import (
    WeightedCandidates,
    NgramCostCache,
    find_best_paths,
    to_code_points,
)

NGRAM_LENGTH = 4

# Maps each leetspeak character to its candidate letters. An asterisk masks a vowel.
LEETSPEAK = {
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "|": "il",
}
SEPARATOR_CHARS = " *-._~"

# Channel costs (negative log-probabilities) for a leetspeak substitution, an inserted separator,
# a repeated letter, and a literal digit or symbol.
_LEET_COST = 1.5
SPACER_COST = 1.5
_STRETCH_COST = 3.0
_LITERAL_COST = 6.0
# Double letters and spaces are common in normal text. This penalty applies to treating them as
# obfuscation when there is no other evidence of it, so a word like "worthless" stays unchanged.
UNHINTED_COST = 3.0
# Pseudo-count given to the lower-order estimate when smoothing a higher-order one.
_SMOOTHING = 5.0
_UNSEEN_PROBABILITY = 1e-3
_MAX_CACHE_ENTRIES = 200_000
# Spans are decoded in vectorized batches of about this many characters to bound memory usage.
_BATCH_CHARACTERS = 1 << 15
# Longer spans leave the per-step arrays nearly empty, so they are faster to decode individually.
_MAX_BATCHED_LENGTH = 64

_START_PADDING = " " * (NGRAM_LENGTH - 1)
# Never occurs in a word. A context followed by it represents all n-grams with that context.
_WILDCARD = "_"
_SUSPICIOUS_PATTERN = "|".join(
    [
        r"\pL[0-9!$*+@|._~-]+[\pL0-9]",
        r"[0-9!$+@|][*._~-]?\pL",
        r"""\pL[0-9$+@]{1,2}[!"'),.:;?]*$""",
    ]
)
_HINT_PATTERN = re.compile(
    rf"[{re.escape(''.join(LEETSPEAK) + SEPARATOR_CHARS)}]|(.)\1(\1|(.)\3)"
)
_SINGLE_CHAR_PATTERN = r"""^["'(]?[\pL0-9!$@][!"'),.:;?]*$"""
_MIN_SPACED_LETTERS = 3
_LETTER_PATTERN = re.compile(r"[^\W\d_]")
_END_CHOICES = [(" ", 0.0)]
_OPENING, CLOSING = "\"'(", "!\"'),.:;?"

_OUTER_PUNCTUATION = "¡«»¿–—‘’“”„…"
_LETTERS_ONLY_TABLE = np.array(
    [code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)],
    np.uint8,
)


def split_alpha_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize like `split_words`, but also treat digits and punctuation as delimiters."""
    data, offsets = to_byte_buffer(texts)
    letters_only = to_binary_array(_LETTERS_ONLY_TABLE[data], offsets).view(
        pa.large_string()
    )
    words, codes, counts = split_words(letters_only)
    return pc.utf8_trim(words.cast(pa.string()), _OUTER_PUNCTUATION), codes, counts


def count_words(documents: DataFrame) -> DataFrame:
    """Return lowercase word counts across all documents as (text, n)."""

    def count_partition(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches):
            words, codes, _ = split_alpha_words(pc.utf8_lower(batch["text"]))
            yield pa.record_batch(
                {"text": words, "n": np.bincount(codes, minlength=len(words))}
            )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "text string, n long"
    )
    return (
        partial_counts.filter(F.col("text") != "")
        .groupBy("text")
        .agg(F.sum("n").alias("n"))
    )


def count_ngrams(word_counts: DataFrame) -> DataFrame:
    """Count every character n-gram and context in the output of `count_words`, as (gram, n).

    N-grams have up to `NGRAM_LENGTH` characters, and spaces mark word boundaries.
    """

    def count_partition(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches):
            ngrams, codes, word_indices = _extract_ngrams(batch["text"])
            counts = np.bincount(codes, batch["n"].to_numpy()[word_indices]).astype(
                np.int64
            )
            yield pa.record_batch({"gram": pa.array(ngrams, pa.string()), "n": counts})

    partial_counts = word_counts.mapInArrow(count_partition, "gram string, n long")
    full_ngrams = partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    context = F.concat(F.substring("gram", 1, NGRAM_LENGTH - 1), F.lit(_WILDCARD))
    suffixes = [
        F.substring(column, start + 1, NGRAM_LENGTH)
        for column in (F.col("gram"), context)
        for start in range(NGRAM_LENGTH)
    ]
    all_ngrams = full_ngrams.select(F.explode(F.array(*suffixes)).alias("gram"), "n")
    return all_ngrams.groupBy("gram").agg(F.sum("n").alias("n"))


def _extract_ngrams(words: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct full-length n-grams, and each occurrence's code and word index."""
    code_points, starts, word_indices = _locate_ngrams(words)
    windows = sliding_window_view(code_points, NGRAM_LENGTH)[starts]
    encoded = to_fixed_binary_array(windows, 4 * NGRAM_LENGTH).dictionary_encode()
    ngrams = to_byte_buffer(encoded.dictionary)[0].view(f"<U{NGRAM_LENGTH}")
    return ngrams.tolist(), encoded.indices.to_numpy(), word_indices


def _locate_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-padded code points, and each full-length n-gram's start and word index."""
    code_points = to_code_points(
        f"{_START_PADDING}{_concat_words(words, _START_PADDING)} "
    )
    word_indices = counts_to_parent_indices(pc.utf8_length(words).to_numpy() + 1)
    return (
        code_points,
        np.arange(len(word_indices)) + word_indices * (len(_START_PADDING) - 1),
        word_indices,
    )


def _concat_words(words: pa.Array, separator: str) -> str:
    return join_word_groups(words, np.array([len(words)]), separator)[0].as_py()


class CacheMissError(LookupError):
    """Raised when a count is not cached and must be looked up in the full count table."""


class Decoder:
    """Decodes spans using a smoothed language model built from the `count_ngrams` output."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count
        self._extend = lru_cache(_MAX_CACHE_ENTRIES)(self._extend)
        self._backed_off = lru_cache(_MAX_CACHE_ENTRIES)(self._probability)
        self._remembered: dict[str, str | None] = {}

    def decode(self, stretch: str) -> str:
        """Return the most likely decoding of a span, preserving numbers and outer punctuation."""
        stripped = _strip_punctuation(stretch)
        return stretch.replace(stripped, self._best_reading(stripped), 1)

    def decode_all(self, spans: pa.Array) -> pa.Array:
        """Vectorized `decode`. Returns null for spans that need an uncached count."""
        raw_spans = spans.to_numpy(zero_copy_only=False).tolist()
        stripped_spans = list(map(_strip_punctuation, raw_spans))
        decodings = self._best_readings(set(stripped_spans))
        results = [
            (
                None
                if decodings[stripped] is None
                else span.replace(stripped, decodings[stripped], 1)
            )
            for span, stripped in zip(raw_spans, stripped_spans, strict=True)
        ]
        return pa.array(results, spans.type)

    def cost(self, text: str) -> float:
        """Return the negative log-probability of the text as written."""
        return self._extend(_START_PADDING, f"{text} ")[1]

    def costs(self, words: pa.Array) -> np.ndarray:
        """Vectorized `cost` for single words. Returns NaN for words that need an uncached count."""
        code_points, starts, word_indices = _locate_ngrams(words)
        return np.bincount(
            word_indices, self._gram_costs.within(code_points, starts), len(words)
        )

    @cached_property
    def _gram_costs(self) -> NgramCostCache:
        def compute_cost(context: str, character: str) -> float:
            try:
                return self._extend(context, character)[1]
            except CacheMissError:
                return math.nan

        return NgramCostCache(compute_cost)

    def _best_readings(self, spans: set[str]) -> dict[str, str | None]:
        cache = self._remembered
        if len(cache) > _MAX_CACHE_ENTRIES:
            cache.clear()
        uncached = [
            span for span in spans.difference(cache) if len(span) <= _MAX_BATCHED_LENGTH
        ]
        uncached.sort(key=len)
        for chunk in portions(
            np.fromiter(map(len, uncached), np.int64), _BATCH_CHARACTERS
        ):
            cache.update(
                zip(uncached[chunk], self._side_by_side(uncached[chunk]), strict=True)
            )
        decodings = {}
        for span in spans:
            try:
                decodings[span] = (
                    cache[span] if span in cache else self._best_reading(span)
                )
            except CacheMissError:
                decodings[span] = None
        return decodings

    def _side_by_side(self, spans: list[str]) -> list[str | None]:
        choices, steps, sizes = _build_lattices(spans)
        selected, costs = find_best_paths(choices, steps, sizes, self._gram_costs)
        decoded = pc.utf8_slice_codeunits(join_word_groups(selected, sizes, ""), 0, -1)
        return np.where(
            np.isnan(costs), None, decoded.to_numpy(zero_copy_only=False)
        ).tolist()

    def _best_reading(self, stretch: str) -> str:
        # Maps each context to the lowest-cost path ending in it, stored as a chain of backpointers.
        paths = {_START_PADDING: (0.0, None)}
        for candidates in [*_build_lattice(stretch), _END_CHOICES]:
            next_paths = {}
            for context, (cost, path) in paths.items():
                for candidate, channel_cost in candidates:
                    next_context, model_cost = self._extend(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (path, candidate)
            paths = next_paths

        (path, _), selected = paths[_START_PADDING][1], []
        while path:
            path, candidate = path
            selected.append(candidate)
        return "".join(reversed(selected))

    def _extend(self, context: str, text: str) -> tuple[str, float]:
        """Return the next context and the cost of appending `text`. A non-letter ends the word."""
        cost = 0.0
        for character in text:
            if character.isalpha():
                cost -= math.log(self._probability(context, character))
                context = context[1:] + character
            elif context != _START_PADDING:
                cost -= math.log(self._probability(context, " "))
                context = _START_PADDING
        return context, cost

    def _probability(self, context: str, character: str) -> float:
        backoff_prob = (
            self._backed_off(context[1:], character) if context else _UNSEEN_PROBABILITY
        )
        smoothed_count = self._count(context + character) + _SMOOTHING * backoff_prob
        return smoothed_count / (self._count(context + _WILDCARD) + _SMOOTHING)


class TokenizedTexts(NamedTuple):
    """A batch of dictionary-encoded texts, as returned by `split_words`.

    An edit replaces `stretch`, the span of `size` words at position `start` in text `owner`, with
    `reading`. If `word` is set, the edit is valid only if the corpus has a word with that hash.

    The first `unedited` entries of `distinct` are guaranteed not to have been produced by an edit.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray
    unedited: int = 0

    def stretches(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the text of each span. `starts` are word positions across the whole batch."""
        return join_word_groups(
            self.distinct.take(self.codes[concat_ranges(starts, sizes)]), sizes
        )

    def edits(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        replacements: pa.Array,
        gains: np.ndarray,
        word_hashes: pa.Array | None = None,
    ) -> pa.RecordBatch:
        offsets = counts_to_offsets(self.counts)
        text_indices = offsets.searchsorted(starts, "right") - 1
        return pa.record_batch(
            {
                "owner": text_indices,
                "start": starts - offsets[text_indices],
                "size": sizes,
                "stretch": self.stretches(starts, sizes),
                "reading": replacements,
                "gain": gains,
                "word": (
                    pa.nulls(len(starts), pa.int64())
                    if word_hashes is None
                    else word_hashes
                ),
            }
        )

    def edited(self, edits: pa.RecordBatch) -> TokenizedTexts:
        """Return a copy with the edits applied, resolving overlaps by highest `gain`."""
        text_indices, starts, sizes, gains = (
            edits[name].to_numpy() for name in ("owner", "start", "size", "gain")
        )
        starts = starts + counts_to_offsets(self.counts)[text_indices]
        order = np.lexsort((sizes, starts, -gains))
        occupied = bytearray(len(self.codes))
        is_applied = np.zeros(len(edits), bool)
        for index, start, size in np.column_stack(
            [order, starts[order], sizes[order]]
        ).tolist():
            if 1 not in occupied[start : start + size]:
                occupied[start : start + size], is_applied[index] = b"\1" * size, True
        text_indices = text_indices[is_applied]
        starts = starts[is_applied]
        sizes = sizes[is_applied]

        replacements = edits["reading"].filter(is_applied).dictionary_encode()
        codes = self.codes.copy()
        codes[starts] = len(self.distinct) + replacements.indices.to_numpy()
        return TokenizedTexts(
            pa.concat_arrays(
                [self.distinct, replacements.dictionary.cast(self.distinct.type)]
            ),
            np.delete(codes, concat_ranges(starts + 1, sizes - 1)),
            self.counts
            - np.bincount(text_indices, sizes - 1, len(self.counts)).astype(np.int64),
            self.unedited or len(self.distinct),
        )

    def texts(self) -> pa.Array:
        return join_word_groups(self.distinct.take(self.codes), self.counts)


def find_deobfuscation_edits(
    tokens: TokenizedTexts, decoder: Decoder
) -> pa.RecordBatch:
    """Return the edits that restore obfuscated words and runs of spaced-out characters.

    `reading` is null where the decoder needs an uncached count.
    """
    distinct = tokens.distinct
    codes = tokens.codes
    decode = decoder.decode_all
    is_suspicious = _matches_regex(distinct, _SUSPICIOUS_PATTERN) | _has_double_letter(
        distinct
    )
    decoded = pc.replace_with_mask(
        distinct, is_suspicious, decode(distinct.filter(is_suspicious))
    )
    is_changed = (
        pc.not_equal(distinct, decoded)
        .fill_null(True)
        .to_numpy(zero_copy_only=False)[codes]
    )
    starts, sizes = _find_spaced_letters(tokens)
    is_changed[concat_ranges(starts, sizes)] = False
    word_positions = np.flatnonzero(is_changed)
    replacements = [
        decode(tokens.stretches(starts, sizes)),
        decoded.take(codes[word_positions]),
    ]
    starts = np.append(starts, word_positions)
    sizes = np.append(sizes, np.ones_like(word_positions))
    return tokens.edits(
        starts, sizes, pa.concat_arrays(replacements), np.ones(len(starts))
    )


def read_disguise(decoder: Decoder, stretch: str) -> tuple[str, float]:
    """Return the replacement and gain for one span from `find_deobfuscation_edits`.

    These spans never overlap, so the gain is constant.
    """
    return decoder.decode(stretch), 1.0


def _find_spaced_letters(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of single characters to decode as one span."""
    is_single_char = _matches_regex(tokens.distinct, _SINGLE_CHAR_PATTERN)[tokens.codes]
    starts = np.flatnonzero(
        is_run_start(is_single_char)
        | is_run_start(counts_to_parent_indices(tokens.counts))
    )
    sizes = np.diff(starts, append=len(is_single_char))
    is_spaced = is_single_char[starts] & (sizes >= _MIN_SPACED_LETTERS)
    return starts[is_spaced], sizes[is_spaced]


def _has_double_letter(words: pa.Array) -> np.ndarray:
    """Return whether each word contains the same letter twice in a row, in any alphabet."""
    code_points = to_code_points(_concat_words(words, " "))
    repeats = np.flatnonzero(~is_run_start(code_points))
    repeats = repeats[np.strings.isalpha(code_points[repeats].view("<U1"))]
    word_indices = np.cumsum(pc.utf8_length(words).to_numpy() + 1).searchsorted(repeats)
    return np.bincount(word_indices, minlength=len(words)) > 0


def _matches_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def join_word_groups(
    words: pa.Array, counts: np.ndarray, separator: str = " "
) -> pa.Array:
    return pc.binary_join(
        to_list_array(words, counts), pa.scalar(separator, words.type)
    )


def _strip_punctuation(stretch: str) -> str:
    """Strip leading and trailing punctuation. Return an empty string if there are no letters."""
    return (
        stretch.lstrip(_OPENING).rstrip(CLOSING)
        if _LETTER_PATTERN.search(stretch)
        else ""
    )


def _build_lattice(stretch: str) -> Iterator[WeightedCandidates]:
    """Yield the candidate decodings and their costs for each run of identical characters."""
    has_hint = bool(_HINT_PATTERN.search(stretch))
    for character, run in groupby(stretch):
        yield _get_decoding_choices(character, sum(1 for _ in run), has_hint)


def _build_lattices(
    spans: list[str],
) -> tuple[list[WeightedCandidates], np.ndarray, np.ndarray]:
    """Build one lattice per span for `find_best_paths`, each terminated by `_END_CHOICES`."""
    code_points = to_code_points(" ".join([*spans, ""]))
    offsets = counts_to_offsets(np.fromiter(map(len, spans), np.int64) + 1)
    is_start = is_run_start(code_points)
    is_start[offsets[:-1]] = is_start[offsets[1:] - 1] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts.searchsorted(offsets))
    run_lengths = np.diff(starts, append=len(code_points))
    run_lengths[np.cumsum(sizes) - 1] = 0
    has_hint = np.repeat([bool(_HINT_PATTERN.search(span)) for span in spans], sizes)
    runs = np.column_stack(
        [code_points[starts], run_lengths.astype(np.uint32), has_hint]
    )
    encoded = to_fixed_binary_array(runs, 12).dictionary_encode()
    distinct_runs = (
        to_byte_buffer(encoded.dictionary)[0].view(np.uint32).reshape(-1, 3).tolist()
    )
    choices = [
        _get_decoding_choices(chr(code), n, bool(hint)) if n else _END_CHOICES
        for code, n, hint in distinct_runs
    ]
    return choices, encoded.indices.to_numpy(), sizes


def _get_decoding_choices(
    character: str, run_length: int, has_hint: bool
) -> WeightedCandidates:
    repeat_cost = _STRETCH_COST + (0.0 if has_hint else UNHINTED_COST)
    is_letter_or_space = character.isalpha() or character == " "
    candidates = [
        (character * run_length, 0.0 if is_letter_or_space else _LITERAL_COST)
    ]
    if character in SEPARATOR_CHARS:
        candidates.append(("", SPACER_COST))
    for letter in character if character.isalpha() else LEETSPEAK.get(character, ""):
        for decoded_length in range(1, min(run_length, 2) + 1):
            cost = _LEET_COST * (letter != character) + repeat_cost * (
                decoded_length < run_length
            )
            if cost:
                candidates.append((letter * decoded_length, cost))
    return candidates
