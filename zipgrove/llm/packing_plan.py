"""Plan the bin packing of chunks into sequences, using only a histogram of chunk lengths.

The cost depends on the sequence length and is nearly independent of the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

# The (chunk length, count) pairs in one sequence, in descending order of length.
Pattern = tuple[tuple[int, int], ...]

# Limit each step to 1/N of a length's chunks, so that useful lengths are not exhausted early.
_STEP_DIVISOR = 4


class SumIndex:
    """Remaining chunk counts by length, and the number of ways 1, 2 or 3 lengths reach each sum.

    Sums are small integers, so each array in `ways` is indexed directly by the sum.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(3):
            self.ways.append(
                np.convolve(self.ways[-1], self.counts > 0)[: capacity + 1]
            )

    def take(self, length: int, n_chunks: int) -> None:
        """Consume chunks of a length. Once it is exhausted, remove all combinations that use it."""
        self.counts[length] -= n_chunks
        if self.counts[length]:
            return
        empty, singles, pairs, triples = self.ways

        def shift(ways: np.ndarray, multiple: int) -> np.ndarray:
            return np.concatenate([np.zeros(multiple * length, np.int64), ways])[
                : len(ways)
            ]

        singles[length] = 0
        pairs -= 2 * shift(singles, 1) + shift(empty, 2)
        triples -= 3 * shift(pairs, 1) + 3 * shift(singles, 2) + shift(empty, 3)

    def complement(self, gap: int, available: np.ndarray) -> list[int] | None:
        """Find the fewest chunks (up to three) that fill `gap` exactly, preferring common lengths."""
        for size in (1, 2, 3):
            if self.ways[size][gap] and (
                lengths := self._combination(size, gap, available)
            ):
                return lengths
        return None

    def _combination(
        self, size: int, gap: int, available: np.ndarray
    ) -> list[int] | None:
        if size == 1:
            return [gap] if available[gap] else None
        if size == 2:
            pair_counts = np.minimum(available[: gap + 1], available[gap::-1])
            if gap % 2 == 0:
                pair_counts[gap // 2] //= 2
            first = gap // 2 - int(pair_counts[gap // 2 :: -1].argmax())
            return [first, gap - first] if pair_counts[first] else None
        candidates = np.flatnonzero(
            (available[: gap + 1] > 0) & (self.ways[2][gap::-1] > 0)
        )
        for first in candidates[
            np.argsort(available[candidates], kind="stable")[::-1]
        ].tolist():
            remaining = available.copy()
            remaining[first] -= 1
            if pair := self._combination(2, gap - first, remaining):
                return [first, *pair]
        return None


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern needed to hold exactly the given chunks.

    Each sequence starts with the longest remaining chunk. If a combination of chunks fills the gap
    exactly, it completes the sequence. Otherwise the best fit (the longest chunk that still fits)
    is added and the lookup is repeated for the smaller gap.
    """
    index = SumIndex(histogram, capacity)
    plan: Counter[Pattern] = Counter()
    while index.counts.any():
        lengths = _plan_next_sequence(index, capacity)
        max_sequences = {
            length: int(index.counts[length]) // n for length, n in lengths.items()
        }
        if len(lengths) > 2:
            for length in list(lengths)[1:]:
                max_sequences[length] = max(max_sequences[length] // _STEP_DIVISOR, 1)
        n_sequences = min(max_sequences.values())
        for length, count in lengths.items():
            index.take(length, count * n_sequences)
        plan[tuple(sorted(lengths.items(), reverse=True))] += n_sequences
    return plan


def _plan_next_sequence(index: SumIndex, capacity: int) -> Counter[int]:
    available = index.counts.copy()
    gap = capacity
    lengths = Counter()
    while len(candidates := np.flatnonzero(available[: gap + 1])):
        best_fit = int(candidates[-1])
        lengths[best_fit] += 1
        available[best_fit] -= 1
        gap -= best_fit
        if exact_fit := index.complement(gap, available):
            lengths.update(exact_fit)
            break
    return lengths
