"""Vectorized Viterbi decoding of a batch of lattices under a character 4-gram model.

A context is packed into one integer: the code points of its three characters, 21 bits each.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from zipgrove.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    to_byte_buffer,
    to_fixed_binary_array,
    is_run_start,
    counts_to_parent_indices,
    concat_ranges,
)

# The (candidate string, cost) pairs for one lattice step.
WeightedCandidates = list[tuple[str, float]]

_CODE_POINT_BITS = 21
_CONTEXT_MASK = (1 << 3 * _CODE_POINT_BITS) - 1
_SPACE = ord(" ")
_WORD_START = np.uint64(
    _SPACE << 2 * _CODE_POINT_BITS | _SPACE << _CODE_POINT_BITS | _SPACE
)
_CACHE_SLOT_BITS = 19


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class NgramCostCache:
    """Vectorized lookup of the cost of a character given its context.

    Costs are stored in a fixed-size, direct-mapped cache. Evicted n-grams are recomputed.
    """

    def __init__(
        self, cost_fn: Callable[[str, str], float], slot_bits: int = _CACHE_SLOT_BITS
    ):
        self._cost, self._shift = cost_fn, 64 - slot_bits
        self._contexts = np.full(1 << slot_bits, _CONTEXT_MASK + 1, np.uint64)
        self._characters = np.zeros(1 << slot_bits, np.uint32)
        self._costs = np.zeros(1 << slot_bits)

    def within(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the costs of the n-grams that begin at the `starts` indices of `code_points`."""
        codes = code_points.astype(np.uint64)
        contexts = (
            codes[:-2] << _CODE_POINT_BITS | codes[1:-1]
        ) << _CODE_POINT_BITS | codes[2:]
        return self.after(contexts[starts], code_points[3:][starts])

    def after(self, contexts: np.ndarray, characters: np.ndarray) -> np.ndarray:
        slots = self._slots(contexts, characters)
        costs = self._costs[slots]
        is_miss = (self._contexts[slots] != contexts) | (
            self._characters[slots] != characters
        )
        if len(misses := np.flatnonzero(is_miss)):
            pairs = np.column_stack([contexts[misses], characters[misses]])
            ngrams = to_fixed_binary_array(pairs, 16).dictionary_encode()
            distinct = to_byte_buffer(ngrams.dictionary)[0].view(np.uint64)
            costs[misses] = self._learn(distinct[::2], distinct[1::2])[
                ngrams.indices.to_numpy()
            ]
        return costs

    def _learn(self, contexts: np.ndarray, characters: np.ndarray) -> np.ndarray:
        columns = [
            contexts >> 2 * _CODE_POINT_BITS,
            contexts >> _CODE_POINT_BITS,
            contexts,
            characters,
        ]
        text = (
            (np.column_stack(columns) % (1 << _CODE_POINT_BITS))
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        ends = range(3, len(text), 4)
        costs = np.array([self._cost(text[end - 3 : end], text[end]) for end in ends])
        slots, indices = np.unique(self._slots(contexts, characters), return_index=True)
        self._contexts[slots], self._characters[slots] = (
            contexts[indices],
            characters[indices],
        )
        self._costs[slots] = costs[indices]
        return costs

    def _slots(self, contexts: np.ndarray, characters: np.ndarray) -> np.ndarray:
        return (
            (contexts * GOLDEN_GAMMA + characters) * GOLDEN_GAMMA >> self._shift
        ).view(np.int64)


def find_best_paths(
    candidate_sets: list[WeightedCandidates],
    steps: np.ndarray,
    lattice_sizes: np.ndarray,
    model: NgramCostCache,
) -> tuple[pa.Array, np.ndarray]:
    """Return the chosen candidate per step and the cost per lattice (NaN if any path costs NaN).

    Each lattice is a consecutive run of `steps`, which are indices into `candidate_sets`. The
    search is exact (no beam pruning), and ties go to the first path.
    """
    candidates, channel_costs = zip(*chain.from_iterable(candidate_sets), strict=True)
    arc_counts, lengths = (
        np.array(list(map(len, items))) for items in (candidate_sets, candidates)
    )
    first_arcs = counts_to_offsets(arc_counts)
    offsets = counts_to_offsets(lengths)
    channel_costs = np.array(channel_costs)
    code_points = to_code_points(
        "".join(char if char.isalpha() else " " for char in "".join(candidates))
    )
    is_last = np.roll(is_run_start(counts_to_parent_indices(lattice_sizes)), -1)

    positions = counts_to_offsets(lattice_sizes)[:-1]
    paths = np.arange(len(lattice_sizes))
    backpointers = []
    contexts = np.full(len(lattice_sizes), _WORD_START)
    costs = np.zeros(len(lattice_sizes))
    total_costs = np.zeros(len(steps))
    while len(paths):
        set_ids = steps[positions]
        arcs = concat_ranges(first_arcs[set_ids], arc_counts[set_ids])
        positions = np.repeat(positions, arc_counts[set_ids])
        paths = np.repeat(paths, arc_counts[set_ids])
        contexts, ngram_costs = _extend(
            contexts[paths], code_points, offsets[arcs], lengths[arcs], model
        )
        survivors, costs = _select_survivor_paths(
            positions, contexts, costs[paths] + channel_costs[arcs] + ngram_costs
        )
        positions = positions[survivors]
        contexts = contexts[survivors]
        total_costs[positions] = costs
        backpointers.append((positions, arcs[survivors], paths[survivors]))
        paths = np.flatnonzero(~is_last[positions])
        positions = positions[paths] + 1

    best_arcs = np.zeros(len(steps), np.int64)
    for positions, arcs, parents in reversed(backpointers):
        paths = np.append(paths, np.flatnonzero(is_last[positions]))
        best_arcs[positions[paths]] = arcs[paths]
        paths = parents[paths]
    return pa.array(candidates).take(best_arcs), total_costs[is_last]


def _extend(
    contexts: np.ndarray,
    code_points: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    model: NgramCostCache,
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each context over its slice of `code_points` and return the new contexts and costs.

    A space resets the context to the start of a word.
    """
    contexts, costs = contexts.copy(), np.zeros(len(contexts))
    for offset in range(lengths.max()):
        active = np.flatnonzero(lengths > offset)
        prev_contexts = contexts[active]
        characters = code_points[starts[active] + offset]
        costs[active] += model.after(prev_contexts, characters)
        shifted = (prev_contexts << _CODE_POINT_BITS | characters) & _CONTEXT_MASK
        contexts[active] = np.where(characters == _SPACE, _WORD_START, shifted)
    return contexts, costs


def _select_survivor_paths(
    positions: np.ndarray, contexts: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cost of the lowest-cost path to each (position, context) state.

    Ties go to the first path. States are returned in order of first appearance.
    """
    order = np.lexsort((contexts, positions))
    is_group_start = is_run_start(positions[order]) | is_run_start(contexts[order])
    group_starts = np.flatnonzero(is_group_start)
    costs = costs[order]
    min_costs = np.minimum.reduceat(costs, group_starts)
    is_suboptimal = costs > min_costs[np.cumsum(is_group_start) - 1]
    survivors = np.minimum.reduceat(
        np.where(is_suboptimal, len(order), order), group_starts
    )
    first_seen_order = np.argsort(order[group_starts], kind="stable")
    return survivors[first_seen_order], min_costs[first_seen_order]
