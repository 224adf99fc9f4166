"""Task-side functions that build, scan and merge sparse suffix arrays.

Each window of `match_bytes` selects one suffix based only on its content: the minimizer, whose
leading bytes have the lowest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical
windows select the same suffix, so indexing only these (about 1 position in 35) misses no long
match. Suffixes are sorted by a prefix of `head_bytes`, which is stored in the `head` field so that
the array can be scanned without the source text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view

from zipgrove.llm.arrays import (
    GOLDEN_GAMMA,
    BatchIterator,
    to_binary_array,
    to_byte_buffer,
    to_fixed_binary_array,
    is_run_start,
    mix64,
    slice_text_batches,
)
from zipgrove.sources.file_tasks import new_file, resolve_filesystem

PARCELS = "shard long, suffixes binary, matched binary"
MATCHES = "doc_id long, start int, windows int, head_hash long"

_ELECTION_BITS = 17
_WINDOWS_AT_ONCE = 1 << 15
_WINDOWS_PER_PASS = 5 << 20
_ENTRIES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class IndexLayout:
    """Storage layout of a suffix index. Suffixes are sharded by the hash of their prefix."""

    shards: int
    match_bytes: int = 100
    head_bytes: int = 32

    def __post_init__(self):
        if (
            self.head_bytes % 8
            or not 0 < self.head_bytes <= self.match_bytes < _WINDOWS_AT_ONCE
        ):
            raise ValueError(
                "head_bytes must be a multiple of 8 and at most match_bytes"
            )

    @property
    def entry(self) -> np.dtype:
        """The dtype of an index entry: a suffix and the run of `windows` that selected it.

        The first window starts `lead` bytes before the suffix. An entry with zero windows is a
        placeholder for suffixes that have already been reported as matches.
        """
        numeric_fields = [
            ("doc_id", "<i8"),
            ("position", "<i4"),
            ("lead", "<i2"),
            ("windows", "<i2"),
        ]
        return np.dtype([("head", f"S{self.head_bytes}"), *numeric_fields])


@dataclass(frozen=True)
class IndexLevel:
    """A stored suffix array, with one file for each shard the index had at write time."""

    folder: str
    shards: int

    def file_of(self, shard: int) -> str:
        """Return the file name for `shard`. Shards only split, so a newer one maps to one file."""
        return f"{shard % self.shards:08d}.parquet"


def build_parcels(batches: BatchIterator, layout: IndexLayout) -> BatchIterator:
    """Sort the suffixes of each slice of texts and emit one sorted run per shard.

    Suffixes with equal prefixes are matched map-side and collapsed into one entry, so a frequent
    passage does not cause shard skew. Their matches are only passed through, and are distributed
    evenly across shards.
    """
    for batch in slice_text_batches(batches):
        for sampled in _iter_sampled_suffixes(batch, layout):
            suffixes, matched = _deduplicate_by_prefix(sampled)
            match_hashes = mix64(
                (matched["doc_id"] + (matched["position"] >> 12)).view(np.uint64)
            )
            assignments = {
                "suffixes": (suffixes, _hash_prefixes(suffixes) % layout.shards),
                "matched": (matched, match_hashes % layout.shards),
            }
            target_shards = np.union1d(*(shards for _, shards in assignments.values()))
            payloads = {
                name: _serialize_by_shard(*assignment, target_shards)
                for name, assignment in assignments.items()
            }
            yield pa.record_batch({"shard": target_shards.view(np.int64), **payloads})


def _serialize_by_shard(
    entries: np.ndarray, shards: np.ndarray, target_shards: np.ndarray
) -> pa.Array:
    """Serialize the entries into one binary value per target shard, preserving their order."""
    order = np.argsort(shards, kind="stable")
    offsets = np.append(np.searchsorted(shards[order], target_shards), len(entries))
    return to_binary_array(
        entries[order].view(np.uint8), offsets * entries.itemsize
    ).cast(pa.binary())


def _iter_sampled_suffixes(
    batch: pa.RecordBatch, layout: IndexLayout
) -> Iterator[np.ndarray]:
    """Yield a batch's entries in bounded chunks, since a periodic text can select every suffix."""
    batch_data, batch_offsets = to_byte_buffer(batch["text"])
    overlap_bytes = layout.match_bytes - 1
    for pass_start in range(0, len(batch_data) - overlap_bytes, _WINDOWS_PER_PASS):
        data = batch_data[pass_start : pass_start + _WINDOWS_PER_PASS + overlap_bytes]
        offsets = batch_offsets - pass_start
        num_windows = len(data) - overlap_bytes
        positions, run_starts = _select_minimizers(
            data, num_windows, layout.match_bytes - layout.head_bytes + 1
        )

        # The texts are concatenated, so drop windows that cross a document boundary.
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        run_ends = np.minimum(
            np.append(run_starts[1:], num_windows),
            offsets[doc_indices + 1] - overlap_bytes,
        )
        run_starts = np.maximum(run_starts, offsets[doc_indices])
        valid_indices = np.flatnonzero(run_ends > run_starts)
        for chunk in np.array_split(
            valid_indices, len(valid_indices) // _ENTRIES_AT_ONCE + 1
        ):
            suffixes = np.zeros(len(chunk), layout.entry)
            prefixes = sliding_window_view(data, layout.head_bytes)[positions[chunk]]
            suffixes["head"] = prefixes.view(layout.entry["head"]).ravel()
            suffixes["doc_id"] = batch["doc_id"].to_numpy()[doc_indices[chunk]]
            suffixes["position"] = positions[chunk] - offsets[doc_indices[chunk]]
            suffixes["lead"] = positions[chunk] - run_starts[chunk]
            suffixes["windows"] = run_ends[chunk] - run_starts[chunk]
            yield suffixes


def _select_minimizers(
    data: np.ndarray, windows: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each minimizer and the first window that selects it."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    local_offsets = np.arange(_WINDOWS_AT_ONCE + choices, dtype=np.uint64)
    offset_mask = np.uint64((1 << _ELECTION_BITS) - 1)
    positions, run_starts = [], []
    for start in range(0, windows, _WINDOWS_AT_ONCE):
        ranks = (
            uint64_view[start : min(start + _WINDOWS_AT_ONCE, windows) + choices - 1]
            * GOLDEN_GAMMA
        )
        ranks &= ~offset_mask
        ranks |= local_offsets[: len(ranks)]
        width = 1
        while width < choices:
            step = min(width, choices - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width = width + step
        change_indices = np.flatnonzero(is_run_start(ranks))
        positions.append(start + (ranks[change_indices] & offset_mask).view(np.int64))
        run_starts.append(start + change_indices)
    positions = np.concatenate(positions)
    run_starts = np.concatenate(run_starts)
    is_new = is_run_start(positions)
    return positions[is_new], run_starts[is_new]


def _sort_by_prefix(suffixes: np.ndarray) -> np.ndarray:
    """Sort by prefix. The stable sort merges each presorted run in linear time."""
    return suffixes[np.argsort(np.ascontiguousarray(suffixes["head"]), kind="stable")]


def _deduplicate_by_prefix(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted array with one entry per prefix, and all suffixes that share a prefix."""
    suffixes = _sort_by_prefix(suffixes)
    starts_run = is_run_start(suffixes["head"])
    is_duplicate = ~(starts_run & np.roll(starts_run, -1))
    matched = suffixes[is_duplicate]
    suffixes["windows"][is_duplicate] = 0
    return suffixes[starts_run], matched


def _hash_prefixes(suffixes: np.ndarray) -> np.ndarray:
    num_words = suffixes.dtype["head"].itemsize // 8
    hashes = np.zeros(len(suffixes), np.uint64)
    for word in (
        np.ascontiguousarray(suffixes["head"]).view("<u8").reshape(-1, num_words).T
    ):
        hashes = mix64(hashes ^ word)
    return hashes


def scan_and_merge(
    parcels: pa.Table,
    layout: IndexLayout,
    kept: Sequence[IndexLevel],
    absorbed: Sequence[IndexLevel],
    target: str,
) -> pa.Table:
    """Look up one shard of a batch in the same shard of every level and return the matches.

    The batch and the `absorbed` levels are merged into the `target` folder. A retried task
    rewrites the same file. A suffix in a `kept` level may be reported by multiple batches.
    """

    def deserialize(column: str) -> np.ndarray:
        return to_byte_buffer(parcels[column].combine_chunks())[0].view(layout.entry)

    shard = parcels["shard"][0].as_py()
    new_entries, batch_matches = _deduplicate_by_prefix(deserialize("suffixes"))
    prefixes = np.ascontiguousarray(new_entries["head"])
    matched = [deserialize("matched"), batch_matches]
    entries_to_merge = []
    is_indexed = np.zeros(len(new_entries), bool)
    for level in [*kept, *absorbed]:
        level_entries = _read(level, shard, layout)
        insertion_points = np.searchsorted(
            np.ascontiguousarray(level_entries["head"]), prefixes
        )
        in_bounds = np.flatnonzero(insertion_points < len(level_entries))
        hits = in_bounds[
            level_entries["head"][insertion_points[in_bounds]] == prefixes[in_bounds]
        ]
        is_indexed[hits] = True
        matched.append(level_entries[insertion_points[hits]])
        if level in absorbed:
            level_entries["windows"][insertion_points[hits]] = 0
            entries_to_merge.append(level_entries)
    file = IndexLevel(target, layout.shards).file_of(shard)
    _write_suffix_array(
        target,
        file,
        _sort_by_prefix(np.concatenate([*entries_to_merge, new_entries[~is_indexed]])),
        layout,
    )

    matches = np.concatenate([*matched, new_entries[is_indexed]])
    matches = matches[matches["windows"] > 0]
    columns = {
        "doc_id": matches["doc_id"].copy(),
        "start": matches["position"] - matches["lead"],
        "windows": matches["windows"].astype(np.int32),
        "head_hash": _hash_prefixes(matches).view(np.int64),
    }
    return pa.table(columns)


def _write_suffix_array(
    folder: str, file: str, suffixes: np.ndarray, layout: IndexLayout
) -> None:
    numeric_columns = {name: suffixes[name].copy() for name in layout.entry.names[1:]}
    table = pa.table(
        {
            "head": to_fixed_binary_array(suffixes["head"], layout.head_bytes),
            **numeric_columns,
        }
    )
    with new_file(*resolve_filesystem(folder), file) as stream:
        pq.write_table(table, stream, compression="zstd", use_dictionary=False)


def _read(level: IndexLevel, shard: int, layout: IndexLayout) -> np.ndarray:
    filesystem, root = resolve_filesystem(level.folder)
    with filesystem.open_input_file(f"{root}/{level.file_of(shard)}") as stream:
        table = pq.ParquetFile(stream).read(use_threads=False)
    suffixes = np.zeros(len(table), layout.entry)
    if len(table):
        suffixes["head"] = to_byte_buffer(table["head"].combine_chunks())[0].view(
            layout.entry["head"]
        )
        for name in layout.entry.names[1:]:
            suffixes[name] = table[name].to_numpy()
    if level.shards == layout.shards:
        return suffixes
    return suffixes[_hash_prefixes(suffixes) % layout.shards == shard]
