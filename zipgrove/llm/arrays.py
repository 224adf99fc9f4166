"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchIterator = Iterator[pa.RecordBatch]

# Approximate amount of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 4 << 20

# The odd Fibonacci hashing multiplier and the two SplitMix64 finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total weight exceeds `limit` by at most their last element."""
    starts = np.flatnonzero(is_run_start(counts_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def slice_text_batches(
    batches: BatchIterator, limit: int = SLICE_BYTES
) -> BatchIterator:
    """Split batches at row boundaries into slices with about `limit` bytes in the text column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in portions(sizes, limit):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Return unused Arrow memory to the OS, since Spark's reused Python workers would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string or binary array. Nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the data. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_fixed_binary_array(rows: np.ndarray, width: int) -> pa.Array:
    """Convert rows of `width` bytes each to an Arrow fixed-size binary array."""
    buffer = pa.py_buffer(np.ascontiguousarray(rows).view(np.uint8).ravel())
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, buffer])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and lengths of numeric lists. Inverse of `to_list_array`."""
    return list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the vocabulary, the vocabulary index of each word, and the word count of each text.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[token_ids] > 0
    text_indices = counts_to_parent_indices(tokens.value_lengths().to_numpy())[is_word]
    return (
        encoded.dictionary,
        token_ids[is_word],
        np.bincount(text_indices, minlength=len(texts)),
    )


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine the chunks of a non-empty table into a single record batch."""
    return table.combine_chunks().to_batches()[0]
