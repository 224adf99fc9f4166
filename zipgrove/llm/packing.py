"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.llm.arrays import (
    BatchIterator,
    to_binary_array,
    counts_to_parent_indices,
    concat_ranges,
    slice_text_batches,
)
from zipgrove.llm.frames import frugal, with_exclusive_cumsum
from zipgrove.llm.packing_plan import Pattern, plan_sequences
from zipgrove.llm.tokenizing import ENCODE_BATCH_BYTES, SerializedTokenizer
from zipgrove.staging import stage

SEQUENCE_TOKENS = 2048

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = [
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    documents: DataFrame,
    vocabulary: SerializedTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into chunks of up to `capacity` tokens.

    Returns doc_id, piece (0-based chunk index), start (token offset in the document), length, and
    `ids` as little-endian uint32 values. A null or empty text yields only `end_id`. Every row is
    treated as a document, even if its doc_id is null or duplicated, because a mixture repeats
    documents on purpose.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    chunk_batches = partial(
        _cut, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    return texts.mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def _cut(
    batches: BatchIterator, vocabulary: SerializedTokenizer, capacity: int, end_id: int
) -> BatchIterator:
    for batch in slice_text_batches(batches, ENCODE_BATCH_BYTES):
        token_ids, doc_offsets = vocabulary.encoder().encode(batch["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        n_chunks = -(-np.diff(doc_offsets) // capacity)
        doc_indices = counts_to_parent_indices(n_chunks)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_offsets = np.append(
            doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": np.diff(chunk_offsets),
            "ids": to_binary_array(token_ids.view(np.uint8), 4 * chunk_offsets).cast(
                pa.binary()
            ),
        }
        yield pa.record_batch(columns)


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each chunk (doc_id, piece, length, ...) a sequence_id and offset, contiguous from 0.

    Only the length histogram is collected to the driver. The resulting plan specifies how many
    chunks of each length go where, and chunks fill those slots in a seeded order that also breaks
    ties. Other columns are preserved. Raises ValueError if a length is not between 1 and `capacity`.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "piece").alias("draw")
    length = F.col("length").cast("bigint").alias("length")
    with frugal(chunks.sparkSession):
        staged = stage(chunks.select(length, sort_key, F.struct("*").alias("row")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slots = staged.sparkSession.createDataFrame(
        _slots(plan_sequences(histogram, capacity))
    )
    ranked = with_exclusive_cumsum(staged, "rank", F.lit(1), ["length"], [])
    slot_index = F.col("rank") - F.col("first_rank")
    index_in_sequence = slot_index % F.col("per_sequence")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", sequence_id)
        .withField(
            "offset", F.col("first_offset") + index_in_sequence * F.col("length")
        )
    )
    matched = ranked.join(F.broadcast(slots), "length").filter(
        slot_index.between(0, F.col("pieces") - 1)
    )
    return matched.select(packed_row.alias("row")).select("row.*")


def _slots(plan: Counter[Pattern]) -> pa.Table:
    """Build a lookup table of the chunk ranks assigned to each length in each pattern."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, count in pattern:
            slots.append(
                (
                    length,
                    next_rank[length],
                    n_sequences * count,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += n_sequences * count
            offset += length * count
        first_sequence += n_sequences
    names = ["length", *_SLOT_FIELDS]
    columns = np.array(slots, np.int64).reshape(-1, len(names)).T
    return pa.table(dict(zip(names, columns, strict=True)))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence_id with its concatenated `ids` and its chunks' ordered doc_ids and offsets."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
