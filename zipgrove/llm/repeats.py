"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022.
A `SuffixIndex` finds candidate matches, and only the text around those candidates is compared.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from zipgrove.functions.binding import let
from zipgrove.llm.arrays import (
    to_record_batch,
    to_byte_buffer,
    to_fixed_binary_array,
    is_run_start,
    counts_to_parent_indices,
    concat_ranges,
)
from zipgrove.llm.frames import settled, deduplicate_texts, anti_join_documents
from zipgrove.llm.suffix_arrays import IndexLayout
from zipgrove.llm.suffix_index import SuffixIndex
from zipgrove.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    join_skewed_lookup,
)
from zipgrove.staging import create_scratch_folder, stage

# Number of matches verified together. A prefix with more matches is salted across several buckets.
MAX_MATCHES_PER_BUCKET = 2048

_SHARD_TEXT_BYTES = 12 << 20
_PAGE_BYTES = 1 << 16
_MATCH_SPANS_SCHEMA = "doc_id long, start long, end long, digest binary"


def remove_duplicate_substrings(
    documents: DataFrame, match_bytes: int = 100, batches: int = 4
) -> DataFrame:
    """Remove all bytes covered by a substring of length `match_bytes` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings never cross documents, may overlap, and are matched against the original input.
    Returns doc_id, n_bytes, the maximal removed `spans` (start, end) as UTF-8 byte offsets, and
    the remaining bytes as `kept`, which may contain partial characters. Null, empty and short
    texts are unchanged. Rows are deduplicated by doc_id, keeping the maximum text, and rows with
    a null doc_id are dropped.
    """
    texts = deduplicate_texts(documents)
    spans = _find_corpus_duplicate_spans(texts, match_bytes, batches)
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans_by_doc = spans.groupBy("doc_id").agg(sorted_spans)
    if 32 * spans.count() <= MAX_BROADCAST_BYTES:
        spans_by_doc = F.broadcast(spans_by_doc)
    spans_or_empty = F.coalesce("spans", F.array())
    return texts.join(spans_by_doc, "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        spans_or_empty.alias("spans"),
        let(
            F.col("text").cast("binary"),
            lambda data: _remove_spans(data, spans_or_empty),
        ).alias("kept"),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove `spans` from binary `data`.

    `array_join` only accepts strings, but casting binary to string and back is lossless.
    """

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
    return F.array_join(F.zip_with(starts, ends, slice_bytes), "").cast("binary")


@settled
def _find_corpus_duplicate_spans(
    texts: DataFrame, match_bytes: int, batches: int
) -> DataFrame:
    """Index the corpus in batches by doc_id range and return its duplicate spans.

    Exact duplicates of an earlier text are reported as a single span without being indexed.
    """
    text_bytes = F.octet_length("text").cast("bigint")
    fingerprints = texts.filter(text_bytes >= match_bytes).select(
        "doc_id", text_bytes.alias("end"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    fingerprints = stage(fingerprints.withColumn("start", F.lit(0).cast("bigint")))
    exact_duplicates = stage(_filter_later_occurrences(fingerprints))
    unique_texts = anti_join_documents(texts, exact_duplicates)

    quantiles = [i / batches for i in range(1, batches + 1)]
    total_bytes, id_bounds = fingerprints.agg(
        F.sum("end"), F.percentile_approx("doc_id", quantiles)
    ).first()
    head_bytes = min(IndexLayout.head_bytes, match_bytes // 8 * 8)
    layout = IndexLayout(
        (total_bytes or 0) // _SHARD_TEXT_BYTES + 1, match_bytes, head_bytes
    )
    folder = create_scratch_folder(texts.sparkSession)
    index = SuffixIndex(folder, layout)
    doc_id = F.col("doc_id")
    for low, high in pairwise([None, *sorted(set((id_bounds or [])[:-1])), None]):
        batch = unique_texts if low is None else unique_texts.filter(doc_id > low)
        index.add(
            f"ids to {high}", batch if high is None else batch.filter(doc_id <= high)
        )
    matches = stage(index.matches())
    folder.discard()
    return find_duplicate_spans(unique_texts, matches, match_bytes).unionByName(
        exact_duplicates
    )


def find_duplicate_spans(
    texts: DataFrame,
    matches: DataFrame,
    match_bytes: int,
    bucket_matches: int = MAX_MATCHES_PER_BUCKET,
) -> DataFrame:
    """Verify candidate matches and return the maximal duplicate spans as (doc_id, start, end).

    Identical windows have the same prefix, so they land in the same bucket. For a salted prefix,
    the first occurrences from each bucket are compared in a second pass by 128-bit digest.
    """
    contexts = _contexts(texts, _assign_buckets(matches, bucket_matches), match_bytes)
    verified = contexts.groupBy("bucket").applyInArrow(
        lambda bucket: _verify_bucket_matches(bucket, match_bytes), _MATCH_SPANS_SCHEMA
    )
    spans = stage(verified)
    is_unresolved = F.col("digest").isNotNull()
    duplicates = spans.filter(~is_unresolved).drop("digest")
    return _merge_spans(
        duplicates.unionByName(_filter_later_occurrences(spans.filter(is_unresolved)))
    )


def _assign_buckets(matches: DataFrame, bucket_matches: int) -> DataFrame:
    """Assign each match a `bucket`, and set `split` if its prefix is salted across buckets."""
    num_buckets = matches.count() // bucket_matches + 1
    num_salts = F.ceil(F.count("*") / bucket_matches).alias("parts")
    hot_keys = stage(
        matches.groupBy("head_hash").agg(num_salts).filter(F.col("parts") > 1)
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts"))
    return join_skewed_lookup(
        matches, broadcast_if_small(hot_keys), ["head_hash"], "left"
    ).select(
        *["doc_id", "start", "windows"],
        F.pmod(F.xxhash64("head_hash", salt), F.lit(num_buckets)).alias("bucket"),
        F.col("parts").isNotNull().alias("split"),
    )


def _contexts(texts: DataFrame, matches: DataFrame, match_bytes: int) -> DataFrame:
    """Add the bytes covered by each match's windows as `context`. Long texts are joined by page."""

    def split_into_pages(data: Column) -> Column:
        starts = F.sequence(F.lit(0), F.length(data), F.lit(_PAGE_BYTES))
        length = F.lit(_PAGE_BYTES + 2 * match_bytes)
        return F.transform(starts, lambda start: F.substring(data, start + 1, length))

    exploded_pages = F.posexplode_outer(
        let(F.col("text").cast("binary"), split_into_pages)
    )
    page = F.floor(F.col("start") / _PAGE_BYTES).cast("int").alias("page")
    page_matches = F.collect_set(F.struct("start", "windows", "bucket", "split")).alias(
        "matches"
    )
    context = F.substring(
        "data", F.col("start") % _PAGE_BYTES + 1, F.col("windows") + match_bytes - 1
    )
    return (
        texts.select("doc_id", exploded_pages.alias("page", "data"))
        .join(matches.groupBy("doc_id", page).agg(page_matches), ["doc_id", "page"])
        .select("doc_id", "data", F.inline("matches"))
        .select("bucket", "doc_id", "start", "split", context.alias("context"))
    )


def _verify_bucket_matches(bucket: pa.Table, match_bytes: int) -> pa.Table:
    """Return the runs of duplicate windows in a bucket, plus unresolved windows with a digest."""
    batch = to_record_batch(
        bucket.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    )
    data, offsets = to_byte_buffer(batch["context"])
    window_counts = np.diff(offsets) - match_bytes + 1
    row_indices = counts_to_parent_indices(window_counts)
    starts = concat_ranges(batch["start"].to_numpy(), window_counts)

    # Skip the per-window comparison when the entire context duplicates an earlier one.
    is_new_context = _is_first_occurrence(batch["context"])[row_indices]
    windows = sliding_window_view(data, match_bytes)[
        concat_ranges(offsets[:-1], window_counts)[is_new_context]
    ]
    is_first = is_new_context.copy()
    is_first[is_new_context] = _is_first_occurrence(
        to_fixed_binary_array(windows, match_bytes)
    )
    is_unresolved = (
        is_first & batch["split"].to_numpy(zero_copy_only=False)[row_indices]
    )
    digests = [
        xxh3_128_digest(window) for window in windows[is_unresolved[is_new_context]]
    ]

    starts_run = is_run_start(is_first) | is_run_start(row_indices)
    first_indices = np.concatenate(
        [np.flatnonzero(starts_run & ~is_first), np.flatnonzero(is_unresolved)]
    )
    ends_duplicate_run = np.roll(starts_run, -1) & ~is_first
    last_indices = np.concatenate(
        [np.flatnonzero(ends_duplicate_run), np.flatnonzero(is_unresolved)]
    )
    columns = {
        "doc_id": batch["doc_id"].take(row_indices[first_indices]),
        "start": starts[first_indices],
        "end": starts[last_indices] + match_bytes,
        "digest": pa.array(
            [None] * (len(first_indices) - len(digests)) + digests, pa.binary()
        ),
    }
    return pa.table(columns)


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Flag each value's first occurrence. Dictionary codes are assigned in order of appearance."""
    return is_run_start(
        np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    )


def _filter_later_occurrences(spans: DataFrame) -> DataFrame:
    """Return the spans that have the same digest as an earlier span."""
    position = F.struct("doc_id", "start")
    first_occurrences = spans.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    duplicates = join_skewed_lookup(
        spans, first_occurrences.filter(F.col("copies") > 1), ["digest"]
    )
    return duplicates.filter(position > F.col("first")).select("doc_id", "start", "end")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(cumulative_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
