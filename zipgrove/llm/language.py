"""Fit a character-level language model on a corpus and use it to deobfuscate text columns.

All n-grams and words are stored in tables, and the most frequent are broadcast as a cache. Cache
misses are resolved with a join, so the cache size affects performance but never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zipgrove.llm.arrays import BatchIterator, split_words, slice_text_batches
from zipgrove.llm.deobfuscation import (
    Decoder,
    CacheMissError,
    TokenizedTexts,
    count_ngrams,
    count_words,
    find_deobfuscation_edits,
    read_disguise,
)
from zipgrove.llm.fragments import (
    Vocabulary,
    build_bloom_filter,
    find_merge_edits,
    hash_word_counts,
    read_fragments,
)
from zipgrove.llm.frames import settled
from zipgrove.staging import stage, stage_all

MAX_CACHED_NGRAMS = 500_000
# Each cached word or Bloom filter cell takes 8 bytes in every Python worker.
CACHED_WORDS = FILTER_CELLS = 1 << 22

# Batch slices, each paired with the restored words of its texts.
WordSlices = Iterator[tuple[pa.RecordBatch, TokenizedTexts]]

_EDITS_SCHEMA = "owner long, start long, size long, stretch string, reading string, gain double, word long"


@dataclass
class _ModelCache:
    """Model data available to every task. Keeps the decoder so later tasks reuse its memoization."""

    grams: dict[str, int]
    has_all_grams: bool
    vocabulary: Vocabulary

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self._count)

    def decoder_with(self, fallback: Callable[[str], int | None]) -> Decoder:
        """Return a decoder that calls `fallback` for n-gram counts that are not cached."""
        return Decoder(lambda ngram: self.grams.get(ngram) or fallback(ngram) or 0)

    def _count(self, ngram: str) -> int:
        if not self.has_all_grams and ngram not in self.grams:
            raise CacheMissError(ngram)
        return self.grams.get(ngram, 0)


class _EditPass(NamedTuple):
    """An edit pass: `find` locates edits using the cache, and `read` decodes unresolved spans."""

    find: Callable[[TokenizedTexts, _ModelCache], pa.RecordBatch]
    read: Callable[[Decoder, str], tuple[str, float]]


_MERGE_PASS = _EditPass(
    lambda words, cache: find_merge_edits(words, cache.decoder, cache.vocabulary),
    read_fragments,
)
_DECODE_PASS = _EditPass(
    lambda words, cache: find_deobfuscation_edits(words, cache.decoder), read_disguise
)
# `_MERGE_PASS` edits a word in every run with positive gain, so only edited runs can gain later.
_REMERGE_PASS = _MERGE_PASS._replace(
    find=lambda words, cache: find_merge_edits(
        words, cache.decoder, cache.vocabulary, words.unedited
    )
)
# Merge plain fragments first so they aren't decoded incorrectly; merge obfuscated ones afterwards.
_PASSES = [_MERGE_PASS, _DECODE_PASS, _REMERGE_PASS]


@dataclass(frozen=True)
class LanguageModel:
    """Staged n-gram and word counts for a corpus, with their broadcast cache."""

    grams: DataFrame
    words: DataFrame
    cache: Broadcast
    is_all_cached: bool

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        cached_grams: int = MAX_CACHED_NGRAMS,
        cached_words: int = CACHED_WORDS,
        filter_cells: int = FILTER_CELLS,
    ) -> LanguageModel:
        """Fit on all texts. The three size limits cap the broadcast and affect only performance."""
        word_counts = settled(count_words)(documents)
        ngrams, words = stage_all(
            count_ngrams(word_counts), hash_word_counts(word_counts)
        )
        top_ngrams, has_all_grams = _collect_most_frequent(
            ngrams, cached_grams, "gram", "n"
        )
        top_words, has_all_words = _collect_most_frequent(words, cached_words, "word")
        word_hashes = np.sort(top_words["word"].to_numpy().view(np.uint64))
        payload = {
            "grams": dict(
                zip(
                    top_ngrams["gram"].to_pylist(),
                    top_ngrams["n"].to_pylist(),
                    strict=True,
                )
            ),
            "has_all_grams": has_all_grams,
            "vocabulary": (
                build_bloom_filter(word_counts, filter_cells),
                word_hashes,
                has_all_words,
            ),
        }
        cache = documents.sparkSession.sparkContext.broadcast(payload)
        return cls(ngrams, words, cache, has_all_grams and has_all_words)

    def restore(self, rows: DataFrame) -> DataFrame:
        """Return the rows with each text lowercased, whitespace-normalized and deobfuscated."""
        return self.map_restored(rows, lambda batches: batches, rows.schema)

    def map_restored(
        self,
        rows: DataFrame,
        func: Callable[[BatchIterator], BatchIterator],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` to batch slices of the restored rows, like `mapInArrow`."""
        return self.map_words(
            rows, lambda slices: func(starmap(_replace_text_column, slices)), schema
        )

    def map_words(
        self,
        rows: DataFrame,
        func: Callable[[WordSlices], BatchIterator],
        schema: StructType | str,
    ) -> DataFrame:
        """Like `map_restored`, but pass tokenized texts so `func` need not split them again."""
        is_all_cached = self.is_all_cached
        cache = self.cache
        if not is_all_cached:
            rows = _restore_with_joins(rows, self)

        def restore_batches(batches: BatchIterator) -> WordSlices:
            for batch in slice_text_batches(batches):
                words = _words(batch)
                for edit_pass in _PASSES if is_all_cached else []:
                    words = words.edited(edit_pass.find(words, _load_cache(cache)))
                yield batch, words

        return rows.mapInArrow(lambda batches: func(restore_batches(batches)), schema)


def _collect_most_frequent(
    counts: DataFrame, limit: int, *columns: str
) -> tuple[pa.Table, bool]:
    """Return the top `limit` rows by `n`, and whether they make up the whole table."""
    is_complete = counts.count() <= limit
    top_rows = counts if is_complete else counts.orderBy(F.desc("n")).limit(limit)
    return top_rows.select(*columns).toArrow(), is_complete


def _load_cache(cache: Broadcast) -> _ModelCache:
    """Return this process's cache. Only plain data is broadcast, as executors may lack the package."""
    payload = cache.value
    if "opened" not in payload:
        vocabulary = Vocabulary(*payload["vocabulary"])
        payload["opened"] = _ModelCache(
            payload["grams"], payload["has_all_grams"], vocabulary
        )
    return payload["opened"]


def _words(batch: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(*split_words(pc.utf8_lower(batch["text"])))


def _replace_text_column(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index("text"), "text", words.texts())


@settled
def _restore_with_joins(rows: DataFrame, language: LanguageModel) -> DataFrame:
    rows_with_id = stage(rows.withColumn("owner", F.monotonically_increasing_id()))
    for edit_pass in _PASSES:
        rows_with_id = _apply_pass(rows_with_id, language, edit_pass)
    return rows_with_id.drop("owner")


@settled
def _apply_pass(rows: DataFrame, language: LanguageModel, how: _EditPass) -> DataFrame:
    cache = language.cache

    def find_edits(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches):
            edits = how.find(_words(batch), _load_cache(cache))
            yield edits.set_column(0, "owner", batch["owner"].take(edits["owner"]))

    def apply_edits(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches):
            edits = pa.RecordBatch.from_struct_array(batch["edits"].flatten())
            edits = edits.append_column("owner", pc.list_parent_indices(batch["edits"]))
            yield _replace_text_column(
                batch.drop_columns("edits"), _words(batch).edited(edits)
            )

    candidates = stage(
        rows.select("owner", "text").mapInArrow(find_edits, _EDITS_SCHEMA)
    )
    confirmed = candidates.filter(F.col("word").isNotNull()).join(
        language.words, "word", "left_semi"
    )
    candidates = candidates.filter(F.col("word").isNull()).unionByName(confirmed)
    unresolved = candidates.filter(F.col("reading").isNull()).drop("reading", "gain")
    decoded_spans = _decode_spans(
        stage(unresolved.select("stretch").distinct()), language, how
    )
    edits = candidates.filter(F.col("reading").isNotNull()).unionByName(
        unresolved.join(stage(decoded_spans.filter(F.col("gain") > 0)), "stretch")
    )
    edit_struct = F.struct("start", "size", "reading", "gain")
    edits_by_row = edits.groupBy("owner").agg(
        F.collect_list(edit_struct).alias("edits")
    )
    rows_with_edits = rows.join(edits_by_row, "owner", "left").select(
        *rows.columns, "edits"
    )
    return rows_with_edits.mapInArrow(apply_edits, rows.schema)


def _decode_spans(
    spans: DataFrame, language: LanguageModel, how: _EditPass
) -> DataFrame:
    """Return each span's decoded text (`reading`) and gain, using the full n-gram table."""
    cache = language.cache

    def find_missing_ngrams(batches: BatchIterator) -> BatchIterator:
        # The decoder never prunes a path, so the n-grams it looks up don't depend on their counts.
        for batch in batches:
            missing_per_span = []
            for span in batch["stretch"].to_pylist():
                missing = set()
                how.read(_load_cache(cache).decoder_with(missing.add), span)
                missing_per_span.append(list(missing))
            yield batch.append_column(
                "grams", pa.array(missing_per_span, pa.list_(pa.string()))
            )

    def decode_batches(batches: BatchIterator) -> BatchIterator:
        model_cache = _load_cache(cache)
        for batch in batches:
            results = [
                how.read(
                    model_cache.decoder_with(dict(counts.as_py() or []).get),
                    span.as_py(),
                )
                for span, counts in zip(batch["stretch"], batch["counts"], strict=True)
            ]
            result_type = pa.struct({"reading": pa.string(), "gain": pa.float64()})
            result_batch = pa.RecordBatch.from_struct_array(
                pa.array(results, result_type)
            )
            yield result_batch.append_column("stretch", batch["stretch"])

    # Spans can be long, so key the exploded n-grams by the span's digest instead of its text.
    digest = F.unhex(F.sha2("stretch", 256)).alias("digest")
    ngram_counts = (
        spans.mapInArrow(find_missing_ngrams, "stretch string, grams array<string>")
        .select(digest, "grams")
        .select("digest", F.explode("grams").alias("gram"))
        .join(language.grams, "gram")
        .groupBy("digest")
        .agg(F.map_from_entries(F.collect_list(F.struct("gram", "n"))).alias("counts"))
    )
    spans_with_counts = spans.select("stretch", digest).join(
        ngram_counts, "digest", "left"
    )
    return spans_with_counts.mapInArrow(
        decode_batches, "reading string, gain double, stretch string"
    )
