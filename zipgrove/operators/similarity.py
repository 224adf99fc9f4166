"""Exact edit-distance similarity join that avoids comparing all pairs.

Two strings within k edits become equal after deleting at most k characters from each, so they can
be matched by an equi-join on their deletion variants. Long strings have too many variants and use
the pigeonhole principle instead: of k + 1 segments, at least one is unchanged and shifts by at most
k positions. When many strings share a segment, it is removed and the remainders are processed the
same way. Strings are therefore compared only within small blocks or when they are similar,
regardless of any boilerplate they share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.operators.aggregates import union_all
from zipgrove.operators.joins import join_skewed_lookup
from zipgrove.staging import IterationState, get_shuffle_partitions

# Strings up to this length use deletion keys.
_SHORT_TEXT_LENGTH = 24
# Strings that share a segment are paired directly if either side has at most this many.
_MAX_SMALL_BLOCK_SIZE = 8


def find_similar_pairs(
    left: DataFrame, right: DataFrame, scope: Sequence[str], max_edits: int
) -> DataFrame:
    """Return the (`left_text`, `right_text`) pairs per scope that are 1 to `max_edits` edits apart.

    Both inputs must have distinct rows with the scope columns and a `text` column. `distance` is
    the Levenshtein distance, where an edit inserts, deletes or replaces one code point.
    """
    candidates = generate_candidate_pairs(left, right, scope, max_edits)
    scored_pairs = candidates.withColumn(
        "distance", F.levenshtein("left_text", "right_text", max_edits)
    )
    return scored_pairs.filter(F.col("distance") > 0).distinct()


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, scope: Sequence[str], max_edits: int
) -> DataFrame:
    """Return the candidate pairs that `find_similar_pairs` scores, without deduplicating."""
    remainder = F.col("rest")
    is_left = F.col("is_left")
    tolerance = F.when(is_left, 0).otherwise(max_edits)
    is_short = F.length(remainder) <= _SHORT_TEXT_LENGTH + tolerance
    is_long = F.length(remainder) > _SHORT_TEXT_LENGTH - tolerance
    needs_split = F.col("crowded") & is_long

    tagged_inputs = [
        df.withColumn("is_left", F.lit(index == 0))
        for index, df in enumerate([left, right])
    ]
    initial_cols = {
        "key": F.lit(0).cast("bigint"),
        "rest": F.col("text"),
        "crowded": F.lit(True),
    }
    states = [
        IterationState.first(
            union_all(tagged_inputs).withColumns(initial_cols), needs_split
        )
    ]
    while states[-1].pending:
        segment_keys = F.inline_outer(
            _build_segment_keys(F.col("key"), remainder, max_edits, tolerance)
        )
        segments = _repartition_evenly(states[-1].rows.filter(needs_split)).select(
            *scope, "text", "is_left", segment_keys
        )
        states.append(
            IterationState.first(_filter_shared_keys(segments, scope), needs_split)
        )

    all_rows = union_all(state.rows for state in states)
    deletion_keys = F.array_distinct(
        _build_deletion_keys(F.col("key"), remainder, max_edits)
    )
    short_rows = _repartition_evenly(all_rows.filter(F.col("crowded") & is_short))
    keyed_rows = short_rows.withColumn("key", F.explode_outer(deletion_keys)).union(
        all_rows.filter("NOT crowded")
    )
    left_keyed = keyed_rows.filter(is_left).select(
        *scope, "key", F.col("text").alias("left_text")
    )
    right_keyed = keyed_rows.filter(~is_left).select(
        *scope, "key", F.col("text").alias("right_text")
    )
    candidates = left_keyed.join(right_keyed.hint("merge"), ["key", *scope])
    return candidates.filter(F.col("left_text") != F.col("right_text")).drop("key")


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition explicitly, since Spark sizes partitions before the keys are exploded."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def _filter_shared_keys(segments: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keep keys shared by different strings across both sides; flag large blocks as `crowded`."""
    min_side_count = F.least(F.count_if("is_left"), F.count_if(~F.col("is_left")))
    is_shared = (min_side_count > 0) & (
        F.min(F.xxhash64("text")) < F.max(F.xxhash64("text"))
    )
    blocks = segments.groupBy("key", *scope).agg(
        F.when(is_shared, min_side_count > _MAX_SMALL_BLOCK_SIZE).alias("crowded")
    )
    shared_blocks = blocks.dropna(subset="crowded").hint("merge")
    return join_skewed_lookup(segments, shared_blocks, ["key", *scope]).distinct()


def _build_deletion_keys(
    key: Column, text: Column, max_deletions: int, start: Column | None = None
) -> Column:
    """Hash the text and each variant with up to `max_deletions` deletions at or after `start`."""
    full_text_keys = F.array(F.xxhash64(key, text))
    if not max_deletions:
        return full_text_keys
    start = F.lit(1) if start is None else start
    positions = F.when(start <= F.length(text), F.sequence(start, F.length(text)))

    def build_variant_keys(position: Column) -> Column:
        return _build_deletion_keys(
            key, F.overlay(text, F.lit(""), position, 1), max_deletions - 1, position
        )

    return F.coalesce(
        F.concat(full_text_keys, F.flatten(F.transform(positions, build_variant_keys))),
        full_text_keys,
    )


def _build_segment_keys(
    key: Column, text: Column, max_edits: int, tolerance: Column
) -> Column:
    """Return each segment's key and remainder, varying text length and offset by `tolerance`."""
    num_segments = max_edits + 1
    offsets = F.sequence(-tolerance, tolerance)

    def build_segment(length: Column, segment_index: Column, shift: Column) -> Column:
        lower, upper = (
            F.floor(length * bound / num_segments).cast("int")
            for bound in (segment_index, segment_index + 1)
        )
        start, size = lower + shift + 1, upper - lower
        segment = F.struct(
            F.xxhash64(
                key, length, segment_index, F.substring(text, start, size)
            ).alias("key"),
            F.overlay(text, F.lit(""), start, size).alias("rest"),
        )
        min_edits = F.abs(shift) + F.abs(F.length(text) - length - shift)
        return F.when(
            (start > 0) & (upper + shift <= F.length(text)) & (min_edits <= max_edits),
            segment,
        )

    def build_segments_for_length(length: Column) -> Column:
        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.lit(max_edits)),
                lambda segment_index: F.transform(
                    offsets, lambda shift: build_segment(length, segment_index, shift)
                ),
            )
        )

    segments = F.flatten(
        F.transform(
            offsets,
            lambda length_delta: build_segments_for_length(
                F.length(text) + length_delta
            ),
        )
    )
    return F.array_compact(segments)
