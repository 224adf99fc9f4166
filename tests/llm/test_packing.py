import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ODD_TEXTS, documents, random_text
from tests.support import to_multiset
from zipgrove.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from zipgrove.llm.packing_plan import SumIndex, plan_sequences
from zipgrove.llm.tokenizing import SerializedTokenizer
from zipgrove.staging import stage

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 40))


def test_sequences_contain_all_token_ids_without_gaps(spark, plain_ids):
    rng, capacity = random.Random(6), 64
    texts = [*ODD_TEXTS, "a " * 63, "a " * 64, random_text(rng, 20_000), *["tie"] * 100]
    rows = list(
        enumerate(texts + [random_text(rng, rng.randrange(40)) for _ in range(300)])
    )
    rows += [rows[3], (None, "no id")]
    chunks_df = chunk_documents(
        documents(spark, rows), SerializedTokenizer.load(spark), capacity
    )
    packed_df = stage(
        pack_chunks(
            chunks_df.selectExpr("*", "'extra' AS rank", "'extra' AS draw"), capacity
        )
    )

    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*plain_ids(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    token_ids[start : start + capacity].tobytes(),
                    "extra",
                )
            )
    assert to_multiset(
        packed_df.select("doc_id", "piece", "start", "ids", "rank")
    ) == to_multiset(expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        assert (
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            == chunk.ids
        )
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= sum(map(len, sequences.values())) / (4 * capacity) + 2


def test_pack_chunks_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_chunks(
        chunk_documents(documents(spark, []), SerializedTokenizer.load(spark))
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_assigns_every_chunk_exactly_once(histogram):
    assigned_counts, num_half_empty = Counter(), 0
    for pattern, num_sequences in plan_sequences(histogram, 30).items():
        total_length = sum(length * count for length, count in pattern)
        assert total_length <= 30
        num_half_empty += num_sequences * (total_length <= 15)
        assigned_counts.update(
            {length: count * num_sequences for length, count in pattern}
        )
    assert assigned_counts == histogram and num_half_empty <= 1


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    # Best-fit packing would pair 5 with 4 and end up needing three sequences.
    assert plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10).total() == 2
    assert plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100).total() == 9


def test_plan_stays_compact_for_a_trillion_chunks():
    plan = plan_sequences(dict.fromkeys(range(3, 60, 2), 10**12 // 29), 128)
    assert len(plan) < 5000


@given(HISTOGRAMS, st.sets(st.integers(1, 30)))
def test_sum_index_incremental_removal_matches_rebuild(histogram, removed_lengths):
    index = SumIndex(histogram, 30)
    for length in removed_lengths & histogram.keys():
        index.take(length, histogram[length])
    rebuilt_index = SumIndex(
        {length: histogram[length] for length in histogram.keys() - removed_lengths}, 30
    )
    assert np.array_equal(index.ways, rebuilt_index.ways)
