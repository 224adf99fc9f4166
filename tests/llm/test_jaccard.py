import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import ODD_TEXTS, documents, edited, random_text
from tests.support import to_multiset
from zipgrove.llm import jaccard
from zipgrove.llm.jaccard import drop_near_duplicates, jaccard_classes
from zipgrove.llm.jaccard_tiles import count_overlaps
from zipgrove.llm.shingles import SimilarityConfig, build_shingle_sets


def generate_near_duplicate_texts(seed):
    """Generate near-duplicates of varying length and edit distance.

    Also includes a transitive chain of overlapping texts and unrelated texts sharing a passage.
    """
    rng = random.Random(seed)
    texts = [*ODD_TEXTS, *ODD_TEXTS, "ONE", "É", "é"]
    passage = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    chain_words = random_text(rng, 400).split()
    for length, num_copies in [(6, 6), (25, 12), (66, 20), (130, 40), (260, 15)]:
        original = random_text(rng, length)
        texts += [
            edited(rng, original, rng.randrange(2 + length // 20))
            for _ in range(num_copies)
        ]
    original = random_text(rng, 300)
    texts += [edited(rng, original, rng.choice([1, 2, 2, 9])) for _ in range(90)]
    texts += [f"{passage} {random_text(rng, rng.randrange(30))}" for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    texts += [" ".join(chain_words[:end]) for end in range(330, 400, 7)]
    texts += [
        long_text,
        edited(rng, long_text, 50),
        long_text.upper().replace("É", "é").replace(" ", "\n"),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "block_weight"),
    [
        (SimilarityConfig(4, 85), 400_000),
        (SimilarityConfig(5, 80, orders=4, counters=1 << 10), 12_000),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, similarity, block_weight):
    texts = generate_near_duplicate_texts(similarity.percent)
    rows = [*texts.items(), *list(texts.items())[20:30], (None, "one")]
    expected = brute_force.jaccard_classes(
        texts, similarity.shingle_words, similarity.percent
    )
    assert to_multiset(
        jaccard_classes(documents(spark, rows), similarity, block_weight)
    ) == to_multiset(expected)


def test_dense_near_duplicate_cluster_skips_pairwise_verification(spark, monkeypatch):
    rng = random.Random(14)
    template = random_text(rng, 200)
    rows = [
        (doc_id, f"{edited(rng, template, 1)} page{doc_id % 2900}")
        for doc_id in range(3000)
    ]
    monkeypatch.setattr(jaccard, "verify", lambda *_: 1 / 0)
    components_df = jaccard_classes(documents(spark, rows)).select(
        "component_id", "n_links"
    )
    assert to_multiset(components_df) == to_multiset([(0, 2999)] * 3000)


def test_pair_exactly_at_threshold_is_deduplicated(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:84])),
        (1, " ".join(words[21:])),
        (None, ""),
    ]
    docs_df = documents(spark, rows)
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("NOT doc_id <=> 3")
    )


def test_empty_input_has_no_components(spark):
    assert jaccard_classes(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAé \n\xa0", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_shingle_counts_match_brute_force(texts, width):
    sizes = [
        len(tokens)
        for tokens in build_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    assert sizes == [len(brute_force.shingles(text, width)) for text in texts]


def test_count_overlaps_handles_rare_and_frequent_elements():
    rng = np.random.default_rng(3)
    left, right = (rng.zipf(1.3, (num_rows, 30)) for num_rows in (40, 50))
    expected = (left[:, None, :, None] == right[None, :, None, :]).sum(axis=(2, 3))
    assert (
        count_overlaps(pa.array(left.tolist()), pa.array(right.tolist())) == expected
    ).all()
