import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import ODD_TEXTS, documents, edited, random_text
from tests.support import to_multiset
from zipgrove.llm import suffix_arrays
from zipgrove.llm.frames import deduplicate_texts
from zipgrove.llm.repeats import remove_duplicate_substrings, find_duplicate_spans
from zipgrove.llm.suffix_arrays import IndexLayout
from zipgrove.llm.suffix_index import SuffixIndex
from zipgrove.sources.files import Location


def generate_repetitive_texts(seed, min_length):
    """Generate texts containing duplicate substrings.

    Includes copies, shared passages just under and over `min_length`, periodic texts, and a
    substring split across two documents.
    """
    rng = random.Random(seed)
    passage = random_text(rng, 60).replace("é", "e")
    long_text = random_text(rng, 25_000)
    texts = [
        *ODD_TEXTS,
        passage,
        passage,
        long_text,
        edited(rng, long_text, 40),
        long_text[::-1] * 2,
    ]
    for size in (min_length - 1, min_length, min_length + 1, 2 * min_length):
        texts += [
            f"{n}<{size}{passage[n : n + size]}{size}>{n}" for n in range(0, 90, 7)
        ]
    texts += [
        f"{random_text(rng, rng.randrange(20))} {passage} {random_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [
        "a" * min_length,
        "a" * (min_length + 1),
        "é" * 5000,
        "abc" * 200,
        "\0" * 300,
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=1000)) for _ in range(5)]
    split_texts = {
        600: "x" * 10 + passage[: min_length // 2],
        601: passage[min_length // 2 : min_length] + "y",
    }
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts)) | split_texts


@pytest.mark.parametrize(("length", "batches"), [(100, 4), (12, 1)])
def test_duplicate_substring_removal_matches_brute_force(spark, length, batches):
    texts = generate_repetitive_texts(batches, length)
    rows = [*texts.items(), *list(texts.items())[5:7], (None, "a" * 500)]
    cleaned_rows = remove_duplicate_substrings(
        documents(spark, rows), length, batches
    ).collect()
    actual = {
        row.doc_id: ([tuple(span) for span in row.spans], row.kept)
        for row in cleaned_rows
    }
    assert len(cleaned_rows) == len(texts)
    assert actual == brute_force.remove_repeated_spans(texts, length)


def test_levels_merge_geometrically_without_losing_matches(spark, tmp_path):
    rng = random.Random(8)
    passages = [random_text(rng, 30) for _ in range(25)]
    texts = {
        doc_id: " ".join(rng.choices(passages, range(25), k=3)) for doc_id in range(100)
    }
    index_location = Location(spark, str(tmp_path))
    level_counts = []
    for batch_id in (4, 0, 3, 1, 2):
        index = SuffixIndex(index_location, IndexLayout(shards=3 + batch_id))
        batch_df = documents(
            spark, [row for row in texts.items() if row[0] % 5 == batch_id]
        )
        assert index.add(str(batch_id), batch_df) and not index.add(
            str(batch_id), batch_df
        )
        level_counts.append(len(index.level_sizes))
    assert level_counts == [1, 1, 2, 1, 2]

    corpus_df = deduplicate_texts(documents(spark, texts.items()))
    spans_df = find_duplicate_spans(corpus_df, index.matches(), 100, bucket_matches=8)
    expected = brute_force.remove_repeated_spans(texts, 100)
    assert to_multiset(spans_df) == to_multiset(
        (doc_id, *span) for doc_id, (spans, _) in expected.items() for span in spans
    )


def test_shards_split_as_the_index_grows_and_older_levels_still_match(spark, tmp_path):
    rng = random.Random(9)
    passages = [random_text(rng, 30) for _ in range(120)]
    texts = {doc_id: " ".join(rng.sample(passages, 2)) for doc_id in range(100)}
    index_location = Location(spark, str(tmp_path))
    shard_and_level_counts = []
    for doc_ids in (range(25), range(25, 35), range(35, 100)):
        index = SuffixIndex(index_location, IndexLayout(shards=3), shard_bytes=4000)
        index.add(
            str(doc_ids),
            documents(spark, [(doc_id, texts[doc_id]) for doc_id in doc_ids]),
        )
        assert sum(index.level_sizes) <= 4000 * index.layout.shards
        shard_and_level_counts.append((index.layout.shards, len(index.level_sizes)))
    assert shard_and_level_counts == [(3, 1), (6, 2), (12, 1)]

    spans_df = find_duplicate_spans(
        deduplicate_texts(documents(spark, texts.items())), index.matches(), 100
    )
    expected = brute_force.remove_repeated_spans(texts, 100)
    assert to_multiset(spans_df) == to_multiset(
        (doc_id, *span) for doc_id, (spans, _) in expected.items() for span in spans
    )


def test_chunked_indexing_of_long_texts_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_WINDOWS_PER_PASS", 3001)
    monkeypatch.setattr(suffix_arrays, "_ENTRIES_AT_ONCE", 70)
    texts = generate_repetitive_texts(2, 100)
    cleaned_df = remove_duplicate_substrings(
        documents(spark, texts.items()), batches=1
    ).select("doc_id", "kept")
    expected = brute_force.remove_repeated_spans(texts, 100)
    assert dict(cleaned_df.collect()) == {
        doc_id: remaining_bytes for doc_id, (_, remaining_bytes) in expected.items()
    }


def test_empty_input_produces_empty_output(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
