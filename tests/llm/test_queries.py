"""Validate the corpus queries on stored tables against SQL, brute force and held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import read_rows, read_texts
from tests.support import to_multiset
from zipgrove.llm import queries, queries_sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.ngram_jaccard, queries_sql.JACCARD_CLASSES, id="jaccard"),
        pytest.param(
            queries.nearest_vectors, queries_sql.NEAREST_VECTORS, id="vectors"
        ),
        pytest.param(queries.warc_round_trip, queries_sql.ARCHIVED_PAGES, id="warc"),
    ],
)
def test_query_matches_sql(spark, folder, query, sql):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    result_df = query(spark, folder)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_secret_spans_match_brute_force(spark, folder):
    expected = []
    for doc_id, text in read_texts(folder).items():
        spans = brute_force.base_secrets(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [kind_counts[kind] for kind in ("assign", "access", "hex")]
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()), serialized_spans)
        )
    assert to_multiset(
        queries.secret_spans(spark, folder).drop("secrets")
    ) == to_multiset(expected)


def test_quality_verdicts_match_labels(spark, folder):
    texts = read_texts(folder)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(folder, "labels")}
    num_misclassified = 0
    for row in queries.quality_verdicts(spark, folder).collect():
        assert row[1:6] == brute_force.count_quality_metrics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        num_misclassified += not row.base_failed and row.kept != labels.get(
            row.doc_id, row.kept
        )
    assert num_misclassified <= 0.01 * len(labels)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sf_dir, "labels")}
    scored_rows = queries.toxicity_scores(spark, sf_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_repeated_passages_match_brute_force(spark, folder):
    texts, expected = read_texts(folder), []
    for doc_id, (spans, remaining_bytes) in brute_force.remove_repeated_spans(
        texts, 100
    ).items():
        num_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(remaining_bytes),
                len(spans),
                sha256(remaining_bytes),
            )
        )
    assert to_multiset(queries.repeated_passages(spark, folder)) == to_multiset(
        expected
    )


def test_mixture_matches_domain_weights(spark, folder):
    tokens_by_domain = dict(
        queries.source_mixture(spark, folder)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    percentages = {
        domain: 100 * count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert percentages == pytest.approx(queries.MIXTURE_CONFIG.domain_weights, abs=1)


def test_packed_sequence_count_is_near_lower_bound(spark, folder, plain_ids):
    expected = []
    for doc_id, text in read_texts(folder).items():
        token_ids = np.array([*plain_ids(text), 0], "<u4")
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    chunks = queries.packed_sequences(spark, folder).collect()
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(expected)
    lower_bound = sum(chunk.length for chunk in chunks) / 2048
    assert (
        lower_bound <= len({chunk.sequence_id for chunk in chunks}) <= lower_bound + 2
    )
