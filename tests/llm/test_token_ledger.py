import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.llm.corpus import ODD_TEXTS, documents, random_text
from tests.support import to_multiset
from zipgrove.llm.commits import CommitLog
from zipgrove.llm.token_ledger import TokenLedger
from zipgrove.llm.tokenizing import BYTE_BPE, WORD_BPE, SerializedTokenizer
from zipgrove.sources.files import Location
from zipgrove.streaming.feeds import drain


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def test_incremental_totals_match_full_recount(spark, folder, plain_ids):
    rng = random.Random(5)
    tokenizers = {
        file: SerializedTokenizer.load(spark, file) for file in (WORD_BPE, BYTE_BPE)
    }

    def make_row(doc_id, text):
        return doc_id, text, rng.choice(["en", None]), rng.choice(["web", "news", None])

    initial = [
        make_row(doc_id, text)
        for doc_id, text in enumerate([*ODD_TEXTS, random_text(rng, 40_000)] * 2)
    ]
    updates = [make_row(doc_id, random_text(rng, 20)) for doc_id in range(9, 15)]
    ledger = TokenLedger(folder, max_batches=3)
    ledger.upsert(
        "a", documents(spark, [*initial, initial[3], (None, "x")]), tokenizers[WORD_BPE]
    )
    ledger.recount("b", documents(spark, initial), tokenizers[BYTE_BPE])
    ledger.upsert("c", documents(spark, updates), *tokenizers.values())
    ledger.delete("d", documents(spark, [(4, None), (10, None), (99, None)]))

    expected = defaultdict(lambda: np.zeros(3, int))
    for doc_id, text, lang, source in initial[:9] + updates:
        for file, tokenizer in tokenizers.items() if doc_id not in (4, 10) else []:
            counts = [1, len((text or "").encode()), len(plain_ids(text, file))]
            expected[source, lang, tokenizer.version] += counts
    reopened = TokenLedger(folder)
    assert to_multiset(reopened.totals()) == to_multiset(
        (*key, *sums.tolist()) for key, sums in expected.items()
    )
    assert reopened.document_counts().count() == 2 * 13
    assert to_multiset(
        reopened.rollup().filter("level = 'all'").select("n_docs")
    ) == to_multiset([[13], [13]])


def test_batch_is_applied_exactly_once_after_failure_or_replay(
    spark, folder, monkeypatch
):
    tokenizer = SerializedTokenizer.load(spark)
    batch_df = documents(spark, [(1, "one two")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "commit", lambda *_: 1 / 0)
        TokenLedger(folder).upsert("insert", batch_df, tokenizer)

    ledger = TokenLedger(folder)
    assert ledger.totals().isEmpty()
    assert ledger.upsert("insert", batch_df, tokenizer)
    assert ledger.upsert("nothing", batch_df.limit(0), tokenizer)
    assert to_multiset(ledger.totals()) == to_multiset(
        [("web", "en", tokenizer.version, 1, 7, 2)]
    )
    assert ledger.delete("delete", batch_df)
    assert not TokenLedger(folder).upsert("insert", batch_df, tokenizer)
    assert TokenLedger(folder).totals().isEmpty()


def test_stream_restart_does_not_reapply_committed_batch(spark, folder, monkeypatch):
    schema = "doc_id long, source string, lang string, text string, deleted boolean"
    tokenizer = SerializedTokenizer.load(spark)
    input_path = f"{folder}/inbox"
    original_commit = CommitLog.commit

    def ingest_changes(*changes):
        spark.createDataFrame(changes, schema).coalesce(1).write.parquet(
            input_path, mode="append"
        )
        stream_df = spark.readStream.schema(schema).parquet(input_path)
        drain(TokenLedger(folder).follow("crawl", stream_df, tokenizer))

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(
            CommitLog, "commit", lambda *args: original_commit(*args) or 1 / 0
        )
        ingest_changes(
            (1, "web", "en", "one two", False), (2, "web", "en", "three", None)
        )
    ingest_changes(
        (1, "news", "en", "one two three", False), (2, None, None, None, True)
    )
    assert to_multiset(TokenLedger(folder).totals()) == to_multiset(
        [("news", "en", tokenizer.version, 1, 13, 3)]
    )
    assert len(folder.glob("commits/*.json", folders=False)) == 2


def test_commit_log_rejects_stale_writer_and_ignores_partial_commit(folder, tmp_path):
    writer = CommitLog(folder)
    stale_writer = CommitLog(folder)
    writer.commit("a", {"n": 1})
    with pytest.raises(RuntimeError, match="Another writer"):
        stale_writer.commit("b", {"n": 2})
    (tmp_path / "commits/0000000001.json").write_text('{"batch_id": "b", "sta')
    assert "b" not in CommitLog(folder)
    CommitLog(folder).commit("b", {"n": 3})
    assert CommitLog(folder).state({}) == {"n": 3}
