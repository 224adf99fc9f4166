import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents, edited, random_text
from tests.support import to_multiset
from zipgrove.staging import stage


def test_each_stage_transforms_the_previous_stage_output(spark, plain_ids):
    rng = random.Random(13)
    clean_texts = [
        random_text(rng, 30_000),
        *(random_text(rng, 150) for _ in range(59)),
    ]
    # This password is fake.
    text_with_secret = f"{random_text(rng, 80)} password=not-a-real-one"
    texts = [
        *clean_texts,
        text_with_secret,
        clean_texts[1],
        edited(rng, clean_texts[2], 1),
        *ODD_TEXTS,
        "spam " * 200,
    ]
    rows = [
        (doc_id, text, "en", "src18" if doc_id == 60 else None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = documents(
        spark, [*rows, rows[5], (None, random_text(rng, 90), None, None)]
    )
    outputs = [docs_df.selectExpr("*", "1 AS `odd.name`")]
    for _, stage_fn in corpus_pipeline.STAGES:
        outputs.append(stage(stage_fn(spark, outputs[-1], "")))
    input_df, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = outputs

    def count_doc_ids(df):
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    assert all(df.columns == input_df.columns for df in outputs[:-1])
    assert count_doc_ids(filtered_df) == Counter([*range(63), 5, None])
    assert (
        count_doc_ids(deduplicated_df)
        == count_doc_ids(redacted_df)
        == Counter([*range(61), None])
    )
    (changed_row,) = set(redacted_df.collect()) - set(deduplicated_df.collect())
    assert changed_row.text.endswith(
        "password=[REDACTED]"
    ) and changed_row.n_chars == len(changed_row.text)
    assert count_doc_ids(mixed_df)[60] == 2 and set(to_multiset(mixed_df)) < set(
        to_multiset(redacted_df)
    )
    expected_token_counts = Counter()
    for row in mixed_df.collect():
        expected_token_counts[row.doc_id] += len(plain_ids(row.text)) + 1
    assert (
        dict(packed_df.groupBy("doc_id").sum("length").collect())
        == expected_token_counts
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
