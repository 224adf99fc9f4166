"""Toxicity model tests. All insults and obfuscated texts are synthetic test data."""

import random
import string
from collections import Counter

import pytest

from tests.llm.corpus import ODD_TEXTS, documents, random_text
from zipgrove.llm.language import LanguageModel
from zipgrove.llm.toxicity import ToxicityModel

INSULTS = ["nitwit", "dolt", "buffoon", "useless"]
OBFUSCATED_TEXTS = {
    "You N1TW1T!": "you nitwit!",
    "d0lt, u$ele$$.": "dolt, useless.",
    "(do1t) us3l3ss": "(dolt) useless",
    "the d o l t of": "the dolt of",
    "n.i.t.w.i.t and d-o-l-t": "nitwit and dolt",
    "u s e l e s s d o l t.": "useless dolt.",
    "dooooolt bufffoooon": "dolt buffoon",
    "n 1 t w 1 t": "nitwit",
    "d*lt": "dolt",
    "you nit wit!": "you nitwit!",
    "(do lt)": "(dolt)",
    "the d o lt of": "the dolt of",
    "buff oon's us el es s": "buffoon's useless",
    "n1t w1t": "nitwit",
    "niitwiit": "nitwit",
    "doolt": "dolt",
}
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    insults = [rng.choice(INSULTS) if doc_id % 5 == 0 else "" for doc_id in range(400)]
    rows = list(
        enumerate(
            f"you {random_text(rng, 30)} {word} {random_text(rng, 9)}"
            for word in insults
        )
    )
    labels = [(doc_id, int(bool(word))) for doc_id, word in enumerate(insults)]
    rows += [*enumerate(ODD_TEXTS, 400), rows[0], (None, "no id")]
    labels += [
        (400, 0),
        (401, 1),
        (402, None),
        (403, 7),
        (None, 1),
        (999, 1),
        labels[0],
    ]
    return ToxicityModel.fit(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_restore_deobfuscates_text_and_preserves_plain_text(spark, model):
    plain_texts = [
        "the buffoon",
        "in 2024, 3 + 4 = 7",
        "bakelo... of",
        "1 2 3 4",
        "",
        "😀",
    ]
    cases = (
        OBFUSCATED_TEXTS
        | {text: text for text in plain_texts}
        | {None: "", " the\n\tdolt ": "the dolt"}
    )
    restored = (
        model.restore(documents(spark, enumerate(cases))).sort("doc_id").collect()
    )
    assert dict(zip(cases, (row.text for row in restored))) == cases


def test_obfuscated_insults_score_high_at_any_position(spark, model):
    long_text = random_text(random.Random(12), 200_000)
    toxic = [*OBFUSCATED_TEXTS, f"{long_text} d0lt"]
    clean = [*ODD_TEXTS, long_text, "x1" * 20_000]
    rows = [*enumerate(toxic + clean), (0, toxic[0]), (None, "")]
    scored = model.score(documents(spark, rows)).collect()
    assert len(scored) == len(rows)
    assert {row.doc_id for row in scored if 0.7 <= row.score <= 1} == set(
        range(len(toxic))
    )
    assert sum(0 <= row.score < 0.3 for row in scored) == len(clean) + 1
    assert all(row.terms[0].startswith("nitw") for row in scored if row.doc_id == 0)


def test_restores_elongated_and_split_non_ascii_words(spark):
    corpus_df = documents(spark, enumerate(["so blöd ist der дурак nicht"] * 50))
    model = ToxicityModel.fit(corpus_df, spark.createDataFrame([], LABELS_SCHEMA))
    cases = {
        "blöööd": "blöd",
        "дуурак": "дурак",
        "bl öd": "blöd",
        "so bl": "so bl",
        "öd": "öd",
    }
    restored_df = model.restore(documents(spark, enumerate(cases)).coalesce(1)).sort(
        "doc_id"
    )
    assert [row.text for row in restored_df.collect()] == list(cases.values())


def test_known_spelling_is_not_replaced_by_more_frequent_shorter_form(spark):
    corpus_df = documents(
        spark, enumerate(["as into"] * 500 + ["in to"] * 300 + ["ass"] * 10)
    )
    restored_df = LanguageModel.fit(corpus_df).restore(
        documents(spark, [(1, "ass in to")])
    )
    assert restored_df.first().text == "ass in to"


def test_restores_rare_word_among_many_more_frequent_ngrams(spark):
    # Synthetic noise with over 500,000 distinct 4-grams, each more frequent than the insult's.
    rng = random.Random(13)
    letters = [chr(0x4E00 + offset) for offset in range(200)]
    noise = " ".join("".join(rng.choices(letters, k=20)) for _ in range(30_000))
    corpus_df = documents(spark, enumerate([noise, noise, "dolt"]))
    model = ToxicityModel.fit(corpus_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert (
        model.restore(documents(spark, [(1, "d*lt do1t")])).first().text == "dolt dolt"
    )


def test_cache_size_does_not_affect_restored_text(spark):
    rng = random.Random(14)
    corpus_df = documents(
        spark, enumerate(f"{random_text(rng, 40)} {word}" for word in INSULTS * 20)
    )
    texts = [*OBFUSCATED_TEXTS, *ODD_TEXTS, random_text(rng, 300), "x1" * 2_000]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "d0lt")])

    def fit_and_restore(**cache_sizes):
        language_model = LanguageModel.fit(corpus_df, **cache_sizes)
        assert language_model.is_all_cached == (not cache_sizes)
        return Counter(
            language_model.restore(docs_df.select("doc_id", "text")).collect()
        )

    expected = fit_and_restore()
    assert fit_and_restore(cached_grams=300) == expected
    assert fit_and_restore(cached_words=3, filter_cells=1) == expected


def test_rare_insult_scores_high_among_many_higher_confidence_terms(spark):
    # Synthetic words that produce over 20,000 terms, each with more evidence than the insult.
    rng = random.Random(15)
    toxic_text = " ".join(
        "".join(rng.sample(string.ascii_lowercase, 9)) for _ in range(4_000)
    )
    texts = [toxic_text] * 5 + ["dolt"] * 4 + ["fine"] * 100
    labels = [(doc_id, int(text != "fine")) for doc_id, text in enumerate(texts)]
    corpus_df = documents(spark, enumerate(texts))
    model = ToxicityModel.fit(corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert len(model.terms) > 20_000
    assert model.score(documents(spark, [(1, "dolt")])).first().score >= 0.7


def test_model_fit_on_empty_data_scores_zero(spark):
    model = ToxicityModel.fit(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "d0lt")])).first().score == 0
