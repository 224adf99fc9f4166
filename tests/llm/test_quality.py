import random

from tests.llm import brute_force
from tests.llm.corpus import ODD_TEXTS, WORDS, documents, random_text
from tests.support import to_multiset, get_executed_plan
from zipgrove.llm.quality import Rule, assess_quality, filter_by_quality

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_brute_force_for_edge_case_duplicate_and_long_rows(spark):
    rng = random.Random(1)
    edge_cases = [
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\r\nx\n \n \n#<>",
        "a\xa0b\tc 😀|",
    ]
    fuzzed_texts = ["".join(rng.choices("ab \n*", k=200)) for _ in range(30)]
    rows = list(
        enumerate(
            [
                *ODD_TEXTS,
                *edge_cases,
                *fuzzed_texts,
                random_text(rng, 150_000),
                "ha " * 50_000,
            ]
        )
    )
    rows += [rows[7], (None, "no id at all")]
    expected = [
        (doc_id, *brute_force.count_quality_metrics(text)) for doc_id, text in rows
    ]
    assert to_multiset(
        assess_quality(documents(spark, rows)).select("doc_id", *COUNT_COLUMNS)
    ) == to_multiset(expected)


def test_each_rule_rejects_text_that_violates_it(spark):
    rng = random.Random(2)
    clean_text = random_text(rng, 200)
    # Each failing text is constructed to violate exactly one rule.
    cases = [
        ([], clean_text),
        ([], random_text(rng, 50)),
        (["too_short"], random_text(rng, 49)),
        (["repeated_phrases"], f"{clean_text} {clean_text}"),
        (["odd_word_lengths"], f"{clean_text} {'x' * 2000}"),
        (["many_symbols"], clean_text.replace("a", "a#")),
        (["few_stop_words"], " ".join(WORDS)),
        (
            ["repeated_lines"],
            clean_text + "".join(f"\n{w}" for w in rng.choices(WORDS[:15], k=60)),
        ),
        (["mostly_bullets"], "\n".join(f"- {random_text(rng, 20)}" for _ in range(10))),
        (["many_ellipses"], "\n".join(f"{random_text(rng, 20)}..." for _ in range(10))),
    ]
    results = (
        assess_quality(documents(spark, enumerate(text for _, text in cases)))
        .sort("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        (failures, not failures) for failures, _ in cases
    ]


def test_stop_word_rule_skips_non_english_documents(spark):
    rows = [
        (doc_id, " ".join(WORDS), lang, None)
        for doc_id, lang in enumerate(["en", "fi", None])
    ]
    assert to_multiset(
        filter_by_quality(documents(spark, rows)).select("lang")
    ) == to_multiset([["fi"], [None]])


def test_rules_compile_to_a_projection_that_preserves_all_columns(spark):
    docs_df = documents(spark, [(1, "one two"), (2, "one two three")])
    assert to_multiset(
        filter_by_quality(docs_df, [Rule("long", "words", most=2)])
    ) == to_multiset(docs_df.limit(1))
    assert filter_by_quality(docs_df, []).count() == 2
    assert assess_quality(docs_df.limit(0)).isEmpty()

    range_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_executed_plan(assess_quality(range_df))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Generate"))
