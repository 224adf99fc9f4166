import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import to_multiset
from zipgrove.llm.mixing import (
    MixtureConfig,
    expand_sampled_documents,
    mix,
    plan_budgets,
)

RECIPE = MixtureConfig(
    domain_of_source={
        "blogs": "web",
        "forums": "web",
        "novels": "books",
        "spam": "web",
    },
    domain_weights={"web": 3, "books": 1},
    language_weights={"en": 2},
    source_weights={"spam": 0},
    max_epochs=2,
)
BLOGS = ("web", "en", "blogs")
FORUMS = ("web", "en", "forums")
GERMAN = ("web", "de", "blogs")
NOVELS = ("books", "en", "novels")
SIZES_SCHEMA = "doc_id long, lang string, source string, n_tokens long"


def compute_budgets(*token_counts):
    tokens_by_leaf = dict(zip([BLOGS, FORUMS, GERMAN, NOVELS], token_counts))
    return list(plan_budgets(tokens_by_leaf, RECIPE, 1200).values())


def test_shortfall_is_redistributed_to_siblings_before_ancestors():
    assert compute_budgets(900, 900, 900, 900) == [300, 300, 300, 300]
    assert compute_budgets(50, 900, 900, 900) == [100, 500, 300, 300]
    assert compute_budgets(50, 100, 900, 900) == [100, 200, 600, 300]
    assert compute_budgets(50, 100, 200, 900) == [100, 200, 400, 500]
    assert compute_budgets(50, 100, 200, 10) == [100, 200, 400, 20]


@given(st.lists(st.integers(0, 500), min_size=4, max_size=4))
def test_budgets_sum_to_total_and_respect_max_epochs(token_counts):
    budgets = compute_budgets(*token_counts)
    assert sum(budgets) == min(1200, 2 * sum(token_counts))
    assert all(
        0 <= budget <= 2 * available for budget, available in zip(budgets, token_counts)
    )


def test_each_leaf_samples_epochs_in_order_up_to_its_token_budget(spark, settings):
    rng = random.Random(7)
    lang_sources = (
        [("en", "blogs")] * 900
        + [("en", "novels")] * 130
        + [("de", "blogs"), (None, None)] * 9
    )
    rows = [
        (doc_id, *lang_source, rng.randrange(1, 50))
        for doc_id, lang_source in enumerate(lang_sources)
    ]
    ineligible_rows = [
        (-1, "en", "spam", 9),
        (-2, "en", "blogs", 0),
        (-3, "en", "blogs", None),
    ]
    input_rows = [*rows, rows[0], *ineligible_rows, (None, "en", "blogs", 9)]
    sizes_df = with_conflicting_columns(spark.createDataFrame(input_rows, SIZES_SCHEMA))
    samples_df = mix(sizes_df, RECIPE, total_tokens=20_000)

    tokens_by_leaf = Counter()
    doc_ids_by_leaf = defaultdict(set)
    samples_by_leaf = defaultdict(list)
    for doc_id, lang, source, n_tokens in rows:
        tokens_by_leaf[RECIPE.leaf(lang, source)] += n_tokens
        doc_ids_by_leaf[RECIPE.leaf(lang, source)].add(doc_id)
    for sample in samples_df.sort("token_offset").collect():
        samples_by_leaf[sample.domain, sample.lang, sample.source].append(sample)
    assert samples_by_leaf.keys() == tokens_by_leaf.keys()
    for leaf, budget in plan_budgets(tokens_by_leaf, RECIPE, 20_000).items():
        *offsets, sampled_tokens = accumulate(
            (sample.n_tokens for sample in samples_by_leaf[leaf]), initial=0
        )
        assert [sample.token_offset for sample in samples_by_leaf[leaf]] == offsets
        assert abs(sampled_tokens - budget) <= 25
        assert (
            max(
                Counter(
                    (sample.doc_id, sample.epoch) for sample in samples_by_leaf[leaf]
                ).values()
            )
            == 1
        )
        if samples_by_leaf[leaf][-1].epoch:
            assert {
                sample.doc_id for sample in samples_by_leaf[leaf] if not sample.epoch
            } == doc_ids_by_leaf[leaf]
    assert {sample.epoch for sample in samples_by_leaf[NOVELS]} == {0, 1}

    settings({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(
        mix(sizes_df.repartition(5), RECIPE, total_tokens=20_000)
    ) == to_multiset(samples_df)
    assert to_multiset(
        mix(sizes_df, replace(RECIPE, seed=1), total_tokens=20_000)
    ) != to_multiset(samples_df)


def test_expansion_returns_one_document_row_per_sample(spark):
    docs_df = documents(spark, [(1, "twice"), (1, "twice"), (2, None), (3, "never")])
    samples_df = spark.createDataFrame([[1], [1], [2]], "doc_id long")
    assert to_multiset(expand_sampled_documents(docs_df, samples_df)) == to_multiset(
        docs_df.filter("doc_id < 3")
    )


def test_empty_input_produces_no_samples(spark):
    assert mix(spark.createDataFrame([], SIZES_SCHEMA), RECIPE).isEmpty()
