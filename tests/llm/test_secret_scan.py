"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import ODD_TEXTS, documents, random_text
from tests.support import to_multiset, get_executed_plan
from zipgrove.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from zipgrove.llm.trigrams import (
    MATCH_ALL,
    build_trigram_query,
    search,
    build_trigram_index,
)
from zipgrove.staging import stage

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP" * 2
PATTERNS = [*(rule.pattern for rule in RULES), "a(bc?|[xy]{2}z)+(?:de){1,2}"]
SAMPLE_SECRETS = {
    "github": "ghp_" + "x" * 36,
    "google": "AIza" + "x" * 35,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "x" * 16,
    "jwt": ".".join(["eyJ" + "x" * 8] * 3),
    "private_key": "\n".join(
        f"-----{word} PRIVATE KEY-----" for word in ("BEGIN", "END")
    ),
}


def collect_spans(secrets_df):
    return [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans])
        for row in secrets_df.collect()
    ]


def test_base_rule_spans_match_brute_force(spark):
    rng = random.Random(4)
    parts = [
        HEX,
        HEX[1:],
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        "TOKEN",
        "Api_Key",
        "apikey",
        "passwd",
        "secret",
    ]
    parts += [
        "=",
        ": ",
        '"',
        " ",
        " ",
        "\n",
        "😀",
        "1234567",
        "x",
        "to\N{KELVIN SIGN}en",
    ]
    fuzzed_texts = ["".join(rng.choices(parts, k=40)) for _ in range(150)]
    chunk_boundary_texts = [
        f"{'😀' * start}{ACCESS_KEY}" for start in range(2043, 2050)
    ]
    long_texts = [f"{random_text(rng, 50_000)} password={HEX}", f"{HEX} " * 5000]
    rows = list(
        enumerate([*ODD_TEXTS, *fuzzed_texts, *chunk_boundary_texts, *long_texts])
    )
    rows += [rows[9], (9, f"token={ACCESS_KEY}"), (None, ACCESS_KEY)]

    secrets_df = find_secrets(documents(spark, rows), BASE_RULES)
    assert to_multiset(collect_spans(secrets_df)) == to_multiset(
        (doc_id, brute_force.base_secrets(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(secrets_df))


def test_detects_well_known_credential_formats(spark):
    texts = [f"see {secret} here" for secret in SAMPLE_SECRETS.values()] + [
        "db://user:madeup@host"
    ]
    expected = [[(kind, 4, 4 + len(secret))] for kind, secret in SAMPLE_SECRETS.items()]
    actual = collect_spans(find_secrets(documents(spark, enumerate(texts))))
    assert sorted(actual) == list(enumerate([*expected, [("url_password", 2, 16)]]))


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    cases = {
        f'😀 token = "{HEX}x{ACCESS_KEY}", é': '😀 token = "#", é',
        f"{ACCESS_KEY}\N{ZERO WIDTH NO-BREAK SPACE}{HEX}": "#\N{ZERO WIDTH NO-BREAK SPACE}#",
        **{text: text for text in ODD_TEXTS},
    }
    redacted_df = redact_secrets(
        documents(spark, enumerate(cases)).drop("n_chars"), marker="#"
    )
    assert to_multiset(redacted_df) == to_multiset(
        documents(spark, enumerate(cases.values())).drop("n_chars")
    )
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_prebuilt_index_supports_new_rules_and_limits_scan_to_candidates(spark):
    docs_df = documents(spark, [(1, "pin: 1234"), (2, "in: pin"), (3, "nothing 1234")])
    index_df = stage(build_trigram_index(docs_df))
    pin_rule = SecretRule("pin", r"pin: (\d+)", group=1)
    assert to_multiset(
        search(index_df, {"pin": build_trigram_query(pin_rule.pattern)}).select(
            "doc_id"
        )
    ) == to_multiset([[1], [2]])
    assert dict(collect_spans(find_secrets(docs_df, [pin_rule], index_df)))[1] == [
        ("pin", 0, 9)
    ]

    unindexed_rule = SecretRule("digits", r"\d+")
    for rules in ([pin_rule, unindexed_rule], [unindexed_rule]):
        assert dict(collect_spans(find_secrets(docs_df, rules, index_df.limit(0))))[
            1
        ] == [("digits", 5, 9)]


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("(?i)ab(c|de)", ["abc", "abd bde"]),
        ("abc.*(def+|ghi.)xyz", ["abc xyz"]),
        ("(abc.)+(def.|ghi.)", ["abc def", "abc ghi"]),
        ("colou?r", ["col olo lor", "col olo lou our"]),
    ],
)
def test_builds_expected_trigram_query_from_regex(pattern, clauses):
    assert build_trigram_query(pattern) == {
        frozenset(clause.split()) for clause in clauses
    }


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "abc|d", "(abc)*", "a[^b]c", r"\p{L}abc"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@settings(deadline=None)
@given(st.data(), st.sampled_from(PATTERNS))
def test_every_regex_match_satisfies_its_trigram_query(data, pattern):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII))).lower()
    assert any(
        all(trigram in text for trigram in clause)
        for clause in build_trigram_query(pattern)
    )
