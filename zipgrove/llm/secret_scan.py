"""Detect and redact credentials using only built-in Spark functions.

Each rule's pattern runs only on the candidate documents returned by the trigram index. Rules with
no required trigrams run on all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.functions.binding import let
from zipgrove.llm.trigrams import (
    MATCH_ALL,
    build_trigram_query,
    search,
    build_trigram_index,
)
from zipgrove.operators.joins import MAX_BROADCAST_BYTES
from zipgrove.staging import IterationState

_SPANS_TYPE = (
    "array<struct<start:int, rule:int, end:int, kind:string, secret_start:int>>"
)
_UTF32_BOM = bytes.fromhex("0000feff")


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    In each leftmost non-overlapping match, capture group `group` is the secret and must end where
    the match ends. Matches whose secret is shorter than `min_length` are dropped. The pattern must
    not produce empty matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic rules based on context or character set: assignments, access key ids, long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus rules for published credential formats.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1, min_length=4),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's doc_id and match `spans`, sorted by start and then by rule.

    A span has start, rule (the rule's index), end, kind and secret_start. Offsets are zero-based
    code points, and end is exclusive. Spans from different rules may overlap. Null and empty texts
    have no spans. Each input row is scanned in full and produces one output row, even if its id is
    null or duplicated. `index` is a stored `build_trigram_index` result for these documents.
    """
    return _with_spans(documents, rules, index).select("row.doc_id", "spans")


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of overlapping secrets with one `marker`, keeping all rows and columns."""
    text, spans = F.col("row.text"), F.col("spans")
    redacted_text = F.when(
        F.size(spans) > 0, _redact_spans(text, spans, marker)
    ).otherwise(text)
    rows = _with_spans(documents, rules, index)
    return rows.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _with_spans(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a `row` struct along with its match `spans`."""
    queries = {
        str(rule_index): build_trigram_query(rule.pattern)
        for rule_index, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    search_result = IterationState.first(
        search(
            build_trigram_index(documents) if index is None else index, indexed_queries
        )
    )
    can_broadcast = (
        search_result.pending * (32 + 16 * len(indexed_queries)) <= MAX_BROADCAST_BYTES
    )
    candidates = (
        F.broadcast(search_result.rows) if can_broadcast else search_result.rows
    )

    text = F.col("row.text")
    spans_per_rule = []
    for rule_index, rule in enumerate(rules):
        is_candidate = F.array_contains("names", str(rule_index)).eqNullSafe(
            True
        ) | F.isnull("doc_id")
        should_scan = (
            is_candidate if str(rule_index) in indexed_queries else F.lit(True)
        )
        spans_per_rule.append(
            F.when(
                should_scan & text.rlike(rule.pattern),
                _find_rule_spans(text, rule, rule_index),
            )
        )
    spans = F.flatten(
        F.array_compact(F.array(*spans_per_rule).cast(f"array<{_SPANS_TYPE}>"))
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    return rows.join(candidates, "doc_id", "left").select(
        "row", F.sort_array(spans).alias("spans")
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans in `text` that match `rule`.

    Spark does not return match offsets, so they are derived from a prefix sum of the gap and match
    lengths.
    """

    def build_span(end: Column, match: Column) -> Column:
        fields = {
            "start": end - F.length(match["whole"]),
            "rule": F.lit(rule_index),
            "end": end,
            "kind": F.lit(rule.kind),
            "secret_start": end - F.length(match["secret"]),
        }
        span = F.struct(*[value.alias(name) for name, value in fields.items()])
        return F.when(F.length(match["secret"]) >= rule.min_length, span)

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    gaps = F.split(text, rule.pattern)
    segment_lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    match_structs = F.arrays_zip(matches.alias("whole"), secrets.alias("secret"))
    return F.array_compact(
        F.zip_with(
            _prefix_scan(segment_lengths, lambda a, b: a + b), match_structs, build_span
        )
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers in O(log n) passes."""

    def scan(numbers: Column) -> Column:
        def scan_step(acc: Column, level: Column) -> Column:
            def combine_with_previous(value: Column, i: Column) -> Column:
                previous = F.get(acc, i - F.pow(2, level).cast("int"))
                return combine(value, F.coalesce(previous, F.lit(0)))

            return F.transform(acc, combine_with_previous)

        levels = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
        return F.aggregate(levels, numbers, scan_step)

    return let(values, scan)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace the secrets in `spans` with `marker`.

    The text is sliced as UTF-32, where seeking to an offset takes constant time.
    """

    def redact(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_slice = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), utf32_slice), "UTF-32")

        def get_preceding_text(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(start <= span["start"], slice_text(start, span["start"]))

        trailing_text = slice_text(F.array_max(max_ends), F.length(text))
        return F.array_join(
            F.array_append(F.transform(secrets, get_preceding_text), trailing_text),
            marker,
        )

    def to_secret_span(span: Column) -> Column:
        return F.struct(span["secret_start"].alias("start"), span["end"].alias("end"))

    secrets = F.sort_array(F.transform(spans, to_secret_span))
    running_max_ends = _prefix_scan(secrets["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(
            running_max_ends, lambda max_ends: redact(utf32_text, max_ends)
        ),
    )
