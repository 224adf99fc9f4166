"""An inverted index of character trigrams, and translation of regular expressions to index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index", 2012.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A Boolean query in disjunctive normal form: a text matches if it has all trigrams of any clause.
TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset([frozenset()])

# A subpattern with more literal expansions or clauses than this is treated as unconstrained.
_MAX_ALTERNATIVES = 32
_MAX_CHAR_CLASS_SIZE = 6

# Texts are indexed in chunks that overlap by two characters, to bound per-row memory.
_CHUNK_PATTERN = r"(?s)(?=(.{1,2050})).{1,2048}"
_TRIGRAM_PATTERN = r"(?s)(?=(...))"
# Posting lists are split into blocks of ids that differ only in this many low-order bits.
_BLOCK_BITS = 16


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build posting lists (trigram, block, doc_ids) for all lowercased trigrams.

    Persist the index to search a corpus repeatedly. If it is searched without being persisted,
    Spark builds only the posting lists that the queries need.
    """
    chunks = F.regexp_extract_all("text", F.lit(_CHUNK_PATTERN), 1)
    trigrams = F.array_distinct(
        F.regexp_extract_all("piece", F.lit(_TRIGRAM_PATTERN), 1)
    )
    block = F.shiftright("doc_id", _BLOCK_BITS)
    return (
        documents.select("doc_id", F.explode_outer(chunks).alias("piece"))
        .select("doc_id", F.explode_outer(trigrams).alias("trigram"))
        .dropna()
        .groupBy(F.lower("trigram").alias("trigram"), block.alias("block"))
        .agg(F.collect_set("doc_id").alias("doc_ids"))
    )


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Intersect posting lists and return each matching doc_id with the `names` of its queries."""

    def matches_query(query: TrigramQuery) -> Column:
        missing_per_clause = [
            F.array_except(F.lit(sorted(clause)), "found") for clause in query
        ]
        return reduce(or_, [F.size(trigrams) == 0 for trigrams in missing_per_clause])

    query_trigrams = {
        trigram for query in queries.values() for clause in query for trigram in clause
    }
    matched_names = F.array(
        *[F.when(matches_query(query), name) for name, query in queries.items()]
    )
    return (
        index.filter(F.col("trigram").isin(sorted(query_trigrams)))
        .select("trigram", F.explode("doc_ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("found"))
        .select(
            "doc_id",
            F.array_compact(matched_names.cast("array<string>")).alias("names"),
        )
        .filter(F.size("names") > 0)
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required.

    The pattern must either have the same semantics in Java and Python or be rejected by Python.
    """
    with warnings.catch_warnings(action="error"):
        try:
            return _build_sequence_query(syntax.parse(pattern, re.ASCII))
        except (re.error, ValueError, FutureWarning):
            return MATCH_ALL


def _build_sequence_query(nodes: Iterable) -> TrigramQuery:
    """Build a sequence's query from runs of literals, starting a new run at the expansion limit."""
    query, prefixes = MATCH_ALL, {""}
    for node in nodes:
        literals = _expand_literals([node])
        if literals is not None and len(prefixes) * len(literals) <= _MAX_ALTERNATIVES:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
        else:
            query = _and_queries(query, _build_literals_query(prefixes))
            query, prefixes = _and_queries(
                query, _build_node_query(*node)
            ), literals or {""}
    return _and_queries(query, _build_literals_query(prefixes))


def _build_node_query(opcode, value) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN:
        return _build_sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _simplify_clauses(
            clause for branch in value[1] for clause in _build_sequence_query(branch)
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0] > 0:
        return _build_sequence_query(value[2])
    return MATCH_ALL


def _expand_literals(nodes: Iterable) -> set[str] | None:
    """Return all strings a sequence can match, lowercased, or None if too many or non-ASCII."""
    literals = {""}
    for opcode, value in nodes:
        if opcode is syntax.LITERAL:
            alternatives = [{chr(value).lower()} if value < 128 else None]
        elif opcode is syntax.IN and len(value) <= _MAX_CHAR_CLASS_SIZE:
            alternatives = [_expand_literals([member]) for member in value]
        elif opcode is syntax.BRANCH:
            alternatives = [_expand_literals(branch) for branch in value[1]]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_expand_literals(value[-1])]
        elif (
            opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
            and value[1] <= _MAX_CHAR_CLASS_SIZE
        ):
            alternatives = [
                _expand_literals([*value[2]] * repeats)
                for repeats in range(value[0], value[1] + 1)
            ]
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            continue
        else:
            return None
        if None in alternatives:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for suffixes in alternatives
            for suffix in suffixes
        }
        if len(literals) > _MAX_ALTERNATIVES:
            return None
    return literals


def _build_literals_query(literals: set[str]) -> TrigramQuery:
    return _simplify_clauses(
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _and_queries(left: TrigramQuery, right: TrigramQuery) -> TrigramQuery:
    """Return the conjunction of two queries, or the smaller one if it would have too many clauses."""
    if min(len(left), len(right)) > 1 and len(left) * len(right) > _MAX_ALTERNATIVES:
        return min(left, right, key=len)
    return _simplify_clauses(
        left_clause | right_clause for left_clause in left for right_clause in right
    )


def _simplify_clauses(clauses: Iterable[frozenset[str]]) -> TrigramQuery:
    """Drop duplicate clauses and those that are strict supersets of another clause."""
    distinct = set(clauses)
    return frozenset(
        clause for clause in distinct if not any(other < clause for other in distinct)
    )
