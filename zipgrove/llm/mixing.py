"""Sample sources to target weights over a hierarchy of domains, languages and sources."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate, pairwise
from math import floor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.llm.frames import (
    deduplicate_by_id,
    settled,
    deduplicate_documents,
    with_exclusive_cumsum,
)
from zipgrove.operators.joins import broadcast_if_small
from zipgrove.staging import stage

# Budgets are planned on the driver and then broadcast, so larger trees are rejected.
MAX_LEAVES = 200_000

Leaf = tuple[str, str | None, str | None]


@dataclass(frozen=True)
class MixtureConfig:
    """Relative sampling weights among siblings at the domain, language and source levels.

    Names with no configured weight, including null, use `default_weight`. A weight of 0 excludes
    a branch. No document is sampled more than `max_epochs` times.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "other"
    default_weight: float = 1
    max_epochs: int = 2
    seed: int = 0

    def leaf(self, lang: str | None, source: str | None) -> Leaf:
        return self.domain_of_source.get(source, self.default_domain), lang, source

    def weight(self, depth: int, name: str | None) -> Fraction:
        weights = (self.domain_weights, self.language_weights, self.source_weights)[
            depth
        ]
        return Fraction(str(weights.get(name, self.default_weight)))


def plan_budgets(
    tokens_per_epoch: Mapping[Leaf, int], recipe: MixtureConfig, total_budget: int
) -> dict[Leaf, int]:
    """Allocate a token budget across leaves, given each leaf's available tokens per epoch.

    A branch keeps its budget as long as its leaves can fill it, so a leaf's shortfall is
    redistributed to its siblings first and only then to its parent's siblings. The budgets sum to
    `total_budget`, or to the total capacity if that is smaller.
    """
    capacity = {
        leaf: tokens * recipe.max_epochs
        for leaf, tokens in tokens_per_epoch.items()
        if all(recipe.weight(depth, name) > 0 for depth, name in enumerate(leaf))
    }
    budgets = dict.fromkeys(tokens_per_epoch, 0)

    def allocate_subtree(leaves: Sequence[Leaf], depth: int, budget: int) -> None:
        if len(leaves) == 1:
            budgets[leaves[0]] = min(budget, capacity[leaves[0]])
            return
        branches = defaultdict(list)
        for leaf in leaves:
            branches[leaf[depth]].append(leaf)
        weights = [recipe.weight(depth, name) for name in branches]
        limits = [
            sum(capacity[leaf] for leaf in branch) for branch in branches.values()
        ]
        for branch, share in zip(
            branches.values(), _allocate_shares(budget, weights, limits), strict=True
        ):
            allocate_subtree(branch, depth + 1, share)

    allocate_subtree(sorted(capacity, key=repr), 0, total_budget)
    return budgets


def _allocate_shares(
    budget: int, weights: Sequence[Fraction], limits: Sequence[int]
) -> list[int]:
    """Split a budget into weighted integer shares, redistributing any excess over `limits`."""
    shares = [Fraction()] * len(weights)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights)
    for i in sorted(range(len(weights)), key=lambda i: limits[i] / weights[i]):
        shares[i] = min(
            remaining_budget * weights[i] / remaining_weight, Fraction(limits[i])
        )
        remaining_budget = remaining_budget - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return [
        floor(end) - floor(start)
        for start, end in pairwise(accumulate(shares, initial=0))
    ]


@settled
def mix(
    documents: DataFrame,
    recipe: MixtureConfig,
    total_tokens: int | None = None,
    share: float = 1.0,
) -> DataFrame:
    """Sample documents (doc_id, lang, source, n_tokens) so token counts follow `recipe`'s weights.

    The target size is `total_tokens` if given, otherwise a `share` of the corpus's tokens. Each
    leaf orders its documents by epoch, with a new seeded shuffle per epoch, and takes the prefix
    that fits its budget. Documents are never split: the one at the boundary is included if at
    least half of it fits.

    Returns one row per sample: doc_id, epoch (0-based), domain, lang, source, n_tokens,
    token_offset (the number of preceding tokens in the leaf) and leaf_budget. A null language or
    source is treated like any other value. Documents whose n_tokens is null or not positive are
    never sampled.
    """
    n_tokens = F.col("n_tokens")
    doc_sizes = stage(
        documents.select("doc_id", n_tokens.cast("bigint"), "lang", "source")
    )
    doc_sizes = deduplicate_by_id(doc_sizes, "doc_id").filter(n_tokens > 0)
    leaf_budgets = _plan_leaf_budgets(doc_sizes, recipe, total_tokens, share)

    last_epoch = F.expr("(leaf_budget - 1) div supply").cast("int")
    candidates = (
        doc_sizes.withColumn("names", F.struct("lang", "source"))
        .join(F.broadcast(leaf_budgets), "names")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(recipe.seed), "epoch", "doc_id"))
    )
    with_offsets = with_exclusive_cumsum(
        candidates, "before", n_tokens, ["leaf", "epoch"], ["doc_id"]
    )
    offset = F.col("epoch") * F.col("supply") + F.col("before")
    return with_offsets.filter(
        2 * offset + n_tokens <= 2 * F.col("leaf_budget")
    ).select(
        *["doc_id", "epoch", "domain", "lang", "source", "n_tokens"],
        offset.alias("token_offset"),
        "leaf_budget",
    )


def expand_sampled_documents(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each document with all its columns, repeated once for each time it was sampled."""
    unique_docs = deduplicate_documents(documents).select(
        "doc_id", F.struct("*").alias("document")
    )
    return unique_docs.join(
        broadcast_if_small(samples.select("doc_id")), "doc_id"
    ).select("document.*")


def _plan_leaf_budgets(
    doc_sizes: DataFrame, recipe: MixtureConfig, total_tokens: int | None, share: float
) -> DataFrame:
    """Return the leaves with a nonzero budget, with the `names` struct as the join key."""
    leaf_totals = (
        doc_sizes.groupBy("lang", "source").agg(F.sum("n_tokens")).take(MAX_LEAVES + 1)
    )
    if len(leaf_totals) > MAX_LEAVES:
        raise ValueError(
            f"Over {MAX_LEAVES} pairs of language and source; group the sources"
        )
    tokens_per_epoch = {
        recipe.leaf(lang, source): tokens for lang, source, tokens in leaf_totals
    }
    total_budget = (
        round(share * sum(tokens_per_epoch.values()))
        if total_tokens is None
        else total_tokens
    )
    budgets = plan_budgets(tokens_per_epoch, recipe, total_budget)
    nonzero_budgets = {leaf: budget for leaf, budget in budgets.items() if budget}
    name_columns = {
        level: pa.array([leaf[depth] for leaf in nonzero_budgets], pa.string())
        for depth, level in enumerate(["domain", "lang", "source"])
    }
    numeric_columns = {
        "leaf": pa.array(range(len(nonzero_budgets)), pa.int64()),
        "supply": pa.array(
            [tokens_per_epoch[leaf] for leaf in nonzero_budgets], pa.int64()
        ),
        "leaf_budget": pa.array(nonzero_budgets.values(), pa.int64()),
    }
    leaves = doc_sizes.sparkSession.createDataFrame(
        pa.table(name_columns | numeric_columns)
    )
    return leaves.select(
        F.struct("lang", "source").alias("names"), "domain", *numeric_columns
    )
