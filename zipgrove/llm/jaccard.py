"""Exact Jaccard similarity self-join on word shingles, with multi-ordering prefix filtering.

The filter follows Rong et al., "Efficient and Scalable Processing of String Similarity Join",
2013. No step materializes a row per document pair:

1. Documents with identical shingle sets are deduplicated to one canonical document.
2. Documents whose prefixes share a token under the first global ordering are assigned to a
   *bucket* (the `room` column), keyed by their smallest doc_id. Near-duplicates therefore share a
   few buckets rather than one per token.
3. In an oversized bucket, documents close enough to its center form a *clique*. All its members
   match each other, so their links are counted without pairwise comparison.
4. Buckets are split into tiles of bounded size, where a candidate pair must pass the prefix filter
   under every ordering.
5. Only documents that still have a candidate are joined with their texts and verified.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zipgrove.llm.frames import (
    semi_join_documents,
    settled,
    deduplicate_documents,
    deduplicate_texts,
    anti_join_documents,
)
from zipgrove.llm.jaccard_tiles import (
    LINKS_SCHEMA,
    BUCKET_ENTRY_COLUMNS,
    find_clique,
    filter_candidates,
    verify,
)
from zipgrove.llm.shingles import (
    SHINGLES_PER_EXTRA_TOKEN,
    SimilarityConfig,
    compute_signatures,
)
from zipgrove.operators.aggregates import count_rows, min_by_group
from zipgrove.operators.graph import connected_components
from zipgrove.operators.joins import join_skewed_lookup
from zipgrove.staging import IterationState, stage

# Target block size in shingles. Each bucket entry adds a fixed overhead to its shingle count.
BLOCK_WEIGHT = 200_000
_VISIT_WEIGHT = 300


@settled
def jaccard_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id and n_links per document.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with too few words yields a
    single shingle; a null or blank text yields none and matches nothing. Shingles are compared as
    64-bit tokens. component_id is the smallest doc_id in the connected component, and n_links is
    the number of directly matching documents, including exact duplicates. Rows sharing a doc_id
    are deduplicated to the greatest text, and rows with a null doc_id are dropped.
    """
    texts = deduplicate_texts(documents)
    signatures = stage(compute_signatures(texts, similarity))
    canonical_map = stage(
        _with_canonical_ids(signatures.select("doc_id", "n_shingles", "digest"))
    )
    is_duplicate = F.col("doc_id") != F.col("original")
    prefixes = anti_join_documents(
        signatures.drop("digest"), canonical_map.filter(is_duplicate)
    )

    bucket_entries = stage(_assign_buckets(prefixes, similarity))
    copies = canonical_map.select("doc_id", "copies")
    cliques = _find_cliques(bucket_entries, texts, copies, similarity, block_weight)
    clique_ids = cliques.select("doc_id", F.col("target").alias("clique"))
    bucket_entries = bucket_entries.join(clique_ids, "doc_id", "left").select(
        *BUCKET_ENTRY_COLUMNS
    )

    prefixes = signatures.select("doc_id", "lead", "others")
    candidates = _apply_by_tile(
        bucket_entries,
        [prefixes],
        lambda tile: filter_candidates(tile, similarity),
        bucket_entries.schema,
        block_weight,
    )
    candidates = stage(candidates.distinct())
    payloads = [prefixes, texts, copies]
    links = stage(
        _apply_by_tile(
            candidates,
            payloads,
            lambda tile: verify(tile, similarity),
            LINKS_SCHEMA,
            block_weight,
        )
    )

    components = _find_connected_components(
        links.unionByName(cliques)
    ).withColumnRenamed("doc_id", "original")
    return join_skewed_lookup(canonical_map, components, ["original"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "original").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate cluster, with all its columns.

    Rows with a null doc_id are not compared and are always kept.
    """
    clusters = jaccard_classes(documents, similarity)
    duplicates = clusters.filter(F.col("doc_id") != F.col("component_id"))
    representatives = anti_join_documents(deduplicate_documents(documents), duplicates)
    return documents.filter(F.isnull("doc_id")).unionByName(representatives)


def _with_canonical_ids(digests: DataFrame) -> DataFrame:
    """Add `original` and `copies`: the smallest doc_id and the document count per shingle set."""
    non_empty = digests.filter(F.col("digest").isNotNull())
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count_rows("copies")
    )
    singleton_cols = {"original": F.col("doc_id"), "copies": F.lit(1).cast("bigint")}
    empty = digests.filter(F.col("digest").isNull()).withColumns(singleton_cols)
    return (
        join_skewed_lookup(non_empty, digest_groups, ["digest"])
        .unionByName(empty)
        .drop("digest")
    )


def _assign_buckets(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document and shared bucket, with its preceding buckets in `earlier`.

    Matching documents share more tokens than the number of extra prefix tokens, so each can drop
    half that number. A document uses this budget to skip the buckets it reaches through the fewest
    tokens, which are chance collisions. Buckets are subdivided by floor(log2(set size)), and a
    document is assigned to every size band that could contain a smaller match.
    """
    postings = prefixes.select("doc_id", "n_shingles", F.explode("lead").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.min("doc_id").alias("host"), count_rows("holders")
    )
    shared_tokens = token_stats.filter(F.col("holders") > 1).select("token", "host")

    set_size = F.col("n_shingles")
    min_match_size = F.greatest(F.floor(set_size * similarity.percent / 100), F.lit(1))
    size_bands = F.sequence(F.floor(F.log2(min_match_size)), F.floor(F.log2(set_size)))
    extra_tokens = F.floor(min_match_size / SHINGLES_PER_EXTRA_TOKEN)
    doc_window = Window.partitionBy("doc_id")
    token_count = F.sum(F.count("*"))
    is_needed = (token_count.over(doc_window) > extra_tokens) & (
        2 * token_count.over(doc_window.orderBy(F.count("*"), F.desc("host")))
        > extra_tokens
    )
    assignments = stage(
        join_skewed_lookup(postings, shared_tokens.hint("shuffle_hash"), ["token"])
        .groupBy("doc_id", "n_shingles", "host")
        .agg(is_needed.alias("is_needed"))
        .filter("is_needed")
        .withColumn("magnitude", F.explode(size_bands))
        .select("doc_id", "n_shingles", F.xxhash64("host", "magnitude").alias("room"))
    )
    # Re-key buckets by a hash of their members to deduplicate buckets with identical membership.
    membership_hash = F.when(F.count("*") > 1, F.bit_xor(F.xxhash64("doc_id"))).alias(
        "company"
    )
    shared_buckets = assignments.groupBy("room").agg(membership_hash).dropna()
    return (
        join_skewed_lookup(assignments, shared_buckets, ["room"])
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_set("company")).alias("rooms"))
        .select("*", F.posexplode("rooms").alias("place", "room"))
        .withColumn("earlier", F.slice("rooms", 1, F.col("place")))
        .drop("rooms", "place")
    )


def _count_blocks(
    total_weight: Column, num_entries: Column, block_weight: int
) -> Column:
    return F.least(F.ceil(total_weight / block_weight), num_entries).cast("int")


def _find_cliques(
    bucket_entries: DataFrame,
    texts: DataFrame,
    copies: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return each clique member, its n_links in the clique, and the smallest member as `target`."""
    num_blocks = _count_blocks(
        F.sum(F.col("n_shingles") + _VISIT_WEIGHT), F.count("*"), block_weight
    )
    large_buckets = IterationState.first(
        bucket_entries.groupBy("room")
        .agg(num_blocks.alias("blocks"))
        .filter("blocks > 1")
    )
    if not large_buckets.pending:
        return bucket_entries.sparkSession.createDataFrame([], LINKS_SCHEMA).limit(0)

    largest_bucket = F.max(F.struct("blocks", "room")).alias("crowd")
    candidates = join_skewed_lookup(bucket_entries, large_buckets.rows, ["room"])
    candidates = stage(candidates.groupBy("doc_id", "n_shingles").agg(largest_bucket))
    members = stage(
        candidates.join(semi_join_documents(texts, candidates), "doc_id")
        .withColumn("block", F.pmod(F.hash("doc_id"), "crowd.blocks"))
        .groupBy("crowd", "block")
        .applyInArrow(
            lambda block: find_clique(block, similarity), "doc_id long, centre binary"
        )
        .join(copies, "doc_id")
    )
    clique_stats = members.groupBy("centre").agg(
        F.min("doc_id").alias("target"), F.sum("copies").alias("n")
    )
    return join_skewed_lookup(members, clique_stats, ["centre"]).select(
        "doc_id", (F.col("n") - F.col("copies")).alias("n_links"), "target"
    )


def _apply_by_tile(
    bucket_entries: DataFrame,
    payloads: list[DataFrame],
    compare_fn: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    block_weight: int,
) -> DataFrame:
    """Apply `compare_fn` to tiles so that any two entries in a bucket are paired in exactly one.

    Small buckets are packed into a partition (the `hall` column) of about one block. Larger
    partitions are hashed into several blocks, and each pair of blocks forms a tile, which spreads
    a large group of near-duplicates across many tasks. A partition's largest clique (`core`) gets
    dedicated blocks, which are not compared with each other.
    """
    total_weight = F.sum(F.col("n_shingles") + _VISIT_WEIGHT)
    num_partitions = (
        2 * (bucket_entries.agg(total_weight).first()[0] or 0) // block_weight + 1
    )
    df = bucket_entries.withColumn("hall", F.pmod("room", F.lit(num_partitions)))
    num_blocks = _count_blocks(total_weight, F.count("*"), block_weight).alias("blocks")
    largest_clique = F.max(F.when(F.isnotnull("clique"), F.struct("blocks", "clique")))
    partition_layouts = (
        df.groupBy("hall", "clique")
        .agg(num_blocks)
        .groupBy("hall")
        .agg(F.sum("blocks").cast("int").alias("blocks"), largest_clique.alias("core"))
    )
    df = join_skewed_lookup(df, partition_layouts, ["hall"])
    for payload in payloads:
        df = df.join(semi_join_documents(payload, bucket_entries), "doc_id")

    in_largest_clique = F.col("clique") == F.col("core.clique")
    num_regular_blocks = F.col("blocks") - F.coalesce("core.blocks", F.lit(0))
    doc_hash = F.hash("doc_id")
    clique_block = F.when(
        in_largest_clique, num_regular_blocks + F.pmod(doc_hash, "core.blocks")
    )
    num_paired_blocks = F.when(in_largest_clique, num_regular_blocks).otherwise(
        F.col("blocks")
    )
    return (
        df.filter(num_paired_blocks > 0)
        .withColumn(
            "block", clique_block.otherwise(F.pmod(doc_hash, num_regular_blocks))
        )
        .withColumn("facing", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        .groupBy("hall", "low", "high")
        .applyInArrow(compare_fn, schema)
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked doc_id with its component_id and its n_links summed over all tiles.

    Tiles emit star graphs, and most documents belong to only one star. Each document is therefore
    first assigned to its smallest `hub`, leaving only the few edges between different hubs for
    the iterative algorithm.
    """
    hub = F.col("hub")
    nodes = links.groupBy("doc_id").agg(F.sum("n_links"), F.min("target"))
    nodes = stage(nodes.toDF("doc_id", "n_links", "hub"))
    source_hubs = nodes.select("doc_id", "hub")
    target_hubs = source_hubs.toDF("target", "far_hub")
    links_with_hubs = join_skewed_lookup(
        links.join(source_hubs, "doc_id"), target_hubs, ["target"]
    )
    edges = links_with_hubs.select(
        hub.alias("node"), F.explode(F.array("target", "far_hub")).alias("target")
    )
    cross_hub_edges = IterationState.first(
        edges.filter(F.col("node") != F.col("target")).distinct()
    )
    if not cross_hub_edges.pending:
        return nodes.withColumnRenamed("hub", "component_id")

    components = stage(connected_components(cross_hub_edges.rows, []))
    min_nodes = min_by_group(components, ["component"], "node").toDF(
        "component", "smallest"
    )
    hub_components = join_skewed_lookup(
        components, min_nodes, ["component"]
    ).withColumnRenamed("node", "hub")
    return join_skewed_lookup(nodes, hub_components, ["hub"], "left").select(
        "doc_id", "n_links", F.coalesce("smallest", hub).alias("component_id")
    )
