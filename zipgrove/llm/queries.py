"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipgrove.llm import jaccard, mixing, packing, quality, repeats, secret_scan, warc
from zipgrove.llm.shingles import SimilarityConfig
from zipgrove.llm.tokenizing import SerializedTokenizer
from zipgrove.llm.toxicity import ToxicityModel
from zipgrove.llm.vector_search import PivotIndex, quantize_embedding
from zipgrove.staging import create_scratch_folder, stage

TOXICITY_THRESHOLD = 0.7

# Source numbers for each domain. All other sources are web text.
_DOMAINS = {
    "news": range(8, 13),
    "books": range(13, 18),
    "encyclopedias": range(18, 20),
}

MIXTURE_CONFIG = mixing.MixtureConfig(
    domain_of_source={
        f"src{n}": domain for domain, numbers in _DOMAINS.items() for n in numbers
    },
    default_domain="web",
    domain_weights={"web": 45, "news": 15, "books": 20, "encyclopedias": 20},
    language_weights={"en": 10, "de": 4, "fr": 4, "es": 3},
    max_epochs=2,
)
MIXTURE_SHARE = 0.8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ngram_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and links at 85% Jaccard similarity of 4-word shingles."""
    documents = read_table(spark, folder, "documents")
    return jaccard.jaccard_classes(
        documents, SimilarityConfig(shingle_words=4, percent=85)
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's matches as kind:start:end, with counts and a digest for the base rules.

    `secrets` lists the same spans, excluding any leading key or other context in the match.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return secret_scan.find_secrets(documents).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        format_spans(F.col("spans"), "secret_start").alias("secrets"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model fitted without the held-out third of the labels."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and rule results; `base_failed` flags short or repetitive text."""
    base_rule_names = F.lit([quality.TOO_SHORT.name, quality.REPEATED_PHRASES.name])
    return quality.assess_quality(read_table(spark, folder, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, quantized to 1/64."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding(F.col("embedding"), 64).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def sample_mixture(documents: DataFrame) -> DataFrame:
    """Sample documents according to `MIXTURE_CONFIG`. Token counts include the end token."""
    n_tokens = SerializedTokenizer.load(documents.sparkSession).count("text") + 1
    doc_sizes = documents.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"))
    return mixing.mix(doc_sizes, MIXTURE_CONFIG, share=MIXTURE_SHARE)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each time a document is sampled into the training mixture."""
    return sample_mixture(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document removal counts and a digest of the rest."""
    deduplicated = repeats.remove_duplicate_substrings(
        read_table(spark, folder, "documents"), match_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each page's record."""
    archive_folder = create_scratch_folder(spark)
    warc.write_archives(read_table(spark, folder, "pages"), archive_folder)
    records = warc.read_archives(archive_folder).select(
        *["record_type", "record_id", "refers_to"],
        warc.extract_page_id(F.col("headers")).alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    resolved = warc.resolve_revisits(
        stage(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.select(
        *[
            "page_id",
            "original.payload_bytes",
            "original.payload_digest",
            "record_type",
        ],
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences; return each chunk's position and checksum."""
    chunks = packing.chunk_documents(
        read_table(spark, folder, "documents"), SerializedTokenizer.load(spark)
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
