"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages but the last return the
`documents` columns, and extra columns are passed through. Null text is treated as empty, so the
first stage drops it, and empty input produces empty output. Duplicate doc_ids count once from the
second stage on. Source mixing drops rows with a null id and may sample a document twice, in which
case it is also packed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipgrove.llm import jaccard, mixing, packing, quality, queries, secret_scan
from zipgrove.llm.tokenizing import SerializedTokenizer
from zipgrove.staging import create_scratch_folder, scratch_scope, write_and_read


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, linking at 80% Jaccard similarity of 5-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute `n_chars`."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain and language weights."""
    return mixing.expand_sampled_documents(docs, queries.sample_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 2048-token sequences."""
    chunks_df = packing.chunk_documents(docs, SerializedTokenizer.load(spark))
    return packing.pack_chunks(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage_fn in STAGES:
        output_folder = create_scratch_folder(spark)
        with scratch_scope():
            docs = write_and_read(stage_fn(spark, docs, sf_dir), output_folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = output_folder
    return docs
