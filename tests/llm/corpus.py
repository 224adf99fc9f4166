"""Helpers for generating synthetic texts and small document DataFrames."""

from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

WORDS = [
    "".join(syllables)
    for syllables in product(*["ba ke lo mi nu ra sé to".split()] * 3)
]

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\0b 😀 İ e\N{COMBINING ACUTE ACCENT} \xa0  x",
]

# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row names spans piece trigram found digest original room hall block draw leaf epoch rank "
    "length offset start end kept score quality words counts deleted payload size pivot document"
).split()


def random_text(rng, num_words):
    """Generate a random text in which about 20% of the words are stop words."""
    return " ".join(
        rng.choice(["the", "of", "and"] if rng.random() < 0.2 else WORDS)
        for _ in range(num_words)
    )


def edited(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            WORDS, k=rng.randrange(2)
        )
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang, source]) rows and add conflicting columns."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in padded_rows], pa.schema(column_types)
    )
    docs_df = spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return with_conflicting_columns(docs_df)


def read_rows(sf_dir, table_name):
    return pq.read_table(f"{sf_dir}/{table_name}.parquet").to_pylist()


def read_texts(sf_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sf_dir, "documents")}
