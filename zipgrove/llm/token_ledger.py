"""Incrementally maintained token totals by source, language and tokenizer version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zipgrove.llm.commits import CommitLog
from zipgrove.llm.frames import semi_join_documents, deduplicate_by_id
from zipgrove.llm.tokenizing import SerializedTokenizer
from zipgrove.sources.files import Location, literal_glob
from zipgrove.staging import scratch_scope, stage, write_and_read

GROUP = ["source", "lang", "tokenizer"]
COUNT_COLUMNS = ["n_docs", "n_bytes", "n_tokens"]

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
_EMPTY_STATE = {"entries": [], "totals": []}


class TokenLedger:
    """A ledger of signed per-document count deltas and their running totals, stored in a folder.

    Each change retracts the document's previous counts and adds its new ones. Only changed texts
    are tokenized, and the totals are updated from the new entries alone. Applying a batch is
    idempotent. Entries are compacted into a single batch once there are more than `max_batches`.

    A null source or language forms its own group. A null text counts as a document with no tokens.
    """

    def __init__(self, folder: Location, max_batches: int = 32):
        self._log = CommitLog(folder)
        self._max_batches = max_batches

    def upsert(
        self, batch_id: str, documents: DataFrame, *tokenizers: SerializedTokenizer
    ) -> bool:
        """Insert or update documents (doc_id, source, lang, text)."""
        return self.apply(batch_id, _to_change_records(documents), *tokenizers)

    def delete(self, batch_id: str, documents: DataFrame) -> bool:
        """Delete documents by doc_id. Unknown ids are ignored."""
        null_columns = {
            name: F.lit(None).cast("string") for name in ("source", "lang", "text")
        }
        changes = documents.select("doc_id").withColumns(
            {**null_columns, "deleted": F.lit(True)}
        )
        return self.apply(batch_id, changes)

    def apply(
        self, batch_id: str, changes: DataFrame, *tokenizers: SerializedTokenizer
    ) -> bool:
        """Apply a batch of (doc_id, source, lang, text, deleted); return False if already committed.

        A changed document's counts are retracted for all tokenizer versions and recomputed for the
        given ones. Among rows with the same doc_id, a deletion takes precedence, followed by the
        lexicographically greatest text.
        """
        return self._book(batch_id, changes, tokenizers, replaced=F.lit(True))

    def recount(
        self, batch_id: str, documents: DataFrame, tokenizer: SerializedTokenizer
    ) -> bool:
        """Recount documents for one tokenizer version, leaving other versions unchanged."""
        is_replaced = F.col("tokenizer") == tokenizer.version
        return self._book(
            batch_id, _to_change_records(documents), [tokenizer], is_replaced
        )

    def follow(
        self, name: str, changes: DataFrame, *tokenizers: SerializedTokenizer
    ) -> DataStreamWriter:
        """Return a stream writer that applies each micro-batch, checkpointing in the ledger's folder.

        A micro-batch that Spark replays after a failure keeps its id, so it is applied exactly once.
        """

        def apply_micro_batch(batch_df: DataFrame, epoch_id: int) -> None:
            self.apply(f"{name}/{epoch_id}", batch_df, *tokenizers)

        checkpoint = f"{self._log.folder}/checkpoints/{name}"
        return changes.writeStream.foreachBatch(apply_micro_batch).option(
            "checkpointLocation", checkpoint
        )

    def totals(self) -> DataFrame:
        """Return the document, byte and token counts of each non-empty group."""
        return self._read("totals", _TOTALS_SCHEMA)

    def rollup(self) -> DataFrame:
        """Return each version's totals by source, language, both and overall, labelled by `level`."""
        level_names = F.lit(["source_and_lang", "source", "lang", "all"])
        level = level_names[2 * F.grouping("source") + F.grouping("lang")]
        grouping_sets = [
            GROUP,
            ["source", "tokenizer"],
            ["lang", "tokenizer"],
            ["tokenizer"],
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP)
            .agg(level.alias("level"), *_build_sum_exprs())
        )

    def document_counts(self) -> DataFrame:
        """Return the current counts per document and tokenizer version."""
        return _aggregate_net_counts(
            self._read("entries", _ENTRIES_SCHEMA), ["doc_id", *GROUP]
        )

    @scratch_scope()
    def _book(
        self,
        batch_id: str,
        changes: DataFrame,
        tokenizers: Sequence[SerializedTokenizer],
        replaced: Column,
    ) -> bool:
        if batch_id in self._log:
            return False
        token_counts = stage(_count_tokens(changes, tokenizers))
        additions = token_counts.filter(~F.col("deleted")).select(
            "doc_id",
            "source",
            "lang",
            F.lit(1).cast("bigint").alias("n_docs"),
            "n_bytes",
            F.explode("counts").alias("tokenizer", "n_tokens"),
        )
        existing_entries = self._read("entries", _ENTRIES_SCHEMA)
        retractions = semi_join_documents(
            existing_entries.filter(replaced), token_counts
        )
        retractions = retractions.withColumns(
            {name: -F.col(name) for name in COUNT_COLUMNS}
        )

        entries_dir = self._log.new_folder("entries")
        totals_dir = self._log.new_folder("totals")
        delta = write_and_read(
            _aggregate_net_counts(
                retractions.unionByName(additions), ["doc_id", *GROUP]
            ),
            entries_dir,
        )
        write_and_read(
            _aggregate_net_counts(
                self.totals().unionByName(delta.drop("doc_id")), GROUP
            ),
            totals_dir,
        )
        batch_dirs = [*self._log.state(_EMPTY_STATE)["entries"], entries_dir.name]
        if len(batch_dirs) > self._max_batches:
            compacted_dir = self._log.new_folder("entries")
            write_and_read(
                _aggregate_net_counts(
                    existing_entries.unionByName(delta), ["doc_id", *GROUP]
                ),
                compacted_dir,
            )
            batch_dirs = [compacted_dir.name]
        self._log.commit(batch_id, {"entries": batch_dirs, "totals": [totals_dir.name]})
        return True

    def _read(self, table_name: str, schema: str) -> DataFrame:
        folder = self._log.folder
        paths = [
            literal_glob(f"{folder}/{name}")
            for name in self._log.state(_EMPTY_STATE)[table_name]
        ]
        return folder.spark.read.schema(schema).parquet(*paths)


def _to_change_records(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", "source", "lang", "text", F.lit(False).alias("deleted")
    )


def _count_tokens(
    changes: DataFrame, tokenizers: Sequence[SerializedTokenizer]
) -> DataFrame:
    """Deduplicate changes and replace each text with its byte size and token `counts` by version."""
    deleted = F.col("deleted").eqNullSafe(True).alias("deleted")
    changes = deduplicate_by_id(
        changes.select("doc_id", deleted, "text", "source", "lang"), "doc_id"
    )
    text = F.when(~F.col("deleted"), F.col("text"))
    counts = {tokenizer.version: tokenizer.count(text) for tokenizer in tokenizers}
    map_args = [
        column
        for version, count in counts.items()
        for column in (F.lit(version), count)
    ]
    return changes.select(
        "doc_id",
        "deleted",
        "source",
        "lang",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.create_map(*map_args).cast("map<string, bigint>").alias("counts"),
    )


def _build_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def _aggregate_net_counts(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed counts by key and drop groups whose counts all net to zero."""
    net_counts = entries.groupBy(*keys).agg(*_build_sum_exprs())
    return net_counts.filter(
        F.exists(F.array(*COUNT_COLUMNS), lambda count: count != 0)
    )
