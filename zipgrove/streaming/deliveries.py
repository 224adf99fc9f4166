"""Streaming jobs that deduplicate, upsert and join delivered records.

Delivery history must never expire, so these jobs keep state in tables instead of Spark's state
store. The tables are partitioned by dump date, and a micro-batch reads only the partitions of its
own dumps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zipgrove.codes import OBJECT_KEY, ZIP
from zipgrove.functions.dates import HOUR_MICROS
from zipgrove.operators.aggregates import select_distinct_keys, union_with_label
from zipgrove.operators.filters import filter_active, filter_by_param_types
from zipgrove.operators.updates import DELIVERY_RANK, subtract_rows
from zipgrove.sources.warehouse import Warehouse, collect_partition_values
from zipgrove.streaming.feeds import for_each_batch
from zipgrove.tables import Table

EDGE_ZIP_ARRIVALS = Table(
    "edge_zip_arrivals",
    "side string, delivery_id bigint, region bigint, objectid bigint, dump_date date, "
    "received_at timestamp, parentobjid bigint, value string",
    partition="dump_date",
    key=("delivery_id", "side"),
)
EDGE_ZIP_PAIRS = Table(
    "edge_zip_pairs",
    "edge_delivery_id bigint, zip_delivery_id bigint, region bigint, objectid bigint, "
    "dump_date date, parentobjid bigint, zip_code string, matched_at timestamp",
    partition="dump_date",
    key=("edge_delivery_id", "zip_delivery_id"),
)


def get_deduplicated_table(table: Table) -> Table:
    """Return the output table of `deduplicate_deliveries`: one row per distinct record per dump."""
    ddl = f"dump_date date, {table.ddl}"
    return Table(
        f"{table.name}_records", ddl, "dump_date", key=("dump_date", *table.columns)
    )


def deduplicate_deliveries(
    deliveries: DataFrame, table: Table, warehouse: Warehouse
) -> DataStreamWriter:
    """Append each record to the deduplicated table once, however often or late it is delivered."""
    target_table = get_deduplicated_table(table)

    def append_new_records(batch_df: DataFrame, _: int) -> None:
        distinct_df = select_distinct_keys(batch_df, target_table.key)
        _insert_if_absent(
            warehouse,
            target_table,
            distinct_df,
            collect_partition_values(batch_df, "dump_date"),
        )

    return for_each_batch(deliveries, warehouse, target_table.name, append_new_records)


def upsert_deliveries(
    deliveries: DataFrame, table: Table, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert deliveries into a warehouse table.

    Each row stores its source dump date and delivery ID, so that a late-arriving record can't
    overwrite a newer one.
    """
    warehouse.add_columns(table, "dump_date date, delivery_id bigint")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.merge(table, batch_df, DELIVERY_RANK)

    return for_each_batch(deliveries, warehouse, table.name, upsert_batch)


def match_edges_with_zips(
    edge_deliveries: DataFrame,
    param_deliveries: DataFrame,
    warehouse: Warehouse,
    within_hours: int = 48,
) -> DataStreamWriter:
    """Join active edges to zips of the same house and dump received at most `within_hours` apart.

    Each micro-batch appends its rows to EDGE_ZIP_ARRIVALS and its new pairs to EDGE_ZIP_PAIRS.
    """

    def join_batch(batch_df: DataFrame, _: int) -> None:
        dump_dates = collect_partition_values(batch_df, "dump_date")
        _insert_if_absent(warehouse, EDGE_ZIP_ARRIVALS, batch_df, dump_dates)
        arrivals = warehouse.read(EDGE_ZIP_ARRIVALS, dump_dates)
        pairs = _join_edges_with_zips(batch_df, arrivals, within_hours).union(
            _join_edges_with_zips(arrivals, batch_df, within_hours)
        )
        _insert_if_absent(warehouse, EDGE_ZIP_PAIRS, pairs.distinct(), dump_dates)

    streams_by_side = {
        "edge": filter_active(edge_deliveries),
        "zip": filter_by_param_types(param_deliveries, [ZIP]),
    }
    combined_stream = union_with_label(streams_by_side, "side", pad=True).select(
        EDGE_ZIP_ARRIVALS.columns
    )
    return for_each_batch(combined_stream, warehouse, EDGE_ZIP_PAIRS.name, join_batch)


def _join_edges_with_zips(
    edge_arrivals: DataFrame, zip_arrivals: DataFrame, within_hours: int
) -> DataFrame:
    """Join the edge rows of `edge_arrivals` to the zip rows of `zip_arrivals` within a time bound."""
    join_keys = [*OBJECT_KEY, "dump_date"]
    edges = edge_arrivals.filter(F.col("side") == "edge").select(
        *join_keys,
        F.col("delivery_id").alias("edge_delivery_id"),
        "parentobjid",
        F.col("received_at").alias("edge_at"),
    )
    zips = zip_arrivals.filter(F.col("side") == "zip").select(
        *join_keys,
        F.col("delivery_id").alias("zip_delivery_id"),
        F.col("value").alias("zip_code"),
        F.col("received_at").alias("zip_at"),
    )
    gap_micros = F.abs(F.unix_micros("edge_at") - F.unix_micros("zip_at"))
    pairs = edges.join(zips, join_keys).filter(gap_micros <= within_hours * HOUR_MICROS)
    pairs = pairs.withColumn("matched_at", F.greatest("edge_at", "zip_at"))
    return pairs.select(EDGE_ZIP_PAIRS.columns)


def _insert_if_absent(
    warehouse: Warehouse, table: Table, df: DataFrame, dump_dates: Sequence
) -> None:
    """Idempotently append the rows whose key is not yet in the given dump date partitions."""
    warehouse.append(
        table, subtract_rows(df, warehouse.read(table, dump_dates).select(*table.key))
    )
