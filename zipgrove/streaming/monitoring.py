"""Loader monitoring: hourly volume, arrival delay and load sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zipgrove.codes import ZIP
from zipgrove.functions.dates import HOUR_MICROS, MINUTE_MICROS, floor_time, utc_date
from zipgrove.operators.aggregates import count_rows
from zipgrove.sources.warehouse import Warehouse
from zipgrove.streaming.feeds import for_each_batch
from zipgrove.tables import Table

# An inactivity gap longer than this ends a load session.
SESSION_GAP_MICROS = 30 * MINUTE_MICROS

# Both tables are partitioned by UTC day, so a micro-batch rewrites only the days it has rows for.
HOURLY_LOAD = Table(
    "hourly_load",
    "region bigint, hour_start timestamp, deliveries bigint, zip_rows bigint, late_rows bigint, "
    "max_delay_days bigint, day string",
    partition="day",
    key=("region", "hour_start"),
)
LOAD_SLOTS = Table(
    "load_slots",
    "region bigint, slot_start timestamp, first_at timestamp, last_at timestamp, "
    "deliveries bigint, oldest_dump date, newest_dump date, day string",
    partition="day",
    key=("region", "slot_start"),
)


def track_hourly_load(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain HOURLY_LOAD. A row is late if it arrives after the UTC day of its dump."""
    delay_days = F.datediff(utc_date(F.col("received_at")), "dump_date")
    agg_exprs = [
        count_rows("deliveries"),
        F.count_if(F.col("typeid") == ZIP).alias("zip_rows"),
        F.count_if(delay_days > 0).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    ]
    return _upsert_windowed_totals(
        deliveries, HOUR_MICROS, agg_exprs, warehouse, HOURLY_LOAD
    )


def track_load_slots(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain LOAD_SLOTS, from which `sessionize_load_slots` derives load sessions.

    A slot is a tumbling window as long as the session gap, so its deliveries all belong to one
    session. Unlike a session window, this never shuffles all of a region's deliveries to one task.
    """
    agg_exprs = [
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count_rows("deliveries"),
        F.min("dump_date").alias("oldest_dump"),
        F.max("dump_date").alias("newest_dump"),
    ]
    return _upsert_windowed_totals(
        deliveries, SESSION_GAP_MICROS, agg_exprs, warehouse, LOAD_SLOTS
    )


def sessionize_load_slots(slots: DataFrame) -> DataFrame:
    """Group each region's slots into sessions, with their time range and delivery count."""
    # A region has at most 48 slots a day, which bounds the size of each window partition.
    region_window = Window.partitionBy("region").orderBy("slot_start")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(region_window)
    )
    return (
        slots.withColumn("after_pause", gap_micros > SESSION_GAP_MICROS)
        .withColumn("run", F.count_if("after_pause").over(region_window))
        .groupBy("region", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("deliveries").alias("deliveries"),
            F.min("oldest_dump").alias("oldest_dump"),
            F.max("newest_dump").alias("newest_dump"),
        )
        .drop("run")
    )


def _upsert_windowed_totals(
    deliveries: DataFrame,
    micros: int,
    agg_exprs: list[Column],
    warehouse: Warehouse,
    table: Table,
) -> DataStreamWriter:
    """Aggregate by region and tumbling window, and upsert the changed totals into `table`."""
    window_start_col = table.key[-1]
    totals = (
        deliveries.groupBy(
            "region", floor_time(F.col("received_at"), micros).alias(window_start_col)
        )
        .agg(*agg_exprs)
        .withColumn("day", utc_date(F.col(window_start_col)).cast("string"))
    )
    return for_each_batch(
        totals,
        warehouse,
        table.name,
        lambda batch_df, _: warehouse.merge(table, batch_df),
    )
