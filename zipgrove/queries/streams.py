"""Replay a snapshot's deliveries and dumps through the streaming jobs.

The input is written in a few batches, in its original arrival order. After each batch, the job
resumes from its checkpoint, processes the available data, and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zipgrove import tables
from zipgrove.operators.aggregates import count_rows, union_with_label
from zipgrove.queries.snapshot import POST_DELTA_DATE, open_snapshot
from zipgrove.registry import Registry
from zipgrove.session import many_files
from zipgrove.sources.dump_writer import unpack_files
from zipgrove.staging import create_scratch_folder
from zipgrove.streaming import deliveries, monitoring, zips
from zipgrove.streaming.dumps import watch_dumps
from zipgrove.streaming.feeds import drain, split_by_arrival_order, read_deliveries
from zipgrove.tables import (
    ADM_HIERARCHY,
    ADM_HIERARCHY_DELTA,
    HOUSES_PARAMS,
    HOUSES_PARAMS_DELTA,
)

NUM_REPLAY_BATCHES = 3


def stream_dump_import(spark: SparkSession, folder: str) -> DataFrame:
    """Merge dump files into their tables on arrival and return row counts per table and region."""
    registry, warehouse = open_snapshot(spark, folder)
    landing_dir = create_scratch_folder(spark)
    writer = watch_dumps(landing_dir, warehouse)
    for batch_df in split_by_arrival_order(
        registry.read(tables.DUMP_FILES), NUM_REPLAY_BATCHES
    ):
        unpack_files(batch_df, landing_dir)
        with many_files(spark):
            drain(writer)
    columns = ["region", "from_delta", "updatedate"]
    stored_dfs = {
        table.name: warehouse.read(table).select(columns)
        for table in tables.REGIONAL_TABLES
    }
    return (
        union_with_label(stored_dfs)
        .groupBy("table_name", "region")
        .agg(
            count_rows("rows_stored"),
            F.count_if("from_delta").alias("rows_from_deltas"),
            F.max("updatedate").alias("last_update"),
        )
    )


def stream_upsert_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert changes into the administrative hierarchy and return it with their dump dates."""
    registry, warehouse = open_snapshot(spark, folder)
    warehouse.append(ADM_HIERARCHY, registry.adm_hierarchy.distinct())
    _replay_delivery_logs(
        registry,
        lambda edges_df: deliveries.upsert_deliveries(
            edges_df, ADM_HIERARCHY, warehouse
        ),
        [ADM_HIERARCHY_DELTA],
    )
    return warehouse.read(ADM_HIERARCHY).drop("delivery_id")


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate delivered house attribute records, no matter how late the duplicates arrive."""
    registry, warehouse = open_snapshot(spark, folder)
    _replay_delivery_logs(
        registry,
        lambda params_df: deliveries.deduplicate_deliveries(
            params_df, HOUSES_PARAMS, warehouse
        ),
    )
    return warehouse.read(deliveries.get_deduplicated_table(HOUSES_PARAMS))


def stream_edge_zip_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join delivered edges to zip codes received for the same house within two days."""
    registry, warehouse = open_snapshot(spark, folder)
    _replay_delivery_logs(
        registry,
        lambda edges_df, params_df: deliveries.match_edges_with_zips(
            edges_df, params_df, warehouse
        ),
        [ADM_HIERARCHY_DELTA, HOUSES_PARAMS_DELTA],
    )
    return warehouse.read(deliveries.EDGE_ZIP_PAIRS)


def stream_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and late house attribute deliveries per region and hour."""
    registry, warehouse = open_snapshot(spark, folder)
    _replay_delivery_logs(
        registry, lambda params_df: monitoring.track_hourly_load(params_df, warehouse)
    )
    return warehouse.read(monitoring.HOURLY_LOAD).drop("day")


def stream_load_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each region's deliveries, starting a new session after a gap over 30 minutes."""
    registry, warehouse = open_snapshot(spark, folder)
    _replay_delivery_logs(
        registry, lambda params_df: monitoring.track_load_slots(params_df, warehouse)
    )
    return monitoring.sessionize_load_slots(warehouse.read(monitoring.LOAD_SLOTS))


def stream_zip_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the houses whose zip code was added, changed or removed by the deliveries."""
    registry, warehouse = open_snapshot(spark, folder)
    _replay_delivery_logs(
        registry,
        lambda params_df: zips.track_zip_changes(
            params_df, registry, warehouse, POST_DELTA_DATE
        ),
    )
    return warehouse.read(zips.ZIP_CHANGES)


def stream_settlement_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each settlement's zip code, updated incrementally as house zip codes change."""
    registry, warehouse = open_snapshot(spark, folder)
    _replay_delivery_logs(
        registry,
        lambda params_df: zips.track_settlement_zips(
            params_df, registry, warehouse, POST_DELTA_DATE
        ),
    )
    return warehouse.read(zips.LIVE_SETTLEMENT_ZIPS)


def _replay_delivery_logs(
    registry: Registry,
    build_writer: Callable[..., DataStreamWriter],
    log_tables: Sequence[tables.Table] = (HOUSES_PARAMS_DELTA,),
) -> None:
    """Write delivery logs to landing directories in batches, running the stream after each one."""
    landing_dirs = [
        create_scratch_folder(registry.read(table).sparkSession) for table in log_tables
    ]
    writer = build_writer(*map(read_deliveries, landing_dirs, log_tables))
    for batch_dfs in zip(
        *[
            split_by_arrival_order(registry.read(table), NUM_REPLAY_BATCHES)
            for table in log_tables
        ],
        strict=True,
    ):
        for batch_df, landing_dir in zip(batch_dfs, landing_dirs, strict=True):
            batch_df.write.parquet(str(landing_dir), mode="append")
        drain(writer)
