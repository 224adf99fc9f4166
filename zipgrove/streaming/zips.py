"""Incrementally maintained house and settlement zip results, driven by attribute deliveries.

The large attribute table is never modified. On its first start for a given day, a job snapshots
the registry data it needs, partitioned by region. Each micro-batch is then appended to a log, and
only the affected houses are recomputed. This handles retracted zips the same way as new ones and
makes batch processing idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zipgrove.codes import OBJECT_KEY, PARENT_KEY, SETTLEMENT_LEVELS, VERSION_KEY
from zipgrove.jobs.progress import JobCheckpoint
from zipgrove.operators.aggregates import select_distinct_keys
from zipgrove.operators.filters import filter_by_levels
from zipgrove.operators.hierarchy import ANCESTOR_KEY
from zipgrove.operators.joins import (
    join_objects,
    join_parent,
    semi_join_objects,
    semi_join,
)
from zipgrove.operators.updates import apply_deliveries
from zipgrove.plans.deltas import zip_changes
from zipgrove.plans.settlements import build_administrative_tree
from zipgrove.plans.zips import get_min_zips, filter_zip_params
from zipgrove.registry import Registry
from zipgrove.sources.warehouse import Warehouse, collect_partition_values
from zipgrove.staging import scratch_scope, stage
from zipgrove.streaming.feeds import for_each_batch
from zipgrove.tables import HOUSES_PARAMS, HOUSES_PARAMS_DELTA, Table

_KEY = tuple(OBJECT_KEY)
_OBJECT_DDL = "region bigint, objectid bigint"

ZIP_CHANGES = Table(
    "zip_changes", f"{_OBJECT_DDL}, old_zip string, new_zip string", key=_KEY
)
LIVE_SETTLEMENT_ZIPS = Table(
    "live_settlement_zips", f"{_OBJECT_DDL}, zip_code string", key=_KEY
)

# has_zip is true if a zip row exists, even if its value is null.
_HOUSE_PARENT_ZIPS = Table(
    "live_placed_zips",
    f"{_OBJECT_DDL}, parentobjid bigint, zip_code string, has_zip boolean",
    key=_KEY,
    order=("objectid",),
)
_SETTLEMENT_ANCESTORS = Table(
    "live_settlements_above", f"{_OBJECT_DDL}, ancestor_objectid bigint"
)


def track_zip_changes(
    deliveries: DataFrame, registry: Registry, warehouse: Warehouse, day: date
) -> DataStreamWriter:
    """Maintain ZIP_CHANGES, which lists houses whose zip as of `day` was changed by deliveries."""

    def initialize(params: DataFrame, delivery_log: DataFrame) -> None:
        warehouse.replace(ZIP_CHANGES, zip_changes(params, delivery_log, day))

    def update(houses: DataFrame, _: Sequence[int]) -> None:
        changes = houses.withColumnRenamed("zip_code", "new_zip")
        warehouse.merge(
            ZIP_CHANGES, changes, deleted=F.col("old_zip").eqNullSafe(F.col("new_zip"))
        )

    return _build_incremental_zip_job(
        deliveries, registry, warehouse, ZIP_CHANGES.name, day, initialize, update
    )


def track_settlement_zips(
    deliveries: DataFrame, registry: Registry, warehouse: Warehouse, day: date
) -> DataStreamWriter:
    """Maintain LIVE_SETTLEMENT_ZIPS, which holds each settlement's minimum zip as of `day`.

    The hierarchy is static, so it is traversed only once. Each micro-batch upserts the zips of its
    houses into the house-parent table, then recomputes the zips of their ancestor settlements.
    """

    def initialize(params: DataFrame, delivery_log: DataFrame) -> None:
        tree = build_administrative_tree(registry)
        ancestors = tree.ancestry(filter_by_levels(tree.objects, SETTLEMENT_LEVELS))
        ancestors = warehouse.replace(_SETTLEMENT_ANCESTORS, ancestors)
        zips = _get_min_zips(apply_deliveries(params, delivery_log), day)
        house_parent_zips = warehouse.replace(
            _HOUSE_PARENT_ZIPS, join_objects(tree.links, zips, "left")
        )
        warehouse.replace(
            LIVE_SETTLEMENT_ZIPS,
            _roll_up_zips(house_parent_zips, ancestors).filter("has_zip"),
        )

    def update(houses: DataFrame, regions: Sequence[int]) -> None:
        links = warehouse.read(_HOUSE_PARENT_ZIPS, regions).select(
            *OBJECT_KEY, "parentobjid"
        )
        updated_houses = stage(join_objects(links, houses))
        warehouse.merge(_HOUSE_PARENT_ZIPS, updated_houses)
        ancestors = warehouse.read(_SETTLEMENT_ANCESTORS, regions)
        affected_ancestors = semi_join(
            ancestors, join_parent(updated_houses, ancestors), ANCESTOR_KEY
        )
        settlements = stage(
            _roll_up_zips(
                warehouse.read(_HOUSE_PARENT_ZIPS, regions), affected_ancestors
            )
        )
        warehouse.merge(LIVE_SETTLEMENT_ZIPS, settlements, deleted=F.isnull("has_zip"))

    name = LIVE_SETTLEMENT_ZIPS.name
    return _build_incremental_zip_job(
        deliveries, registry, warehouse, name, day, initialize, update
    )


def _get_min_zips(params: DataFrame, day: date) -> DataFrame:
    return get_min_zips(params, day).withColumn("has_zip", F.lit(True))


def _roll_up_zips(house_parent_zips: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Aggregate zip_code and has_zip per ancestor, shuffling only one row per street."""
    agg_exprs = F.min("zip_code").alias("zip_code"), F.max("has_zip").alias("has_zip")
    ancestor_zips = join_parent(
        house_parent_zips.groupBy(*PARENT_KEY).agg(*agg_exprs), ancestors
    )
    return ancestor_zips.groupBy(
        "region", F.col("ancestor_objectid").alias("objectid")
    ).agg(*agg_exprs)


def _build_incremental_zip_job(
    deliveries: DataFrame,
    registry: Registry,
    warehouse: Warehouse,
    name: str,
    day: date,
    initialize: Callable[[DataFrame, DataFrame], None],
    update: Callable[[DataFrame, Sequence[int]], None],
) -> DataStreamWriter:
    """Build a streaming job that maintains a result incrementally.

    `initialize` computes the full result from the zip snapshot and all deliveries logged so far.
    `update` receives a staged DataFrame of the houses affected by a micro-batch (with old_zip,
    zip_code and has_zip columns) and their regions.
    """
    snapshot_table = replace(HOUSES_PARAMS, name=f"{name}_zip_rows")
    log_table = replace(HOUSES_PARAMS_DELTA, name=f"{name}_deliveries")

    @scratch_scope()
    def bootstrap() -> None:
        params = warehouse.replace(
            snapshot_table, filter_zip_params(registry.houses_params, day).distinct()
        )
        initialize(params, warehouse.read(log_table))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        regions = collect_partition_values(batch_df)
        warehouse.append(log_table, batch_df)
        params = warehouse.read(snapshot_table, regions)
        delivery_log = warehouse.read(log_table, regions)

        # A delivery can reassign a zip row to another house, so all houses that ever had it are affected.
        zip_history = params.unionByName(
            filter_zip_params(delivery_log, day).select(params.columns)
        )
        affected_houses = stage(
            select_distinct_keys(
                semi_join(zip_history, batch_df, VERSION_KEY), OBJECT_KEY
            )
        )
        base_params = semi_join_objects(params, affected_houses)
        relevant_deliveries = semi_join(
            delivery_log, semi_join_objects(zip_history, affected_houses), VERSION_KEY
        )
        old_zips = get_min_zips(base_params, day).withColumnRenamed(
            "zip_code", "old_zip"
        )
        new_zips = _get_min_zips(
            apply_deliveries(base_params, relevant_deliveries), day
        )
        update(
            stage(
                join_objects(
                    join_objects(affected_houses, old_zips, "left"), new_zips, "left"
                )
            ),
            regions,
        )

    JobCheckpoint(warehouse, name, day).once("start", bootstrap)
    return for_each_batch(deliveries, warehouse, name, process_batch)
