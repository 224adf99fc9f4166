"""Incremental table updates: appends, upserts and per-region reloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, VERSION_KEY
from zipgrove.functions.dates import resolve_as_of_date
from zipgrove.operators.aggregates import count_rows
from zipgrove.operators.updates import get_latest_deliveries
from zipgrove.plans.zips import get_min_zips
from zipgrove.registry import Registry
from zipgrove.sources.warehouse import Warehouse
from zipgrove.staging import scratch_scope, stage
from zipgrove.tables import Table

DATED_HOUSE_ZIPS = Table(
    "dated_house_zips", "region bigint, objectid bigint, value string, as_of date"
)


def load_append(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Append rows to a regional table without deduplication and return per-region row counts.

    repeated_ids is the number of ids that have more than one row after the append.
    """
    counts_before = stage(
        warehouse.read(table).groupBy("region").agg(count_rows("rows_before"))
    )
    warehouse.append(table, df)
    counts_after = (
        warehouse.read(table)
        .groupBy(*VERSION_KEY)
        .agg(count_rows("copies"))
        .groupBy("region")
        .agg(
            F.sum("copies").alias("rows_after"),
            F.count_if(F.col("copies") > 1).alias("repeated_ids"),
        )
    )
    rows_appended = (F.col("rows_after") - F.col("rows_before")).alias("rows_appended")
    joined_df = counts_after.join(counts_before, "region", "left").fillna(0)
    return joined_df.select(
        "region", "rows_before", rows_appended, "rows_after", "repeated_ids"
    )


@scratch_scope()
def load_upsert(warehouse: Warehouse, table: Table, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest delivery for each key and return the updated table."""
    return warehouse.merge(table, stage(get_latest_deliveries(deliveries)))


def reload_house_zips(
    registry: Registry,
    warehouse: Warehouse,
    day: date | None = None,
    regions: Sequence[int] | None = None,
) -> DataFrame:
    """Overwrite the given regions with their house zips as of `day`, recording it in as_of."""
    day = resolve_as_of_date(day)
    zips = get_min_zips(registry.in_regions(regions).houses_params, day)
    dated_zips = zips.select(
        *OBJECT_KEY, F.col("zip_code").alias("value"), F.lit(day).alias("as_of")
    )
    return warehouse.replace(DATED_HOUSE_ZIPS, dated_zips, regions)
