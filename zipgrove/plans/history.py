"""Track changes to zips, names and the housing stock over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, ZIP
from zipgrove.functions.dates import is_valid_on
from zipgrove.operators.aggregates import (
    count_rows,
    get_current_rows,
    select_distinct_keys,
)
from zipgrove.operators.filters import (
    is_active,
    is_reference_set,
    filter_by_param_types,
    region_first,
)
from zipgrove.operators.graph import find_chain_ends
from zipgrove.operators.joins import join_skewed_lookup, join_objects, join_parent
from zipgrove.operators.ordering import SkewAwareWindow
from zipgrove.registry import Registry
from zipgrove.staging import stage


def zip_migrations(params: DataFrame, old_day: date, new_day: date) -> DataFrame:
    """Count the houses that changed from one zip to another between two dates.

    `share` is that count as a fraction of the old zip's houses that have a zip on both dates.
    """

    def get_zip_as_of(day: date) -> Column:
        return F.min(F.when(is_valid_on(day), F.col("value")))

    transitions = stage(
        filter_by_param_types(params, [ZIP])
        .filter(is_valid_on(old_day) | is_valid_on(new_day))
        .groupBy(*OBJECT_KEY)
        .agg(
            get_zip_as_of(old_day).alias("old_zip"),
            get_zip_as_of(new_day).alias("new_zip"),
        )
        .dropna()
        .groupBy("region", "old_zip", "new_zip")
        .agg(count_rows("house_count"))
    )
    totals = transitions.groupBy("region", "old_zip").agg(
        F.sum("house_count").alias("total")
    )
    migrations = transitions.filter(F.col("old_zip") != F.col("new_zip"))
    return join_skewed_lookup(migrations, totals, ["region", "old_zip"]).select(
        *transitions.columns, (F.col("house_count") / F.col("total")).alias("share")
    )


def house_zip_periods(params: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent validity intervals into continuous periods per house and zip.

    Rows are pre-aggregated to one per start date, which bounds the window partition size.
    """
    house_zip_key = [*OBJECT_KEY, "zip_code"]
    intervals = (
        filter_by_param_types(params, [ZIP])
        .filter(F.col("value").isNotNull() & (F.col("startdate") <= F.col("enddate")))
        .groupBy(*OBJECT_KEY, F.col("value").alias("zip_code"), "startdate")
        .agg(
            F.max("enddate").alias("enddate"), F.count_distinct("id").alias("versions")
        )
    )
    window = Window.partitionBy(*house_zip_key).orderBy("startdate")
    previous_max_end = F.max("enddate").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_gap", F.datediff("startdate", previous_max_end) > 1)
        .withColumn("period", F.count_if("after_gap").over(window))
        .groupBy(*house_zip_key, "period")
        .agg(
            F.min("startdate").alias("valid_from"),
            F.max("enddate").alias("valid_to"),
            F.sum("versions").alias("versions"),
        )
        .drop("period")
        .transform(region_first)
    )


def house_address_history(registry: Registry) -> DataFrame:
    """Return each period when a house's zip row, municipal edge and parent version overlap."""

    def select_versions(df: DataFrame, alias: str, *columns: Column | str) -> DataFrame:
        valid_df = df.filter(F.col("startdate") <= F.col("enddate"))
        period = F.struct("startdate", "enddate").alias(alias)
        version_id = F.col("id").alias(f"{alias}_id")
        return valid_df.select(*OBJECT_KEY, version_id, period, *columns).distinct()

    def intersect_periods(*periods: str) -> tuple[Column, Column]:
        starts = [f"{period}.startdate" for period in periods]
        ends = [f"{period}.enddate" for period in periods]
        return F.greatest(*starts), F.least(*ends)

    zips = select_versions(
        filter_by_param_types(registry.houses_params, [ZIP]), "param", "value"
    )
    edges = select_versions(registry.mun_hierarchy, "edge", "parentobjid")
    parents = select_versions(registry.addressobjects, "version", "typename", "name")
    zip_edge_from, zip_edge_to = intersect_periods("param", "edge")
    valid_from, valid_to = intersect_periods("param", "edge", "version")
    return (
        join_parent(
            join_objects(zips, edges).filter(zip_edge_from <= zip_edge_to), parents
        )
        .filter(valid_from <= valid_to)
        .select(
            "region",
            "param_id",
            "edge_id",
            "version_id",
            F.col("objectid").alias("h_objectid"),
            F.col("value").alias("zip_code"),
            F.col("parentobjid").alias("addr_objectid"),
            "typename",
            "name",
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
        )
    )


def object_renames(objects: DataFrame) -> DataFrame:
    """Return versions whose name or type differs from the previous one, with the current name."""
    window = SkewAwareWindow.measure(objects, OBJECT_KEY, ["startdate", "id"])
    versions = objects.select(
        *OBJECT_KEY, "id", "startdate", "typename", "name"
    ).distinct()
    label = F.struct("typename", "name")
    renamed = window.with_previous(versions, "old", label).filter(F.col("old") != label)
    current_names = get_current_rows(objects, "name").withColumnRenamed(
        "name", "current_name"
    )
    return join_skewed_lookup(renamed, current_names, OBJECT_KEY, "left").select(
        "region",
        "id",
        "objectid",
        F.col("startdate").alias("renamed_on"),
        F.col("old.typename").alias("old_typename"),
        F.col("old.name").alias("old_name"),
        F.col("typename").alias("new_typename"),
        F.col("name").alias("new_name"),
        "current_name",
    )


def house_stock_by_month(houses: DataFrame) -> DataFrame:
    """Count houses opened and closed per region and month, with the month-end running total.

    A house opens at its earliest start date. If no version is active, it closes at its latest
    end date.
    """
    opened_month = F.trunc(F.min("startdate"), "month")
    last_month = F.greatest(F.trunc(F.max("enddate"), "month"), opened_month)
    closed_month = F.when(F.count_if(is_active()) == 0, last_month)
    monthly_counts = (
        houses.dropna(subset=["startdate", "enddate"])
        .groupBy(*OBJECT_KEY)
        .agg(opened_month.alias("opened"), closed_month.alias("closed"))
        .unpivot("region", ["opened", "closed"], "event", "month_start")
        .dropna(subset="month_start")
        .groupBy("region", "month_start")
        .agg(
            *[
                F.count_if(F.col("event") == event).alias(event)
                for event in ("opened", "closed")
            ]
        )
    )
    # Each region has one row per month, which bounds the window partition size.
    cumulative_window = Window.partitionBy("region").orderBy("month_start")
    return monthly_counts.withColumn(
        "stock", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    )


def version_chain_origins(df: DataFrame) -> DataFrame:
    """Trace each active version back through previd to its object's earliest reachable version.

    `ending` is 'complete' if the chain ends at a version with no predecessor, 'broken' if the
    referenced predecessor is missing, and 'loop' if the chain contains a cycle.
    """
    node_key = [*OBJECT_KEY, "node"]
    versions = select_distinct_keys(
        df, [*OBJECT_KEY, "id", "previd", "startdate", "isactive"]
    )
    predecessors = df.select(
        *OBJECT_KEY, F.col("id").alias("previd"), F.col("id").alias("target")
    )
    predecessors = predecessors.filter(is_reference_set("previd")).distinct()
    links = join_skewed_lookup(versions, predecessors, ["previd", *OBJECT_KEY], "left")
    links = stage(links.withColumnRenamed("id", "node"))
    origins = links.select(
        *OBJECT_KEY, F.col("node").alias("last"), "previd", "startdate"
    )
    chains = find_chain_ends(links.select(*node_key, "target"), OBJECT_KEY)
    active_chains = chains.join(links.filter(is_active()), node_key, "left_semi")
    chain_status = (
        F.when(F.col("loops"), "loop")
        .when(is_reference_set("previd"), "broken")
        .otherwise("complete")
    )
    return join_skewed_lookup(active_chains, origins, [*OBJECT_KEY, "last"]).select(
        "region",
        F.col("node").alias("id"),
        "objectid",
        F.col("last").alias("origin_id"),
        F.col("startdate").alias("origin_startdate"),
        F.col("length").alias("versions"),
        chain_status.alias("ending"),
    )
