"""Queries for the house directory and the street and house lists derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipgrove.jobs import directories as jobs
from zipgrove.operators.aggregates import count_rows
from zipgrove.plans import directories as plans
from zipgrove.queries.snapshot import (
    POST_DELTA_DATE,
    FIRST_SHARD_REGIONS,
    REPORTING_DATE,
    open_snapshot,
)
from zipgrove.registry import Registry
from zipgrove.sources.warehouse import collect_partition_values
from zipgrove.staging import stage
from zipgrove.tables import HOUSES_PARAMS_DELTA


def house_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Write active houses with their zip code, municipal parent and type descriptions."""
    directory_df = jobs.store_house_directory(
        *open_snapshot(spark, folder), REPORTING_DATE
    )
    return directory_df.drop("city_name")


def house_directory_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Write the house directory, then enrich it with city names looked up by zip code."""
    registry, warehouse = open_snapshot(spark, folder)
    jobs.store_house_directory(registry, warehouse, REPORTING_DATE)
    return jobs.name_cities(jobs.store_city_list(registry, warehouse), warehouse)


def directory_region_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Build the directory in two region batches and return row counts per region.

    Only the first batch is enriched with city names.
    """
    registry, warehouse = open_snapshot(spark, folder)
    other_regions = [
        region
        for region in collect_partition_values(registry.houses)
        if region not in FIRST_SHARD_REGIONS
    ]
    for regions in (FIRST_SHARD_REGIONS, other_regions):
        jobs.store_house_directory(
            registry, warehouse, REPORTING_DATE, regions, append=True
        )
    directory_df = jobs.name_cities(
        plans.city_list(registry.city_indexes), warehouse, FIRST_SHARD_REGIONS
    )
    return directory_df.groupBy("region").agg(
        count_rows(), F.count("city_name").alias("rows_with_city")
    )


def street_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct streets and localities for each zip code, with the city name."""
    registry, warehouse = open_snapshot(spark, folder)
    return jobs.store_street_zips(*_build_streets_and_cities(registry), warehouse)


def street_zips_by_object(spark: SparkSession, folder: str) -> DataFrame:
    """Write the zip codes of each street or locality by object ID."""
    return jobs.store_street_zips_by_object(
        *open_snapshot(spark, folder), REPORTING_DATE
    )


def streets_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sorted, comma-separated list of street and locality names per zip code."""
    registry, warehouse = open_snapshot(spark, folder)
    streets_df, cities_df = _build_streets_and_cities(registry)
    return jobs.store_streets_by_zip(
        stage(plans.street_zips(streets_df, cities_df)), cities_df, warehouse
    )


def houses_by_street(spark: SparkSession, folder: str) -> DataFrame:
    """Write a comma-separated list of house labels per street and zip code."""
    registry, warehouse = open_snapshot(spark, folder)
    directory_df = stage(plans.house_directory(registry, REPORTING_DATE))
    return jobs.store_houses_by_street(
        directory_df, plans.city_list(registry.city_indexes), warehouse
    )


def rebuild_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all four directory tables in one restartable run and return their row counts."""
    counts_df = jobs.rebuild_directories(*open_snapshot(spark, folder), REPORTING_DATE)
    # Label each table with the name of the query that returns the same rows.
    return counts_df.replace(
        jobs.HOUSE_DIRECTORY.name, "house_directory_cities", "table_name"
    )


def refresh_house_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Write the directory, apply a month of deltas and return the added and removed rows."""
    registry, warehouse = open_snapshot(spark, folder)
    jobs.store_house_directory(registry, warehouse, REPORTING_DATE)
    deltas_df = registry.read(HOUSES_PARAMS_DELTA)
    return jobs.refresh_house_directory(
        registry, deltas_df, warehouse, REPORTING_DATE, POST_DELTA_DATE
    )


def house_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pre-update directory rows for houses affected by the deltas.

    To look up a single house, use `plans.lookup_house`.
    """
    registry = Registry.from_parquet(spark, folder)
    return plans.lookup_houses(
        registry, REPORTING_DATE, registry.read(HOUSES_PARAMS_DELTA)
    )


def house_number_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return odd and even house number ranges per street and zip, as in postal sorting tables."""
    registry = Registry.from_parquet(spark, folder)
    return plans.build_house_number_ranges(
        plans.house_directory(registry, REPORTING_DATE)
    )


def directory_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return active houses excluded from the directory, with the exclusion reason."""
    return plans.find_excluded_houses(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def city_lookup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return zip codes in use that do not resolve to exactly one city, with the reason."""
    return plans.find_city_lookup_gaps(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def _build_streets_and_cities(registry: Registry) -> tuple[DataFrame, DataFrame]:
    streets_df = plans.street_zips_by_object(registry, REPORTING_DATE)
    return streets_df, plans.city_list(registry.city_indexes)
