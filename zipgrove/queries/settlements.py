"""Queries for house zip codes and their rollup to settlements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zipgrove.jobs import settlements as jobs
from zipgrove.operators.updates import apply_deliveries
from zipgrove.plans import settlements as plans
from zipgrove.queries.snapshot import (
    POST_DELTA_DATE,
    HISTORICAL_DATE,
    REPORTING_DATE,
    open_snapshot,
)
from zipgrove.registry import Registry
from zipgrove.tables import ADM_HIERARCHY_DELTA, HOUSES_PARAMS_DELTA

YEAR_ENDS = [date(year, 12, 31) for year in range(2015, 2025)]


def house_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Write each house's zip code and zip code count as of the reporting date."""
    return jobs.store_house_zips(*open_snapshot(spark, folder), REPORTING_DATE)


def settlement_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the minimum house zip code for each region, district, city and settlement."""
    return jobs.store_settlement_zips(*open_snapshot(spark, folder), REPORTING_DATE)


def locality_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Write zip codes for level 6 settlements without traversing objects above that level."""
    return jobs.store_locality_zips(*open_snapshot(spark, folder), REPORTING_DATE)


def settlement_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write settlement zip codes, then enrich the table with GUIDs and classifier codes."""
    registry, warehouse = open_snapshot(spark, folder)
    jobs.store_settlement_zips(registry, warehouse, REPORTING_DATE)
    return jobs.add_settlement_codes(registry, warehouse, REPORTING_DATE)


def refresh_settlement_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Write settlement zip codes, apply a month of deltas and compare the old and new values."""
    registry, warehouse = open_snapshot(spark, folder)
    jobs.store_settlement_zips(registry, warehouse, REPORTING_DATE)
    updated_registry = registry.replacing(
        houses_params=apply_deliveries(
            registry.houses_params, registry.read(HOUSES_PARAMS_DELTA)
        ),
        adm_hierarchy=apply_deliveries(
            registry.adm_hierarchy, registry.read(ADM_HIERARCHY_DELTA)
        ),
    )
    return jobs.refresh_settlement_zips(updated_registry, warehouse, POST_DELTA_DATE)


def settlement_zips_municipal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the OKTMO code and minimum descendant zip code per municipal hierarchy object."""
    return plans.compute_municipal_zips(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def settlement_zips_past_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return settlement zip codes as of the historical date, using its names and hierarchy."""
    return plans.compute_settlement_zips_as_of(
        Registry.from_parquet(spark, folder), HISTORICAL_DATE
    )


def settlement_zips_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each settlement's zip code at each date in `YEAR_ENDS`, using the current hierarchy."""
    return plans.compute_settlement_zip_history(
        Registry.from_parquet(spark, folder), YEAR_ENDS
    )


def settlement_zip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each settlement's house and zip counts, with its minimum and most frequent zip."""
    return plans.profile_settlement_zips(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def settlement_zip_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source house of each settlement's zip, and the zip excluding malformed values."""
    return plans.settlement_zip_origins(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def zip_to_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a city lookup by mapping each zip code to the settlement with most of its houses."""
    return plans.map_zips_to_settlements(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )
