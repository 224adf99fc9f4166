"""Queries for the change history of zip codes, names and houses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipgrove.plans import history
from zipgrove.queries.snapshot import HISTORICAL_DATE, REPORTING_DATE
from zipgrove.registry import Registry


def zip_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Count houses per zip code change since the historical date, for remapping old lists."""
    params_df = Registry.from_parquet(spark, folder).houses_params
    return history.zip_migrations(params_df, HISTORICAL_DATE, REPORTING_DATE)


def house_zip_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each house's zip code history as contiguous validity periods."""
    return history.house_zip_periods(Registry.from_parquet(spark, folder).houses_params)


def house_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each house's street name and zip code for each validity period."""
    return history.house_address_history(Registry.from_parquet(spark, folder))


def object_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Return every street or settlement rename, with the object's current name."""
    return history.object_renames(Registry.from_parquet(spark, folder).addressobjects)


def house_stock_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count houses added and removed per region and month, with the running total."""
    return history.house_stock_by_month(Registry.from_parquet(spark, folder).houses)


def version_chain_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each active house version back to the earliest recorded version in its chain."""
    return history.version_chain_origins(Registry.from_parquet(spark, folder).houses)
