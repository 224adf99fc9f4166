"""Exact and approximate data profiling queries for the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipgrove.jobs.summaries import store_edit_sketches
from zipgrove.plans import estimates, profiles
from zipgrove.queries.snapshot import REPORTING_DATE, open_snapshot
from zipgrove.registry import Registry


def registry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, versions and objects per table and region, with totals, to validate a load."""
    return profiles.registry_summary(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def param_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sample zip, OKATO and KLADR code per attribute table and region."""
    return profiles.param_samples(Registry.from_parquet(spark, folder))


def house_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct house type code combinations per region and all `addtype2` values."""
    return profiles.house_type_profile(Registry.from_parquet(spark, folder).houses)


def top_street_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent street names in each region."""
    return profiles.get_top_street_names(
        Registry.from_parquet(spark, folder).addressobjects
    )


def approx_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct objects and values for each attribute type."""
    return estimates.profile_attributes(Registry.from_parquet(spark, folder))


def approx_changed_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Write sketches of the changed houses per region and year, then estimate totals from them."""
    return estimates.estimate_changed_houses(
        store_edit_sketches(*open_snapshot(spark, folder))
    )


def approx_street_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the house count per street in each region."""
    return estimates.estimate_street_size_quantiles(
        Registry.from_parquet(spark, folder)
    )


def frequent_param_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return house attribute values with a frequency of at least 1% within their type."""
    return estimates.find_frequent_values(
        Registry.from_parquet(spark, folder).houses_params
    )


def audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 1% random sample of each region's houses for manual zip code review."""
    params_df = Registry.from_parquet(spark, folder).houses_params
    return estimates.audit_sample(params_df, REPORTING_DATE, seed)
