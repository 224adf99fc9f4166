"""Integrity and consistency checks for the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipgrove.plans import consistency, integrity, suspects
from zipgrove.queries.snapshot import REPORTING_DATE
from zipgrove.registry import Registry


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return keys that violate the registry's uniqueness constraints."""
    return integrity.unique_key_violations(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def guid_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return GUIDs that are missing, malformed, duplicated or not in canonical form."""
    return integrity.guid_audit(Registry.from_parquet(spark, folder))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values that reference nonexistent objects or type codes."""
    return integrity.dangling_references(Registry.from_parquet(spark, folder))


def param_interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return house attribute validity intervals with overlaps, gaps or invalid bounds."""
    return integrity.param_interval_audit(
        Registry.from_parquet(spark, folder).houses_params
    )


def version_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return links between row versions that are broken or not reciprocal."""
    return integrity.version_chain_audit(Registry.from_parquet(spark, folder))


def code_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each region's zips and classifier codes by format validation result."""
    return integrity.code_format_audit(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def hierarchy_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return active houses whose administrative and municipal parents differ."""
    return consistency.hierarchy_disagreements(Registry.from_parquet(spark, folder))


def oktmo_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return houses whose OKTMO attribute differs from the OKTMO on their municipal edge."""
    return consistency.oktmo_mismatches(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def declared_zip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each street's declared zip with the zips of its houses."""
    return consistency.declared_zip_check(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def duplicate_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct active houses that are registered at the same address."""
    return consistency.duplicate_addresses(Registry.from_parquet(spark, folder))


def similar_street_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of street names under the same parent with an edit distance of 1 or 2."""
    return consistency.similar_street_names(Registry.from_parquet(spark, folder))


def suspect_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Return houses whose well-formed zip is an outlier for their street, ranked per region."""
    return suspects.suspect_zips(Registry.from_parquet(spark, folder), REPORTING_DATE)
