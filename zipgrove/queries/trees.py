"""Hierarchy queries: full addresses, ancestor lookups, cycle detection and postal zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipgrove.jobs.summaries import store_hierarchy_closure
from zipgrove.plans import trees
from zipgrove.queries.snapshot import REPORTING_DATE, open_snapshot
from zipgrove.registry import Registry


def hierarchy_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Store the hierarchy's transitive closure so that descendant lookups need no traversal."""
    return store_hierarchy_closure(*open_snapshot(spark, folder))


def full_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full address of each active house, from region to house number."""
    return trees.full_addresses(Registry.from_parquet(spark, folder))


def stored_path_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return hierarchy rows whose stored path differs from the path rebuilt from parent links."""
    return trees.stored_path_audit(Registry.from_parquet(spark, folder))


def hierarchy_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the objects that are part of a cycle in a hierarchy."""
    return trees.hierarchy_loops(Registry.from_parquet(spark, folder))


def blocked_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Count affected houses per inactive or missing ancestor that blocks zip code propagation."""
    return trees.blocked_houses(Registry.from_parquet(spark, folder), REPORTING_DATE)


def inherited_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each house's missing zip code, OKATO or OKTMO from the nearest ancestor that has one."""
    return trees.inherited_attributes(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def postal_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group the zip codes in use into zones: connected components linked by shared streets."""
    return trees.postal_zones(Registry.from_parquet(spark, folder), REPORTING_DATE)
