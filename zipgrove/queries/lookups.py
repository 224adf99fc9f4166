"""Lookup queries for objects, their ancestors and their codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipgrove.jobs.lineage import trace_lineages
from zipgrove.operators.joins import semi_join_objects
from zipgrove.operators.ordering import preview
from zipgrove.plans import lookups, suggestions
from zipgrove.plans.matching import match_addresses
from zipgrove.queries.snapshot import REPORTING_DATE, open_snapshot
from zipgrove.registry import Registry
from zipgrove.tables import ADM_HIERARCHY_DELTA, TYPED_ADDRESSES

PREVIEW_ROWS = 50


def object_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return all current and historical ancestor chains for objects in the hierarchy delta.

    Objects with a chain that exceeds the depth limit are reported. For a single object,
    use `trace_lineage`.
    """
    registry, warehouse = open_snapshot(spark, folder)
    return trace_lineages(registry, warehouse, registry.read(ADM_HIERARCHY_DELTA))


def object_edge_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return all current and historical administrative edges for objects in the hierarchy delta.

    For a single object or a range of object IDs, use `filters.lookup_object`.
    """
    registry = Registry.from_parquet(spark, folder)
    return semi_join_objects(registry.adm_hierarchy, registry.read(ADM_HIERARCHY_DELTA))


def object_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return OKATO and KLADR codes for active regions, municipalities, cities and settlements."""
    return lookups.object_codes(Registry.from_parquet(spark, folder), REPORTING_DATE)


def object_codes_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first `PREVIEW_ROWS` rows of `object_codes` in deterministic order."""
    return preview(object_codes(spark, folder).drop("region", "objectid"), PREVIEW_ROWS)


def house_attributes_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per active house with its zip code, classifier codes and cadastral number."""
    return lookups.get_house_attributes(
        Registry.from_parquet(spark, folder), REPORTING_DATE
    )


def match_free_text_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best-matching house and its zip code for each free-text address."""
    registry = Registry.from_parquet(spark, folder)
    return match_addresses(registry.read(TYPED_ADDRESSES), registry, REPORTING_DATE)


def street_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten street suggestions by house count per locality and word prefix."""
    return suggestions.build_street_suggestions(Registry.from_parquet(spark, folder))
