"""Look up the hierarchy edges and ancestors of requested objects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zipgrove.jobs.findings import report_findings
from zipgrove.operators.joins import semi_join_objects
from zipgrove.plans.lookups import (
    lookup_lineage,
    get_object_lineage,
    unfinished_lineages,
)
from zipgrove.registry import Registry
from zipgrove.sources.warehouse import Warehouse
from zipgrove.tables import ADM_HIERARCHY, Table

UNFINISHED_LINEAGES = Table(
    "unfinished_lineages", "region bigint, start_objectid bigint", None
)
EDGE_LOOKUP = Table("object_edge_lookup", ADM_HIERARCHY.ddl, None)


def store_edges(
    registry: Registry, warehouse: Warehouse, requests: DataFrame
) -> DataFrame:
    """Store all current and historical administrative edges of the requested objects."""
    return warehouse.replace(
        EDGE_LOOKUP, semi_join_objects(registry.adm_hierarchy, requests)
    )


def trace_lineages(
    registry: Registry, warehouse: Warehouse, requests: DataFrame
) -> DataFrame:
    """Return the `get_object_lineage` result and report objects that exceed its depth limit."""
    return _report_unfinished_lineages(
        get_object_lineage(registry, requests), registry, warehouse
    )


def trace_lineage(
    registry: Registry, warehouse: Warehouse, region: int, objectid: int
) -> DataFrame:
    """Return the lineage of a single object. See `trace_lineages`."""
    lineage = lookup_lineage(registry, region, objectid)
    return _report_unfinished_lineages(
        lineage, registry.in_regions([region]), warehouse
    )


def _report_unfinished_lineages(
    lineage: DataFrame, registry: Registry, warehouse: Warehouse
) -> DataFrame:
    unfinished_df = unfinished_lineages(lineage, registry)
    report_findings(
        warehouse, UNFINISHED_LINEAGES, unfinished_df, "objects with endless chains"
    )
    return lineage
