"""Materialized summary tables that let downstream queries avoid rescanning the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zipgrove.plans.estimates import edit_sketches
from zipgrove.plans.trees import hierarchy_closure
from zipgrove.registry import Registry
from zipgrove.sources.warehouse import Warehouse
from zipgrove.staging import scratch_scope
from zipgrove.tables import Table

HIERARCHY_CLOSURE = Table(
    "hierarchy_closure",
    "region bigint, objectid bigint, ancestor_objectid bigint, distance bigint",
)
EDIT_SKETCHES = Table(
    "edit_sketches",
    "region bigint, edit_year bigint, row_count bigint, houses binary",
    None,
)


@scratch_scope()
def store_hierarchy_closure(registry: Registry, warehouse: Warehouse) -> DataFrame:
    """Store the closure table that pairs each object with its administrative ancestors."""
    return warehouse.replace(
        HIERARCHY_CLOSURE, hierarchy_closure(registry.adm_hierarchy)
    )


def store_edit_sketches(registry: Registry, warehouse: Warehouse) -> DataFrame:
    """Store one mergeable sketch of the edited houses per region and year."""
    return warehouse.replace(EDIT_SKETCHES, edit_sketches(registry.houses_params))
