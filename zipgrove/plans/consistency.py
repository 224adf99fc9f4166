"""Data quality checks for inconsistencies and duplicates in the registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, OKTMO, PARENT_KEY, STREET
from zipgrove.functions.text import fold_name, fold_number
from zipgrove.operators.aggregates import (
    count_rows,
    get_current_rows,
    select_distinct_keys,
    pivot_params,
)
from zipgrove.operators.filters import filter_active, filter_by_levels, region_first
from zipgrove.operators.hierarchy import get_parent_links
from zipgrove.operators.joins import join_skewed_lookup, join_objects, semi_join_objects
from zipgrove.operators.similarity import find_similar_pairs
from zipgrove.plans.zips import get_non_null_zips
from zipgrove.registry import Registry
from zipgrove.staging import stage

# Length of the oktmo prefix that identifies the municipality; the rest identifies a locality in it.
MUNICIPALITY_CODE_LENGTH = 8


def hierarchy_disagreements(registry: Registry) -> DataFrame:
    """Find active houses that lack a current edge in either hierarchy or whose parents differ."""

    def get_current_edges(hierarchy: DataFrame, alias: str) -> DataFrame:
        edges = get_current_rows(hierarchy, "parentobjid")
        return edges.select(*OBJECT_KEY, F.struct("parentobjid").alias(alias))

    houses = select_distinct_keys(filter_active(registry.houses), OBJECT_KEY)
    houses = join_objects(
        houses, get_current_edges(registry.adm_hierarchy, "adm"), "left"
    )
    houses = join_objects(
        houses, get_current_edges(registry.mun_hierarchy, "mun"), "left"
    )
    adm, mun = F.col("adm"), F.col("mun")
    problem = (
        F.when(adm.isNull() & mun.isNull(), "neither")
        .when(mun.isNull(), "adm_only")
        .when(adm.isNull(), "mun_only")
        .when(~adm.parentobjid.eqNullSafe(mun.parentobjid), "different")
    )
    return houses.select(
        "region",
        "objectid",
        adm.parentobjid.alias("adm_parent"),
        mun.parentobjid.alias("mun_parent"),
        problem.alias("problem"),
    ).dropna(subset="problem")


def oktmo_mismatches(registry: Registry, day: date) -> DataFrame:
    """Find houses whose oktmo attribute differs from the oktmo on their current municipal edge."""
    params = pivot_params(registry.houses_params, day, {"param_oktmo": OKTMO})
    edges = get_current_rows(registry.mun_hierarchy, "parentobjid", "oktmo")
    param_oktmo = F.col("param_oktmo")
    edge_oktmo = F.col("oktmo")
    municipality = F.left(param_oktmo, F.lit(MUNICIPALITY_CODE_LENGTH))
    same_municipality = (
        F.length(municipality) == MUNICIPALITY_CODE_LENGTH
    ) & edge_oktmo.startswith(municipality)
    return (
        join_objects(params, edges)
        .filter(param_oktmo != edge_oktmo)
        .select(
            "region",
            "objectid",
            "parentobjid",
            param_oktmo,
            edge_oktmo.alias("edge_oktmo"),
            same_municipality.alias("same_municipality"),
        )
    )


def declared_zip_check(registry: Registry, day: date) -> DataFrame:
    """For each address object with a declared zip, count the direct child houses that match it."""
    declared_zips = get_non_null_zips(registry.addr_obj_params, day)
    declared_zips = declared_zips.withColumnRenamed("zip_code", "declared_zip")
    links = get_parent_links(filter_active(registry.adm_hierarchy))
    counts_by_zip = (
        join_objects(links, get_non_null_zips(registry.houses_params, day))
        .groupBy("region", F.col("parentobjid").alias("objectid"), "zip_code")
        .agg(count_rows("houses"))
    )
    house_count = F.coalesce("houses", F.lit(0))
    match_count = F.when(
        F.col("zip_code") == F.col("declared_zip"), house_count
    ).otherwise(0)
    return (
        join_objects(declared_zips, counts_by_zip, "left")
        .groupBy(*OBJECT_KEY, "declared_zip")
        .agg(
            F.sum(house_count).alias("house_count"),
            F.sum(match_count).alias("agreeing"),
            F.min("zip_code").alias("min_house_zip"),
        )
        .transform(region_first)
    )


def duplicate_addresses(registry: Registry) -> DataFrame:
    """Find active houses with the same parent, numbers and types, ignoring case and spaces.

    Each duplicate group is identified by its first_objectid, which avoids a pairwise self-join.
    """
    number_columns = ["housenum", "addnum1", "addnum2"]
    type_columns = ["housetype", "addtype1", "addtype2"]
    address = F.struct(
        *[fold_number(name).alias(name) for name in number_columns], *type_columns
    )
    houses = get_current_rows(registry.houses, *number_columns, *type_columns).filter(
        fold_number("housenum") != ""
    )
    edges = get_current_rows(registry.mun_hierarchy, "parentobjid").dropna(
        subset="parentobjid"
    )
    addresses = stage(
        join_objects(houses, edges).select(*edges.columns, address.alias("address"))
    )
    duplicate_groups = (
        addresses.groupBy(*PARENT_KEY, "address")
        .agg(F.min("objectid").alias("first_objectid"), count_rows("group_size"))
        .filter(F.col("group_size") > 1)
    )
    duplicates = join_skewed_lookup(
        addresses, duplicate_groups, [*PARENT_KEY, "address"]
    )
    return duplicates.select(
        "region", "objectid", "parentobjid", "first_objectid", "group_size"
    )


def get_normalized_street_names(objects: DataFrame) -> DataFrame:
    """Return the normalized, non-empty `name` of each object that is currently a street."""
    streets = filter_by_levels(get_current_rows(objects, "level", "name"), [STREET])
    return streets.select(*OBJECT_KEY, fold_name("name").alias("name")).filter(
        F.col("name") != ""
    )


def similar_street_names(registry: Registry, max_edits: int = 2) -> DataFrame:
    """Find likely typos: pairs of street names under one parent, at most `max_edits` apart."""
    streets = get_normalized_street_names(registry.addressobjects)
    edges = get_current_rows(registry.adm_hierarchy, "parentobjid")
    streets_with_parents = join_objects(
        streets, semi_join_objects(edges, registry.addressobjects)
    )
    names = stage(
        streets_with_parents.select(*PARENT_KEY, F.col("name").alias("text"))
        .dropna()
        .distinct()
    )
    return (
        find_similar_pairs(names, names, PARENT_KEY, max_edits)
        .filter(F.col("left_text") < F.col("right_text"))
        .select(
            "region",
            "parentobjid",
            F.col("left_text").alias("name_a"),
            F.col("right_text").alias("name_b"),
            F.col("distance").cast("bigint"),
        )
    )
