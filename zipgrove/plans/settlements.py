"""Settlement zips derived from house zips.

The registry stores zips only for houses. A settlement's zip is that of its main post office, which
has the lowest number, so it is computed as the minimum zip across its descendant houses.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove import codes
from zipgrove.codes import OBJECT_KEY, SETTLEMENT_LEVELS
from zipgrove.functions.dates import is_valid_on
from zipgrove.functions.guids import canonical_uuid
from zipgrove.functions.text import is_well_formed_zip
from zipgrove.operators.aggregates import (
    count_rows,
    get_current_rows,
    top_row_by_group,
    pivot_params,
)
from zipgrove.operators.filters import (
    filter_active,
    filter_by_levels,
    filter_by_param_types,
    region_first,
)
from zipgrove.operators.hierarchy import Tree, count_descendant_houses
from zipgrove.operators.joins import join_skewed_lookup, join_objects, semi_join_objects
from zipgrove.operators.updates import update_from
from zipgrove.plans.zips import get_non_null_zips, get_min_zips, zip_rows
from zipgrove.registry import Registry

CLASSIFIER_CODES = {"okato": codes.OKATO, "kladr": codes.KLADR, "oktmo": codes.OKTMO}


def build_administrative_tree(registry: Registry) -> Tree:
    return Tree.active(registry.adm_hierarchy, registry.addressobjects)


def get_latest_name_rows(
    objects: DataFrame, levels: Iterable[int] = SETTLEMENT_LEVELS
) -> DataFrame:
    """Return the row with the highest id for each object, among its rows at `levels`."""
    columns = ["id", "typename", "name", "level", "objectguid"]
    name_rows = filter_by_levels(objects, levels).select(*OBJECT_KEY, *columns)
    return top_row_by_group(name_rows, OBJECT_KEY, ["id"])


def roll_up_zips(
    zips: DataFrame, tree: Tree, levels: Iterable[int] = SETTLEMENT_LEVELS
) -> DataFrame:
    """Roll house zips up the tree, returning the name and minimum zip of each ancestor at `levels`.

    `zips` has one row per house: region, objectid and zip_code.
    """
    rolled_up = join_objects(
        tree.propagate_up(zips), get_latest_name_rows(tree.objects, levels)
    )
    return rolled_up.select(
        "region", "zip_code", "typename", "name", "level", "objectid"
    )


def settlement_zips(registry: Registry, day: date) -> DataFrame:
    """Return the zip on `day` of each region, district, city and settlement in the current tree."""
    return roll_up_zips(
        get_min_zips(registry.houses_params, day), build_administrative_tree(registry)
    )


def locality_zips(registry: Registry, day: date) -> DataFrame:
    """Return level 6 settlement zips, without propagating through cities or higher levels."""
    tree = build_administrative_tree(registry).only_through(F.col("level") > codes.CITY)
    return roll_up_zips(
        get_min_zips(registry.houses_params, day), tree, [codes.SETTLEMENT]
    )


def compute_municipal_zips(registry: Registry, day: date) -> DataFrame:
    """Compute `settlement_zips` over the municipal tree, adding each current edge's oktmo."""
    tree = Tree.active(registry.mun_hierarchy, registry.addressobjects)
    zips = roll_up_zips(get_min_zips(registry.houses_params, day), tree)
    edges = get_current_rows(registry.mun_hierarchy, "oktmo")
    edges = semi_join_objects(edges, filter_by_levels(tree.objects, SETTLEMENT_LEVELS))
    return join_objects(zips, edges).select(*zips.columns, "oktmo")


def compute_settlement_zips_as_of(registry: Registry, day: date) -> DataFrame:
    """Compute `settlement_zips` with the tree and names as of `day` instead of the current ones."""
    tree = Tree.on_day(registry.adm_hierarchy, registry.addressobjects, day)
    return roll_up_zips(get_min_zips(registry.houses_params, day), tree)


def compute_settlement_zip_history(
    registry: Registry, days: Sequence[date]
) -> DataFrame:
    """Return each settlement's zip on each of `days` (as_of), using the current tree.

    Days are pivoted into columns so that they share one scan and one tree traversal. Each zip is
    wrapped in a struct that distinguishes a null zip from an absent one and sorts nulls last.
    """
    zip_struct = F.struct(
        F.col("value").isNull().alias("is_null"), F.col("value").alias("zip_code")
    )
    min_zip_by_day = {
        str(day): F.min(F.when(is_valid_on(day), zip_struct)) for day in days
    }
    zips = (
        filter_by_param_types(registry.houses_params, [codes.ZIP])
        .filter((F.col("startdate") <= max(days)) & (F.col("enddate") >= min(days)))
        .groupBy(*OBJECT_KEY)
        .agg(*[min_zip.alias(name) for name, min_zip in min_zip_by_day.items()])
    )
    tree = build_administrative_tree(registry)
    return (
        semi_join_objects(
            tree.propagate_up(zips), filter_by_levels(tree.objects, SETTLEMENT_LEVELS)
        )
        .unpivot(OBJECT_KEY, list(min_zip_by_day), "day", "received")
        .filter(F.col("received").isNotNull())
        .select(
            F.col("day").cast("date").alias("as_of"),
            "region",
            "objectid",
            "received.zip_code",
        )
    )


def settlement_zip_origins(registry: Registry, day: date) -> DataFrame:
    """Return the source house of each settlement's zip, breaking ties by lowest objectid.

    A single malformed value can become the zip of a whole region. This identifies the house to
    correct, and reports well_formed_zip, the result if only six-digit zips were considered.
    """
    zip_code = F.col("zip_code")
    zips = zip_rows(registry.houses_params, day).filter(zip_code.isNotNull())
    per_house = zips.groupBy(*OBJECT_KEY).agg(
        F.min(F.struct(zip_code, F.col("objectid").alias("house_objectid"))).alias(
            "origin"
        ),
        F.min(F.when(is_well_formed_zip(zip_code), zip_code)).alias("well_formed_zip"),
    )
    tree = build_administrative_tree(registry)
    settlements = filter_by_levels(tree.objects, SETTLEMENT_LEVELS)
    per_settlement = semi_join_objects(
        tree.propagate_up(per_house), settlements.hint("merge")
    )
    return per_settlement.select("region", "objectid", "origin.*", "well_formed_zip")


def _count_houses_by_ancestor(
    registry: Registry, day: date, levels: Iterable[int]
) -> DataFrame:
    tree = build_administrative_tree(registry)
    ancestors = tree.ancestry(filter_by_levels(tree.objects, levels))
    return count_descendant_houses(
        get_non_null_zips(registry.houses_params, day), tree.links, ancestors
    )


def profile_settlement_zips(registry: Registry, day: date) -> DataFrame:
    """Return each settlement's house and zip counts, and its min, max and most common zip."""
    most_common_first = F.struct(-F.col("house_count"), "zip_code")
    return (
        _count_houses_by_ancestor(registry, day, SETTLEMENT_LEVELS)
        .groupBy(*OBJECT_KEY)
        .agg(
            F.sum("house_count").alias("house_count"),
            count_rows("zip_count"),
            F.min("zip_code").alias("min_zip"),
            F.max("zip_code").alias("max_zip"),
            F.min_by("zip_code", most_common_first).alias("top_zip"),
            (F.max("house_count") / F.sum("house_count")).alias("top_share"),
        )
        .transform(region_first)
    )


def map_zips_to_settlements(registry: Registry, day: date) -> DataFrame:
    """Map each zip to the city or settlement with the most houses in that zip.

    place_count is the number of cities and settlements that share the zip.
    """
    levels = [codes.CITY, codes.SETTLEMENT]
    top_settlements = (
        _count_houses_by_ancestor(registry, day, levels)
        .groupBy("region", "zip_code")
        .agg(
            F.min_by("objectid", F.struct(-F.col("house_count"), "objectid")).alias(
                "objectid"
            ),
            F.max("house_count").alias("house_count"),
            count_rows("place_count"),
        )
    )
    names = get_latest_name_rows(filter_active(registry.addressobjects), levels)
    return join_skewed_lookup(top_settlements, names, OBJECT_KEY).select(
        "region",
        "zip_code",
        "objectid",
        "typename",
        "name",
        "house_count",
        "place_count",
    )


def attach_guid(settlements: DataFrame, registry: Registry) -> DataFrame:
    """Set objectguid from each settlement's latest active row: canonical, or null if malformed."""
    guids = get_latest_name_rows(filter_active(registry.addressobjects)).select(
        *OBJECT_KEY, canonical_uuid(F.col("objectguid")).alias("objectguid")
    )
    return update_from(settlements, guids, OBJECT_KEY)


def attach_codes(settlements: DataFrame, registry: Registry, day: date) -> DataFrame:
    """Set okato, kladr and oktmo to each settlement's codes as of `day`, or null where missing."""
    with_null_codes = settlements.withColumns(
        dict.fromkeys(CLASSIFIER_CODES, F.lit(None).cast("string"))
    )
    code_values = pivot_params(registry.addr_obj_params, day, CLASSIFIER_CODES)
    return update_from(with_null_codes, code_values, OBJECT_KEY)


def malformed_guids(settlements: DataFrame, registry: Registry) -> DataFrame:
    """Return the settlements whose GUID is non-null but can't be parsed."""
    guid = F.col("objectguid")
    name_rows = semi_join_objects(
        get_latest_name_rows(filter_active(registry.addressobjects)), settlements
    )
    return name_rows.filter(guid.isNotNull() & canonical_uuid(guid).isNull()).select(
        *OBJECT_KEY, guid
    )


def find_conflicting_names(registry: Registry) -> DataFrame:
    """Return settlements whose active rows differ in type, name or level, with a variant count."""
    return (
        filter_by_levels(filter_active(registry.addressobjects), SETTLEMENT_LEVELS)
        .groupBy(*OBJECT_KEY)
        .agg(F.count_distinct(F.struct("typename", "name", "level")).alias("variants"))
        .filter(F.col("variants") > 1)
    )


def compare_settlement_zips(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two results, returning old_zip, new_zip and status for each settlement in either one.

    `differs` is also true when only the name, type or level changed.
    """
    attributes = F.struct("zip_code", "typename", "name", "level")
    joined = join_objects(
        old.select(*OBJECT_KEY, attributes.alias("old")),
        new.select(*OBJECT_KEY, attributes.alias("new")),
        "full",
    )
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old.zip_code").eqNullSafe(F.col("new.zip_code")), "same")
        .otherwise("changed")
    )
    return joined.select(
        "region",
        "objectid",
        F.col("old.zip_code").alias("old_zip"),
        F.col("new.zip_code").alias("new_zip"),
        status.alias("status"),
        (~F.col("old").eqNullSafe(F.col("new"))).alias("differs"),
    )
