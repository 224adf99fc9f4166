"""Build the postal directory of houses with their zips and streets, and its derived listings."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, PARENT_KEY
from zipgrove.functions.text import (
    code_to_text,
    format_house_label,
    leading_number,
    squeeze_spaces,
    tidy_separators,
)
from zipgrove.operators.aggregates import (
    count_rows,
    select_distinct_keys,
    deduplicate_per_object,
    min_by_group,
    union_all,
)
from zipgrove.operators.filters import (
    filter_active,
    lookup_object,
    region_first,
    filter_by_objectids,
)
from zipgrove.operators.hierarchy import (
    collect_parent_ids,
    get_parent_links,
    select_parent_keys,
)
from zipgrove.operators.joins import (
    decode_types,
    join_objects,
    join_parent,
    lookup_scalar,
    semi_join_objects,
    resolve_unique_values,
)
from zipgrove.operators.ordering import SkewAwareWindow, ordered_string_agg
from zipgrove.operators.updates import update_where
from zipgrove.plans.zips import zip_rows
from zipgrove.registry import Registry
from zipgrove.staging import stage

# The columns that make up a house label, in display order.
HOUSE_COLUMNS = ["housenum", "housetype", "addtype1", "addnum1", "addtype2", "addnum2"]
STREET_COLUMNS = ["region", "level", "zip_code", "typename", "name"]
DIRECTORY_COLUMNS = (
    "region h_objectid addr_objectid level zip_code typename name "
    "housetype housenum addtype1 addnum1 addtype2 addnum2"
).split()

# Filters any table with an objectid column to the requested objects.
RowFilter = Callable[[DataFrame], DataFrame]


def house_directory(registry: Registry, day: date) -> DataFrame:
    """Return each active house with its zip on `day`, municipal parent and decoded type names.

    Rows are distinct, and a house with multiple zips or parents has a row for each. A house is
    excluded if it has no zip row, or no parent with both an active edge and an active row.
    """
    return _build_directory(registry, day, _no_filter, _no_filter)


def lookup_houses(registry: Registry, day: date, requests: DataFrame) -> DataFrame:
    """Return the directory rows for the houses in `requests`, matched on region and objectid."""
    house_keys = stage(select_distinct_keys(requests, OBJECT_KEY))
    edges = join_objects(filter_active(registry.mun_hierarchy), house_keys, "left_semi")
    parent_keys = stage(select_parent_keys(edges).distinct())
    return _build_directory(
        registry,
        day,
        lambda rows: join_objects(rows, house_keys, "left_semi"),
        lambda rows: join_objects(rows, parent_keys, "left_semi"),
    )


def lookup_house(
    registry: Registry, day: date, region: int, objectid: int
) -> DataFrame:
    """Return one house's directory rows, pushing its id or parent ids down to every scan."""
    registry = registry.in_regions([region])
    parent_ids = collect_parent_ids(filter_active(registry.mun_hierarchy), [objectid])
    return _build_directory(
        registry,
        day,
        lambda rows: lookup_object(rows, region, objectid),
        lambda rows: filter_by_objectids(rows, parent_ids),
    )


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


def _build_directory(
    registry: Registry, day: date, house_filter: RowFilter, parent_filter: RowFilter
) -> DataFrame:
    """Build the directory, deduplicating each input in the shuffle its join already requires.

    This prevents join fan-out from duplicates and avoids another shuffle of the wide result.
    """
    type_lookups = {
        "housetype": registry.housetypes,
        "addtype1": registry.addhousetypes,
        "addtype2": registry.addhousetypes,
    }
    houses = filter_active(registry.houses).select(*OBJECT_KEY, *HOUSE_COLUMNS)
    enriched_houses = _join_zips_and_parent_ids(
        decode_types(houses, type_lookups), registry, day, house_filter
    )
    directory = join_parent(
        enriched_houses, _get_active_parents(registry, parent_filter)
    )
    directory = directory.withColumnsRenamed(
        {"objectid": "h_objectid", "parentobjid": "addr_objectid"}
    )
    return directory.select(DIRECTORY_COLUMNS)


def _join_zips_and_parent_ids(
    houses: DataFrame, registry: Registry, day: date, row_filter: RowFilter
) -> DataFrame:
    """Join each distinct house row to each of its zips and parent ids."""
    links = filter_active(registry.mun_hierarchy).select(*OBJECT_KEY, "parentobjid")
    inputs = [houses, zip_rows(registry.houses_params, day), links]
    return reduce(
        join_objects, [deduplicate_per_object(row_filter(rows)) for rows in inputs]
    )


def _get_active_parents(registry: Registry, row_filter: RowFilter) -> DataFrame:
    """Return the distinct active rows of address objects that have an active municipal edge."""
    objects = row_filter(filter_active(registry.addressobjects))
    object_edges = semi_join_objects(
        row_filter(filter_active(registry.mun_hierarchy)), objects
    )
    distinct_objects = deduplicate_per_object(
        objects.select(*OBJECT_KEY, "level", "typename", "name")
    )
    return join_objects(
        distinct_objects, select_distinct_keys(object_edges, OBJECT_KEY)
    )


def street_zips_by_object(registry: Registry, day: date) -> DataFrame:
    """Return the zips of each street or locality by id, keeping same-named streets separate.

    This is equivalent to the directory without house-level detail, and much cheaper to compute.
    """
    houses = filter_active(registry.houses).select(*OBJECT_KEY, "isactive")
    streets = select_distinct_keys(
        _join_zips_and_parent_ids(houses, registry, day, _no_filter),
        [*PARENT_KEY, "zip_code"],
    )
    streets = join_parent(streets, _get_active_parents(registry, _no_filter))
    streets = streets.withColumnRenamed("parentobjid", "addr_objectid")
    return streets.select(
        "region", "addr_objectid", "level", "zip_code", "typename", "name"
    )


def city_list(city_indexes: DataFrame) -> DataFrame:
    """Return the user-supplied city list, setting zip_code from the numeric code where present."""
    code = F.col("code")
    return update_where(
        city_indexes, code.isNotNull(), {"zip_code": code_to_text(code)}
    )


def attach_city(rows: DataFrame, cities: DataFrame, strict: bool = False) -> DataFrame:
    """Look up city_name by zip in a `city_list`; the name is null if missing or ambiguous."""
    return lookup_scalar(rows, cities, "zip_code", "city_name", strict)


def ambiguous_cities(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the zip_code and city_name pairs for zips in `rows` that map to multiple names."""
    ambiguous_zips = resolve_unique_values(cities, "zip_code", "city_name").filter(
        "ambiguous"
    )
    used_zips = select_distinct_keys(rows, ["zip_code"]).join(
        ambiguous_zips, "zip_code", "left_semi"
    )
    city_names = cities.dropna(subset="city_name").join(
        used_zips, "zip_code", "left_semi"
    )
    return select_distinct_keys(city_names, ["zip_code", "city_name"])


def street_zips(directory: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the distinct streets and localities for each zip.

    Accepts the directory or the output of `street_zips_by_object`. Objects with the same level,
    type and name are deduplicated.
    """
    streets = select_distinct_keys(directory, STREET_COLUMNS)
    return attach_city(streets, cities).withColumnRenamed("city_name", "city")


def streets_by_zip(
    streets: DataFrame, cities: DataFrame, collation: str | None = None
) -> DataFrame:
    """Concatenate the sorted street names for each zip, from stored or staged `street_zips`.

    Code point order puts Ё before А. Use the ``ru`` collation for alphabetical order.
    """
    street_lists = ordered_string_agg(
        streets, ["zip_code", "region"], "name", ", ", collation=collation
    )
    return attach_city(street_lists, cities).select(
        "region", "city_name", "zip_code", "name"
    )


def houses_by_street(
    directory: DataFrame, cities: DataFrame, normalize_separators: bool = True
) -> DataFrame:
    """Concatenate the house labels for each street and zip, from a stored or staged directory.

    House numbers sort lexicographically, so 10 comes before 2. Most labels have a trailing space,
    which `normalize_separators` moves after the following comma.
    """
    street_key = ["region", "zip_code", "typename", "name"]
    labelled = directory.select(
        *street_key,
        "housenum",
        squeeze_spaces(format_house_label(*HOUSE_COLUMNS)).alias("label"),
    )
    house_lists = ordered_string_agg(
        labelled, street_key, "label", ",", order=["housenum"]
    )
    labels = tidy_separators("label") if normalize_separators else F.col("label")
    return attach_city(house_lists, cities).select(
        "region", "city_name", "zip_code", "typename", "name", labels.alias("housenum")
    )


def with_house_counts(house_lists: DataFrame, directory: DataFrame) -> DataFrame:
    """Add house_count, the number of distinct houses, to each row of `houses_by_street`."""
    street_key = F.struct("region", "zip_code", "typename", "name").alias("street")
    counts = directory.groupBy(street_key).agg(
        F.count_distinct("h_objectid").alias("house_count")
    )
    return house_lists.select("*", street_key).join(counts, "street").drop("street")


def build_house_number_ranges(directory: DataFrame) -> DataFrame:
    """Group the house numbers on each side of each street into ranges that share a zip.

    A number with multiple zips is assigned the smallest. Gaps in numbering don't split a range.
    """
    street_key = ["region", "addr_objectid"]
    parsed = directory.select(
        *street_key, leading_number("housenum").alias("number"), "zip_code"
    )
    house_numbers = stage(
        min_by_group(parsed.dropna(), [*street_key, "number"], "zip_code").withColumn(
            "side", F.when(F.col("number") % 2 == 1, "odd").otherwise("even")
        )
    )
    side_window = SkewAwareWindow.measure(
        house_numbers, [*street_key, "side"], ["number"]
    )
    house_numbers = side_window.with_previous(
        house_numbers, "previous_zip", F.col("zip_code")
    )
    is_range_start = ~F.col("zip_code").eqNullSafe(F.col("previous_zip"))
    return (
        side_window.with_running_sum(house_numbers, "run", is_range_start.cast("int"))
        .groupBy(*street_key, "side", "run", "zip_code")
        .agg(
            F.min("number").alias("first_number"),
            F.max("number").alias("last_number"),
            count_rows("number_count"),
        )
        .select(
            *street_key,
            "side",
            "first_number",
            "last_number",
            "zip_code",
            "number_count",
        )
    )


def find_excluded_houses(registry: Registry, day: date) -> DataFrame:
    """Return each active house missing from the directory, with the first check that it fails."""
    edges = filter_active(registry.mun_hierarchy)
    active_object_keys = select_distinct_keys(
        filter_active(registry.addressobjects), OBJECT_KEY
    )
    parents = join_objects(
        semi_join_objects(
            select_distinct_keys(edges, OBJECT_KEY), select_parent_keys(edges)
        ),
        active_object_keys.withColumn("parent_active", F.lit(True)),
        "left",
    ).withColumn("parent_edge", F.lit(True))
    flag_dfs = [
        filter_active(registry.houses).select(*OBJECT_KEY, F.lit(True).alias("house")),
        zip_rows(registry.houses_params, day).select(
            *OBJECT_KEY, F.lit(True).alias("zip")
        ),
        join_parent(get_parent_links(edges), parents, "left").withColumn(
            "edge", F.lit(True)
        ),
    ]
    reason_by_flag = {
        "zip": "no_zip",
        "edge": "no_edge",
        "parent_edge": "parent_without_edge",
        "parent_active": "parent_inactive",
    }
    failures = [
        F.when(F.max(flag).isNull(), reason) for flag, reason in reason_by_flag.items()
    ]
    first_failure = F.coalesce(*failures)
    return (
        union_all(flag_dfs, pad=True)
        .groupBy(*OBJECT_KEY)
        .agg(F.when(F.max("house"), first_failure).alias("reason"))
        .dropna(subset="reason")
        .transform(region_first)
    )


def find_city_lookup_gaps(registry: Registry, day: date) -> DataFrame:
    """Find zips in use that don't resolve to a single city, with the reason and house count."""
    house_zips = (
        zip_rows(registry.houses_params, day).dropna(subset="zip_code").distinct()
    )
    city_lookup = resolve_unique_values(
        city_list(registry.city_indexes), "zip_code", "city_name"
    )
    short_code = F.when(
        F.length(code_to_text(F.col("code"))) < 6, code_to_text(F.col("code"))
    )
    padded_zips = registry.city_indexes.select(
        F.lpad(short_code, 6, "0").alias("zip_code"), F.lit(True).alias("lost_zeros")
    )
    problem = (
        F.when(F.col("ambiguous"), "ambiguous")
        .when(F.col("ambiguous").isNotNull(), "unnamed")
        .when(F.col("lost_zeros"), "leading_zero")
        .otherwise("unlisted")
    )
    return (
        house_zips.groupBy("zip_code")
        .agg(count_rows("house_count"))
        .join(city_lookup, "zip_code", "left")
        .filter(F.col("city_name").isNull())
        .join(padded_zips.distinct(), "zip_code", "left")
        .select("zip_code", problem.alias("problem"), "house_count")
    )
