"""Integrity checks for rules the tables don't enforce: keys, references, intervals and formats."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove import codes, tables
from zipgrove.codes import OBJECT_KEY, VERSION_KEY
from zipgrove.functions.guids import canonical_uuid
from zipgrove.functions.text import is_digits, or_empty
from zipgrove.operators.aggregates import (
    find_duplicate_keys,
    count_rows,
    get_current_rows,
    require_no_violations,
    union_all,
    union_with_label,
)
from zipgrove.operators.filters import (
    filter_active,
    is_reference_set,
    filter_by_param_types,
    filter_valid_on,
)
from zipgrove.operators.joins import join_skewed_lookup
from zipgrove.operators.ordering import SkewAwareWindow
from zipgrove.plans.zips import filter_zip_params
from zipgrove.registry import Registry
from zipgrove.staging import stage

# Allowed lengths for each code type.
CODE_LENGTHS = {
    codes.ZIP: [6],
    codes.OKATO: [11],
    codes.OKTMO: [11],
    codes.KLADR: [13, 17],
}


def unique_key_violations(
    registry: Registry, day: date, strict: bool = False
) -> DataFrame:
    """Return the keys that violate a uniqueness rule, including exact duplicate rows.

    If `strict` is set, any violation raises. key_text is ``region/id`` for regional tables and
    just the id for the others.
    """
    rules = {
        "house_version": (registry.houses, VERSION_KEY),
        "house_zip": (filter_zip_params(registry.houses_params, day), OBJECT_KEY),
        "active_object": (filter_active(registry.addressobjects), OBJECT_KEY),
        "housetype": (registry.housetypes, ["id"]),
        "addhousetype": (registry.addhousetypes, ["id"]),
        "city_code": (registry.city_indexes, ["code"]),
    }

    def find_violations(df: DataFrame, key: list[str]) -> DataFrame:
        key_text = F.concat_ws("/", *reversed(key)).alias("key_text")
        return find_duplicate_keys(df, key).select(key_text, "row_count", "variants")

    violations_by_rule = {name: find_violations(*rule) for name, rule in rules.items()}
    violations = union_with_label(violations_by_rule, "rule_name")
    if strict:
        require_no_violations(violations, "keys that are not unique")
    return violations


def guid_audit(registry: Registry) -> DataFrame:
    """Flag current rows whose GUID is 'missing', 'malformed', 'shared' or must be 'reformatted'."""
    guid = F.col("objectguid")
    current_rows = registry.stack(
        [tables.ADDRESSOBJECTS, tables.HOUSES],
        lambda df: get_current_rows(df, "objectguid"),
    )
    current_rows = stage(current_rows.withColumn("canonical", canonical_uuid(guid)))
    guid_counts = current_rows.groupBy("canonical").agg(count_rows("holders"))
    problem = (
        F.when(guid.isNull(), "missing")
        .when(F.col("canonical").isNull(), "malformed")
        .when(F.col("holders").isNotNull(), "shared")
        .when(F.col("canonical") != guid, "reformatted")
    )
    return (
        join_skewed_lookup(
            current_rows,
            guid_counts.filter(F.col("holders") > 1),
            ["canonical"],
            "left",
        )
        .select(
            "table_name",
            "region",
            "objectid",
            guid,
            "canonical",
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )


def dangling_references(registry: Registry) -> DataFrame:
    """Return referenced ids and type codes that don't exist, with the referencing row count."""

    def select_object_keys(*dfs: DataFrame) -> DataFrame:
        object_keys = union_all(df.select(*OBJECT_KEY) for df in dfs)
        return object_keys.withColumnRenamed("objectid", "missing_value")

    def select_lookup_ids(lookup_table: DataFrame) -> DataFrame:
        return lookup_table.select(F.col("id").alias("missing_value"))

    address_objects = registry.addressobjects
    houses = registry.houses
    foreign_keys = [
        (tables.HOUSES_PARAMS, "objectid", select_object_keys(houses)),
        (tables.ADDR_OBJ_PARAMS, "objectid", select_object_keys(address_objects)),
        (tables.ADM_HIERARCHY, "objectid", select_object_keys(address_objects, houses)),
        (tables.MUN_HIERARCHY, "objectid", select_object_keys(address_objects, houses)),
        (tables.ADM_HIERARCHY, "parentobjid", select_object_keys(address_objects)),
        (tables.MUN_HIERARCHY, "parentobjid", select_object_keys(address_objects)),
        (tables.HOUSES, "housetype", select_lookup_ids(registry.housetypes)),
        (tables.HOUSES, "addtype1", select_lookup_ids(registry.addhousetypes)),
        (tables.HOUSES, "addtype2", select_lookup_ids(registry.addhousetypes)),
    ]

    def find_dangling(
        table: tables.Table, column: str, valid_keys: DataFrame
    ) -> DataFrame:
        has_reference = (
            is_reference_set(column)
            if column == "parentobjid"
            else F.col(column).isNotNull()
        )
        return (
            registry.read(table)
            .filter(has_reference)
            .groupBy(F.col(column).alias("missing_value"), "region")
            .agg(count_rows())
            .join(valid_keys.distinct(), valid_keys.columns, "left_anti")
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(column).alias("column_name"),
                "region",
                "missing_value",
                "row_count",
            )
        )

    return union_all(find_dangling(*foreign_key) for foreign_key in foreign_keys)


def param_interval_audit(params: DataFrame) -> DataFrame:
    """Flag parameter rows whose validity interval has a 'null_bound', runs 'backwards', or has an
    'overlap' or 'gap' of day_count days relative to earlier rows of the same object and type.
    """
    partition_cols = [*OBJECT_KEY, "typeid"]
    order_cols = ["startdate", "enddate", "id"]
    start = F.col("startdate")
    end = F.col("enddate")
    covered_until = F.col("covered_until")
    window = SkewAwareWindow.measure(params, partition_cols, order_cols)
    intervals = params.select(*partition_cols, *order_cols).distinct()
    problem = (
        F.when(start.isNull() | end.isNull(), "null_bound")
        .when(start > end, "backwards")
        .when(start <= covered_until, "overlap")
        .when(F.datediff(start, covered_until) > 1, "gap")
    )
    day_count = F.when(
        F.col("problem") == "overlap",
        F.datediff(F.least(covered_until, end), start) + 1,
    ).when(F.col("problem") == "gap", F.datediff(start, covered_until) - 1)
    return (
        window.with_max_before(intervals, "covered_until", F.when(start <= end, end))
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .withColumn("day_count", day_count.cast("bigint"))
        .select("region", "id", "objectid", "typeid", "problem", "day_count")
    )


def version_chain_audit(registry: Registry) -> DataFrame:
    """Flag previd and nextid links whose target is 'missing', belongs to a different object
    ('other_object') or doesn't link back ('one_way').
    """
    versioned_tables = [
        tables.ADDRESSOBJECTS,
        tables.HOUSES,
        tables.ADM_HIERARCHY,
        tables.MUN_HIERARCHY,
    ]
    versions = registry.stack(
        versioned_tables,
        lambda df: df.select(*VERSION_KEY, "objectid", "previd", "nextid"),
    ).distinct()
    links = versions.unpivot(
        ["table_name", *VERSION_KEY, "objectid"],
        ["previd", "nextid"],
        "link_name",
        "target_id",
    ).filter(is_reference_set("target_id"))
    targets = versions.select(
        "table_name",
        "region",
        F.col("id").alias("target_id"),
        F.struct("objectid", "previd", "nextid").alias("target"),
    )
    is_previous = F.col("link_name") == "previd"
    back_reference = F.when(is_previous, F.col("target.nextid")).otherwise(
        F.col("target.previd")
    )
    problem = (
        F.when(F.col("target").isNull(), "missing")
        .when(F.col("target.objectid") != F.col("objectid"), "other_object")
        .when(~back_reference.eqNullSafe(F.col("id")), "one_way")
    )
    return (
        join_skewed_lookup(
            links, targets, ["target_id", "region", "table_name"], "left"
        )
        .select(
            "table_name",
            "region",
            "id",
            "link_name",
            "target_id",
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )


def code_format_audit(registry: Registry, day: date) -> DataFrame:
    """Count the zips and classifier codes valid on `day`, grouped by format check result."""
    value = F.col("value")
    length_checks = [
        F.when(F.col("typeid") == typeid, F.length(value).isin(lengths))
        for typeid, lengths in CODE_LENGTHS.items()
    ]

    def select_codes(params: DataFrame) -> DataFrame:
        valid_params = filter_valid_on(filter_by_param_types(params, CODE_LENGTHS), day)
        return valid_params.select(*VERSION_KEY, "typeid", "value")

    verdict = (
        F.when(or_empty(value) == "", "missing")
        .when(~is_digits(value), "not_digits")
        .when(~F.coalesce(*length_checks), "wrong_length")
        .when(F.ltrim(value, F.lit("0")) == "", "all_zeros")
        .otherwise("ok")
    )
    return (
        registry.stack([tables.HOUSES_PARAMS, tables.ADDR_OBJ_PARAMS], select_codes)
        .groupBy("table_name", "region", "typeid", "value")
        .agg(F.count_distinct("id").alias("row_count"))
        .groupBy("table_name", "region", "typeid", verdict.alias("verdict"))
        .agg(F.sum("row_count").alias("row_count"), F.min(value).alias("example"))
    )
