"""Look up house zips as of a given day. Zips are untrimmed strings, ordered by code point."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, ZIP
from zipgrove.functions.text import is_well_formed_zip
from zipgrove.operators.aggregates import min_by_group
from zipgrove.operators.filters import (
    filter_by_param_types,
    region_first,
    filter_valid_on,
)


def filter_zip_params(params: DataFrame, day: date) -> DataFrame:
    """Return the zip attribute rows that are valid on `day`."""
    return filter_valid_on(filter_by_param_types(params, [ZIP]), day)


def zip_rows(params: DataFrame, day: date) -> DataFrame:
    """Return region, objectid and zip_code of zip rows valid on `day`, keeping nulls and duplicates."""
    return filter_zip_params(params, day).select(
        *OBJECT_KEY, F.col("value").alias("zip_code")
    )


def get_min_zips(params: DataFrame, day: date) -> DataFrame:
    """Return the minimum zip_code of each object with a zip row, or null if all are null."""
    return min_by_group(zip_rows(params, day), OBJECT_KEY, "zip_code")


def get_non_null_zips(params: DataFrame, day: date) -> DataFrame:
    """Return the minimum zip_code of each object that has a non-null zip."""
    return get_min_zips(params.filter(F.col("value").isNotNull()), day)


def get_well_formed_zips(params: DataFrame, day: date) -> DataFrame:
    """Return the minimum six-digit zip_code of each object that has one."""
    return get_min_zips(params.filter(is_well_formed_zip(F.col("value"))), day)


def house_zips(params: DataFrame, day: date) -> DataFrame:
    """Each house's smallest zip as `value`. A zip_count above 1 marks conflicting zips."""
    return (
        filter_zip_params(params, day)
        .select(*OBJECT_KEY, "value")
        .distinct()
        .groupBy(*OBJECT_KEY)
        .agg(F.min("value").alias("value"), F.count("value").alias("zip_count"))
        .transform(region_first)
    )
