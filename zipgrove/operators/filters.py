"""Row filters and column projections. Every predicate here is pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zipgrove.codes import NO_LINK
from zipgrove.functions.dates import is_valid_on


def is_active() -> Column:
    return F.col("isactive") == 1


def is_reference_set(column: str) -> Column:
    """Return whether a parent, previous or next id is set, i.e. neither null nor 0."""
    return F.col(column).isNotNull() & (F.col(column) != NO_LINK)


def filter_valid_on(rows: DataFrame, day: date) -> DataFrame:
    return rows.filter(is_valid_on(day))


def filter_active(rows: DataFrame) -> DataFrame:
    return rows.filter(is_active())


def filter_by_param_types(params_df: DataFrame, typeids: Iterable[int]) -> DataFrame:
    return params_df.filter(F.col("typeid").isin(list(typeids)))


def filter_by_levels(objects_df: DataFrame, levels: Iterable[int]) -> DataFrame:
    return objects_df.filter(F.col("level").isin(list(levels)))


def in_regions(rows: DataFrame, regions: Iterable[int] | None) -> DataFrame:
    """Filter to the given regions, or keep all if None. Stored tables get partition pruning."""
    return rows if regions is None else rows.filter(F.col("region").isin(list(regions)))


def lookup_object(
    rows: DataFrame, region: int, objectid: int, last_objectid: int | None = None
) -> DataFrame:
    """Return all rows for one object, or for ids from `objectid` to `last_objectid` inclusive."""
    upper_bound = objectid if last_objectid is None else last_objectid
    return rows.filter(
        (F.col("region") == region) & F.col("objectid").between(objectid, upper_bound)
    )


def filter_by_objectids(rows: DataFrame, objectids: Iterable[int]) -> DataFrame:
    """Filter to a small set of object ids. The input should contain a single region."""
    return rows.filter(F.col("objectid").isin(sorted(objectids)))


def region_first(rows: DataFrame) -> DataFrame:
    """Move the region column first to match the output column order (keys list it after the id)."""
    return rows.select(
        "region", *[column for column in rows.columns if column != "region"]
    )


def project_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns by name, filling missing ones with null."""
    existing_columns = set(rows.columns)
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_columns
    }
    return (rows.withColumns(missing_columns) if missing_columns else rows).to(schema)
