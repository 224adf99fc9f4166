"""Jobs that build and incrementally refresh the postal directory tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove import tables
from zipgrove.codes import ZIP
from zipgrove.functions.dates import resolve_as_of_date
from zipgrove.jobs.findings import report_findings
from zipgrove.jobs.importing import Mode, import_dump
from zipgrove.jobs.progress import JobCheckpoint
from zipgrove.jobs.storage import create_tables
from zipgrove.operators.aggregates import count_rows_by_table
from zipgrove.operators.filters import in_regions, filter_by_param_types
from zipgrove.operators.updates import apply_deliveries, apply_row_changes, diff_rows
from zipgrove.plans import deltas, directories
from zipgrove.registry import Registry
from zipgrove.sources.dump import Dump
from zipgrove.sources.files import Location
from zipgrove.sources.warehouse import Warehouse, collect_partition_values
from zipgrove.staging import scratch_scope, stage
from zipgrove.tables import CITY_INDEXES, Table

log = logging.getLogger(__name__)

Regions = Sequence[int] | None

RECIPE_TABLES = (
    tables.ADDRESSOBJECTS,
    tables.HOUSES,
    tables.HOUSES_PARAMS,
    tables.MUN_HIERARCHY,
    tables.HOUSETYPES,
    tables.ADDHOUSETYPES,
)

_ENTRY_DDL = (
    "region bigint, h_objectid bigint, addr_objectid bigint, level bigint, zip_code string, "
    "typename string, name string, housetype string, housenum string, addtype1 string, "
    "addnum1 string, addtype2 string, addnum2 string"
)

HOUSE_DIRECTORY = Table(
    "house_directory",
    f"{_ENTRY_DDL}, city_name string",
    order=("zip_code", "addr_objectid", "housenum"),
)
STREET_ZIPS = Table(
    "street_zips",
    "region bigint, level bigint, zip_code string, typename string, name string, city string",
    order=("zip_code", "name"),
)
STREET_ZIPS_BY_OBJECT = Table(
    "street_zips_by_object",
    "region bigint, addr_objectid bigint, level bigint, zip_code string, typename string, "
    "name string",
    order=("zip_code", "addr_objectid"),
)
STREETS_BY_ZIP = Table(
    "streets_by_zip", "region bigint, city_name string, zip_code string, name string"
)
HOUSES_BY_STREET = Table(
    "houses_by_street",
    "region bigint, city_name string, zip_code string, typename string, name string, "
    "housenum string",
)
CITY_LIST = Table("city_list", CITY_INDEXES.ddl, None)
DIRECTORY_CHANGES = Table(
    "house_directory_changes", f"status string, {_ENTRY_DDL}", None
)
AMBIGUOUS_CITIES = Table("ambiguous_cities", "zip_code string, city_name string", None)


def store_house_directory(
    registry: Registry,
    warehouse: Warehouse,
    day: date | None = None,
    regions: Regions = None,
    append: bool = False,
) -> DataFrame:
    """Overwrite or `append` to the house directory for the given regions; city_name is null."""
    rows = directories.house_directory(
        registry.in_regions(regions), resolve_as_of_date(day)
    )
    if append:
        warehouse.append(HOUSE_DIRECTORY, rows)
        return warehouse.read(HOUSE_DIRECTORY)
    return warehouse.replace(HOUSE_DIRECTORY, rows, regions)


def store_city_list(registry: Registry, warehouse: Warehouse) -> DataFrame:
    """Store the user-supplied city list with zip codes as strings."""
    return warehouse.replace(CITY_LIST, directories.city_list(registry.city_indexes))


def name_cities(
    cities: DataFrame,
    warehouse: Warehouse,
    regions: Regions = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite city_name in the given regions of the directory; null if there is no unique match.

    Zip codes in use that map to multiple city names are reported, and fail the job if `strict`.
    """
    _report_ambiguous_cities(
        warehouse.read(HOUSE_DIRECTORY, regions), cities, warehouse, strict
    )
    return warehouse.rewrite(
        HOUSE_DIRECTORY,
        lambda stored_df: directories.attach_city(stored_df, cities),
        regions,
    )


def store_street_zips(
    directory: DataFrame,
    cities: DataFrame,
    warehouse: Warehouse,
    regions: Regions = None,
) -> DataFrame:
    """Overwrite street_zips for the given regions and report zip codes with multiple city names."""
    rows = directories.street_zips(in_regions(directory, regions), cities)
    stored_df = warehouse.replace(STREET_ZIPS, rows, regions)
    _report_ambiguous_cities(in_regions(stored_df, regions), cities, warehouse)
    return stored_df


def store_street_zips_by_object(
    registry: Registry,
    warehouse: Warehouse,
    day: date | None = None,
    regions: Regions = None,
) -> DataFrame:
    rows = directories.street_zips_by_object(
        registry.in_regions(regions), resolve_as_of_date(day)
    )
    return warehouse.replace(STREET_ZIPS_BY_OBJECT, rows, regions)


@scratch_scope()
def store_streets_by_zip(
    streets: DataFrame, cities: DataFrame, warehouse: Warehouse, regions: Regions = None
) -> DataFrame:
    rows = directories.streets_by_zip(in_regions(streets, regions), cities)
    return warehouse.replace(STREETS_BY_ZIP, rows, regions)


@scratch_scope()
def store_houses_by_street(
    directory: DataFrame,
    cities: DataFrame,
    warehouse: Warehouse,
    regions: Regions = None,
) -> DataFrame:
    # Materialize first: the write samples its input, and the lists are expensive to recompute.
    rows = stage(directories.houses_by_street(in_regions(directory, regions), cities))
    return warehouse.replace(HOUSES_BY_STREET, rows, regions)


def rebuild_directories(
    registry: Registry,
    warehouse: Warehouse,
    day: date | None = None,
    regions: Regions = None,
) -> DataFrame:
    """Rebuild the four directory tables as of `day` and return their row counts.

    The three smaller tables are derived from the stored house directory. An interrupted job
    resumes with the same as-of date and skips completed tables.
    """
    regions = None if regions is None else sorted(set(regions))
    checkpoint = JobCheckpoint(warehouse, "rebuild_directories", day, regions=regions)
    cities = store_city_list(registry, warehouse)

    def store_directory() -> None:
        rows = directories.house_directory(registry.in_regions(regions), checkpoint.day)
        warehouse.replace(
            HOUSE_DIRECTORY, directories.attach_city(rows, cities), regions
        )

    def build_derived_table(
        table: Table, store_fn: Callable[..., DataFrame], source: Table
    ) -> None:
        checkpoint.once(
            table.name,
            lambda: store_fn(warehouse.read(source), cities, warehouse, regions),
        )

    checkpoint.once(HOUSE_DIRECTORY.name, store_directory)
    build_derived_table(STREET_ZIPS, store_street_zips, HOUSE_DIRECTORY)
    build_derived_table(STREETS_BY_ZIP, store_streets_by_zip, STREET_ZIPS)
    build_derived_table(HOUSES_BY_STREET, store_houses_by_street, HOUSE_DIRECTORY)
    checkpoint.close()
    output_tables = (HOUSE_DIRECTORY, STREET_ZIPS, STREETS_BY_ZIP, HOUSES_BY_STREET)
    return count_rows_by_table(
        {table.name: warehouse.read(table) for table in output_tables}
    )


def dump_to_directories(
    folder: Location,
    city_indexes: DataFrame,
    warehouse: Warehouse,
    regions: Regions = None,
    day: date | None = None,
) -> DataFrame:
    """Import a full dump, build the four directory tables and return their row counts.

    Rerunning an interrupted job with the same dump skips completed stages.
    """
    dump = Dump(folder, RECIPE_TABLES, regions)
    checkpoint = JobCheckpoint(
        warehouse, "dump_to_directories", day, dump=folder, regions=regions
    )
    registry = Registry.from_warehouse(warehouse).replacing(city_indexes=city_indexes)
    checkpoint.once(
        "create", lambda: create_tables(warehouse, RECIPE_TABLES, regions=[])
    )
    checkpoint.once("import", lambda: import_dump(dump, warehouse, Mode.REPLACE))
    row_counts = rebuild_directories(registry, warehouse, checkpoint.day, regions)
    checkpoint.close()
    log.info("Rows of the directories: %s", dict(row_counts.collect()))
    return row_counts


@scratch_scope()
def refresh_house_directory(
    registry: Registry,
    deliveries: DataFrame,
    warehouse: Warehouse,
    stored_day: date,
    day: date | None = None,
) -> DataFrame:
    """Incrementally refresh the directory to `day` from attribute deliveries since `stored_day`.

    Only houses whose zip codes may have changed are recomputed. The added and removed rows are
    stored and returned, and only their region partitions are rewritten. Added rows get their
    city_name from the stored city list.
    """
    checkpoint = JobCheckpoint(
        warehouse, "refresh_house_directory", day, stored_day=stored_day
    )

    def store_changes() -> None:
        zip_params = filter_by_param_types(registry.houses_params, [ZIP]).distinct()
        affected_houses = stage(
            deltas.find_affected_houses(
                zip_params, deliveries, stored_day, checkpoint.day
            )
        )
        updated_registry = registry.replacing(
            houses_params=apply_deliveries(zip_params, deliveries)
        )
        new_df = directories.lookup_houses(
            updated_registry, checkpoint.day, affected_houses
        )
        affected_keys = affected_houses.select(
            "region", F.col("objectid").alias("h_objectid")
        )
        old_df = warehouse.read(HOUSE_DIRECTORY).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        warehouse.replace(
            DIRECTORY_CHANGES, diff_rows(old_df.select(new_df.columns), new_df)
        )

    checkpoint.once(DIRECTORY_CHANGES.name, store_changes)
    changes = warehouse.read(DIRECTORY_CHANGES)
    with_city = partial(directories.attach_city, cities=warehouse.read(CITY_LIST))
    apply_changes = partial(apply_row_changes, changes=changes, complete=with_city)
    warehouse.rewrite(HOUSE_DIRECTORY, apply_changes, collect_partition_values(changes))
    checkpoint.close()
    return changes


def _report_ambiguous_cities(
    rows: DataFrame, cities: DataFrame, warehouse: Warehouse, strict: bool = False
) -> None:
    ambiguous_df = directories.ambiguous_cities(rows, cities)
    report_findings(
        warehouse, AMBIGUOUS_CITIES, ambiguous_df, "rival city names for a zip", strict
    )
