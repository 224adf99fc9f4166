"""Build tables of settlements with their zips and classifier codes from a dump."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove import tables
from zipgrove.codes import OBJECT_KEY
from zipgrove.functions.dates import resolve_as_of_date
from zipgrove.jobs.findings import report_findings
from zipgrove.jobs.importing import Mode, resolve_delivery_date, import_dump
from zipgrove.jobs.progress import JobCheckpoint
from zipgrove.jobs.storage import create_tables
from zipgrove.operators.aggregates import require_no_violations
from zipgrove.operators.updates import diff_rows
from zipgrove.plans import settlements, zips
from zipgrove.registry import Registry
from zipgrove.sources.dump import Dump
from zipgrove.sources.files import Location
from zipgrove.sources.warehouse import Warehouse, collect_partition_values
from zipgrove.staging import run_concurrently, scratch_scope, stage
from zipgrove.tables import Table

_HOUSE_ZIP_DDL = "region bigint, objectid bigint, value string, zip_count bigint"
_SETTLEMENT_DDL = "region bigint, zip_code string, typename string, name string, level bigint, objectid bigint"
_CODE_DDL = "objectguid string, okato string, kladr string, oktmo string"

HOUSE_ZIPS = Table("house_zips", _HOUSE_ZIP_DDL, None, order=("region", "objectid"))
SETTLEMENT_ZIPS = Table("settlement_zips", _SETTLEMENT_DDL, key=("region", "objectid"))
LOCALITY_ZIPS = Table(
    "locality_zips", _SETTLEMENT_DDL, None, key=("region", "objectid")
)
SETTLEMENT_EXPORT = Table(
    "settlement_export",
    f"{_SETTLEMENT_DDL}, {_CODE_DDL}, changed_on date",
    key=("region", "objectid"),
)

ZIP_CONFLICTS = Table("house_zip_conflicts", _HOUSE_ZIP_DDL, None)
NAME_CONFLICTS = Table(
    "name_conflicts", "region bigint, objectid bigint, variants bigint", None
)
MALFORMED_GUIDS = Table(
    "malformed_guids", "region bigint, objectid bigint, objectguid string", None
)

# The houses table is not needed: zips come from HOUSES_PARAMS and parents from ADM_HIERARCHY.
RECIPE_TABLES = (
    tables.ADDRESSOBJECTS,
    tables.ADDR_OBJ_PARAMS,
    tables.ADM_HIERARCHY,
    tables.HOUSES_PARAMS,
)


@scratch_scope()
def store_house_zips(
    registry: Registry,
    warehouse: Warehouse,
    day: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store each house's zip as of `day` and report houses with conflicting zips.

    If `strict`, any conflict fails the job before the table is modified.
    """
    house_zips = zips.house_zips(registry.houses_params, resolve_as_of_date(day))
    has_conflict = F.col("zip_count") > 1
    description = "houses with conflicting zips"
    if strict:
        house_zips = stage(house_zips)
        require_no_violations(house_zips.filter(has_conflict), description)
    stored_df = warehouse.replace(HOUSE_ZIPS, house_zips)
    report_findings(
        warehouse, ZIP_CONFLICTS, stored_df.filter(has_conflict), description
    )
    return stored_df


def store_settlement_zips(
    registry: Registry, warehouse: Warehouse, day: date | None = None
) -> DataFrame:
    """Store one row per settlement with its zip, and report those whose active rows conflict."""
    return _store_settlements(
        zips.get_min_zips(registry.houses_params, resolve_as_of_date(day)),
        registry,
        warehouse,
    )


@scratch_scope()
def _store_settlements(
    house_zips: DataFrame, registry: Registry, warehouse: Warehouse
) -> DataFrame:
    def write_settlements() -> DataFrame:
        settlement_zips = settlements.roll_up_zips(
            house_zips, settlements.build_administrative_tree(registry)
        )
        return warehouse.replace(SETTLEMENT_ZIPS, settlement_zips)

    def report_conflicts() -> None:
        conflicts = settlements.find_conflicting_names(registry)
        report_findings(
            warehouse, NAME_CONFLICTS, conflicts, "objects whose active rows conflict"
        )

    return run_concurrently(warehouse.spark, write_settlements, report_conflicts)[0]


@scratch_scope()
def store_locality_zips(
    registry: Registry, warehouse: Warehouse, day: date | None = None
) -> DataFrame:
    return warehouse.replace(
        LOCALITY_ZIPS, settlements.locality_zips(registry, resolve_as_of_date(day))
    )


def add_settlement_codes(
    registry: Registry,
    warehouse: Warehouse,
    day: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Enrich the stored settlements with GUID, okato, kladr and oktmo, and report malformed GUIDs.

    If `strict`, a malformed GUID fails the job before the table is modified.
    """
    day = resolve_as_of_date(day)
    malformed_df = settlements.malformed_guids(
        warehouse.read(SETTLEMENT_ZIPS), registry
    )
    report_findings(warehouse, MALFORMED_GUIDS, malformed_df, "malformed GUIDs", strict)
    warehouse.add_columns(SETTLEMENT_ZIPS, _CODE_DDL)
    return warehouse.rewrite(SETTLEMENT_ZIPS, lambda df: _with_codes(df, registry, day))


def _with_codes(rows: DataFrame, registry: Registry, day: date) -> DataFrame:
    rows = rows.withColumn("objectguid", F.lit(None).cast("string"))
    return settlements.attach_codes(
        settlements.attach_guid(rows, registry), registry, day
    )


def refresh_settlement_zips(
    registry: Registry, warehouse: Warehouse, day: date | None = None
) -> DataFrame:
    """Refresh the stored settlements from the registry and return the old/new comparison.

    Validity periods start and expire over time, so every region is recomputed, but only changed
    regions are rewritten. If the table has GUID and code columns, they are populated for new rows.
    """
    day = resolve_as_of_date(day)
    new_df = stage(settlements.settlement_zips(registry, day))
    comparison_df = stage(
        settlements.compare_settlement_zips(warehouse.read(SETTLEMENT_ZIPS), new_df)
    )

    def apply_updates(stored_df: DataFrame) -> DataFrame:
        extra_columns = [
            column for column in stored_df.columns if column not in new_df.columns
        ]
        updated_df = new_df.join(
            stored_df.select(*OBJECT_KEY, *extra_columns), OBJECT_KEY, "left"
        )
        return (
            _with_codes(updated_df, registry, day)
            if "objectguid" in extra_columns
            else updated_df
        )

    warehouse.rewrite(
        SETTLEMENT_ZIPS,
        apply_updates,
        collect_partition_values(comparison_df.filter("differs")),
    )
    return comparison_df.drop("differs")


def dump_to_settlements(
    folder: Location, warehouse: Warehouse, day: date | None = None
) -> DataFrame:
    """Run the full pipeline: import a full dump, store house zips, roll them up and add codes.

    If the job is interrupted, rerunning it with the same dump skips the completed steps.
    """
    dump = Dump(folder, RECIPE_TABLES)
    checkpoint = JobCheckpoint(warehouse, "dump_to_settlements", day, dump=folder)
    registry = Registry.from_warehouse(warehouse)

    def roll_up() -> None:
        house_zips = warehouse.read(HOUSE_ZIPS).select(
            *OBJECT_KEY, F.col("value").alias("zip_code")
        )
        _store_settlements(house_zips, registry, warehouse)

    checkpoint.once(
        "create", lambda: create_tables(warehouse, RECIPE_TABLES, regions=[])
    )
    checkpoint.once("import", lambda: import_dump(dump, warehouse, Mode.REPLACE))
    checkpoint.once(
        "house_zips", lambda: store_house_zips(registry, warehouse, checkpoint.day)
    )
    checkpoint.once("settlement_zips", roll_up)
    checkpoint.once(
        "codes", lambda: add_settlement_codes(registry, warehouse, checkpoint.day)
    )
    checkpoint.close()
    return warehouse.read(SETTLEMENT_ZIPS)


@scratch_scope()
def update_from_folder(
    folder: Location,
    warehouse: Warehouse,
    day: date | None = None,
    dump_date: date | None = None,
) -> DataFrame:
    """Upsert the delivery in `folder` and incrementally update the export.

    The folder can have any name, and its records overwrite the stored ones. SETTLEMENT_EXPORT is
    then recomputed for the affected regions, and only changed rows are merged, with changed_on set
    to the delivery date. All regions are recomputed if the as-of date has changed or the previous
    run did not complete.
    """
    dump = Dump(folder, tables.REGIONAL_TABLES)
    day = resolve_as_of_date(day)
    dump_date = resolve_delivery_date(dump, dump_date)
    marker_file = warehouse.location / f"_progress/{SETTLEMENT_EXPORT.name}.json"
    was_current = marker_file.read_json() == {"current_on": str(day)}
    marker_file.write_json({"current_on": None})

    report = import_dump(dump, warehouse, Mode.UPDATE, dump_date)
    is_source_table = F.col("table_name").isin([table.name for table in RECIPE_TABLES])
    updated_folders = collect_partition_values(
        report.filter(is_source_table & (F.col("rows_loaded") > 0)), "folder"
    )
    regions = [*map(int, updated_folders)] if was_current else None
    if regions != []:
        registry = Registry.from_warehouse(warehouse).in_regions(regions)
        new_df = _with_codes(settlements.settlement_zips(registry, day), registry, day)
        old_df = warehouse.read(SETTLEMENT_EXPORT, regions).drop("changed_on")
        changes = stage(
            diff_rows(old_df, new_df).withColumn("changed_on", F.lit(dump_date))
        )
        warehouse.merge(
            SETTLEMENT_EXPORT, changes, deleted=F.col("status") == "removed"
        )
    marker_file.write_json({"current_on": str(day)})
    return warehouse.read(SETTLEMENT_EXPORT)
