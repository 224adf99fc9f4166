"""Command-line interface: ``python -m zipgrove <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from zipgrove import queries, tables
from zipgrove.functions.dates import resolve_as_of_date
from zipgrove.jobs import directories, importing, settlements, storage
from zipgrove.jobs import lineage as lineage_jobs
from zipgrove.jobs.portions import BalancedImport, BatchedImport
from zipgrove.operators.filters import lookup_object
from zipgrove.plans import (
    consistency,
    history,
    integrity,
    lookups,
    profiles,
    suspects,
    trees,
)
from zipgrove.plans.directories import lookup_house
from zipgrove.plans.matching import match_addresses
from zipgrove.registry import Registry
from zipgrove.session import build_session, many_files
from zipgrove.sources.dump import Dump
from zipgrove.sources.dump_writer import export_dump
from zipgrove.sources.files import Location
from zipgrove.sources.jdbc import DEFAULT_BATCH_SIZE, Database, write_jdbc
from zipgrove.sources.warehouse import Warehouse
from zipgrove.streaming.dumps import watch_dumps
from zipgrove.streaming.feeds import drain

Arguments = argparse.Namespace

# Read credentials from the environment, since command-line arguments are visible to other users.
_CREDENTIAL_ENV_VARS = {
    "user": "ZIPGROVE_JDBC_USER",
    "password": "ZIPGROVE_JDBC_PASSWORD",
}

_REPORTS = {
    plan.__name__: plan
    for plan in (
        consistency.declared_zip_check,
        consistency.duplicate_addresses,
        consistency.hierarchy_disagreements,
        consistency.oktmo_mismatches,
        consistency.similar_street_names,
        history.house_stock_by_month,
        history.house_zip_periods,
        history.object_renames,
        integrity.code_format_audit,
        integrity.dangling_references,
        integrity.guid_audit,
        integrity.param_interval_audit,
        integrity.unique_key_violations,
        integrity.version_chain_audit,
        lookups.object_codes,
        profiles.house_type_profile,
        profiles.param_samples,
        profiles.registry_summary,
        suspects.suspect_zips,
        trees.blocked_houses,
        trees.full_addresses,
        trees.hierarchy_loops,
        trees.stored_path_audit,
    )
}


def install(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Create any missing registry tables and region partitions."""
    storage.create_tables(warehouse)
    return storage.describe_tables(warehouse)


def load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Import an XML dump."""
    mode = importing.Mode(args.mode)
    return importing.import_dump(
        _open_dump(warehouse, args), warehouse, mode, args.dump_date
    )


def load_portions(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Import a dump's regional tables in batches; rerun to resume after an interruption."""
    return BatchedImport(_open_dump(warehouse, args), warehouse, args.portions).run(
        args.stop_after
    )


def load_evenly(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Import a dump in evenly sized batches; rerun to resume after an interruption."""
    return BalancedImport(_open_dump(warehouse, args), warehouse, args.portions).run(
        args.stop_after
    )


def update(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge a delta dump from an arbitrarily named folder and refresh the settlement export."""
    folder = Location(warehouse.spark, args.dump)
    return settlements.update_from_folder(folder, warehouse, args.day, args.dump_date)


def empty_tables(warehouse: Warehouse, args: Arguments) -> None:
    """Truncate the given tables, leaving them ready for a new import."""
    storage.empty_tables(warehouse, args.tables)


def load_cities(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load the zip-to-city lookup table from a CSV file with the header code,zip_code,city_name."""
    reader = warehouse.spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    return warehouse.replace(
        tables.CITY_INDEXES, reader.csv(args.file, tables.CITY_INDEXES.schema)
    )


def watch(warehouse: Warehouse, args: Arguments) -> None:
    """Merge the files added to a folder of dumps since the last run."""
    with many_files(warehouse.spark):
        drain(watch_dumps(Location(warehouse.spark, args.dump), warehouse))


def cluster(warehouse: Warehouse, _: Arguments) -> None:
    """Cluster the regional tables by their lookup keys and refresh their statistics."""
    storage.cluster_tables(warehouse)


def stage_house_zips(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Store the zip code of every house as of a given date."""
    return settlements.store_house_zips(
        Registry.from_warehouse(warehouse), warehouse, args.day
    )


def build_localities(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Store the zip codes of level 6 settlements."""
    return settlements.store_locality_zips(
        Registry.from_warehouse(warehouse), warehouse, args.day
    )


def build_settlements(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Store every settlement's zip code, GUID and classifier codes."""
    registry = Registry.from_warehouse(warehouse)
    as_of_date = resolve_as_of_date(args.day)
    settlements.store_settlement_zips(registry, warehouse, as_of_date)
    return settlements.add_settlement_codes(registry, warehouse, as_of_date)


def dump_to_settlements(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Import a full dump and build the settlements in one resumable run."""
    folder = Location(warehouse.spark, args.dump)
    return settlements.dump_to_settlements(folder, warehouse, args.day)


def build_directories(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Rebuild the house directory and the street and house lists."""
    registry = Registry.from_warehouse(warehouse)
    return directories.rebuild_directories(registry, warehouse, args.day, args.regions)


def dump_to_directories(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Import a full dump and build the directories using the previously loaded city list."""
    folder = Location(warehouse.spark, args.dump)
    cities = warehouse.read(tables.CITY_INDEXES)
    return directories.dump_to_directories(
        folder, cities, warehouse, args.regions, args.day
    )


def name_cities(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Populate city names in the stored house directory from the loaded city list."""
    cities = directories.store_city_list(Registry.from_warehouse(warehouse), warehouse)
    return directories.name_cities(cities, warehouse, args.regions)


def edges(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Show current and historical administrative hierarchy edges for an object ID or ID range."""
    hierarchy_df = Registry.from_warehouse(warehouse).adm_hierarchy
    return lookup_object(hierarchy_df, args.region, args.objectid, args.up_to)


def store_edges(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Store the edges of the objects listed in a Parquet file with region and objectid columns."""
    requests = warehouse.spark.read.parquet(args.file)
    return lineage_jobs.store_edges(
        Registry.from_warehouse(warehouse), warehouse, requests
    )


def card(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Look up the directory entry for a house."""
    registry = Registry.from_warehouse(warehouse)
    return lookup_house(
        registry, resolve_as_of_date(args.day), args.region, args.objectid
    )


def lineage(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Show all current and historical ancestor paths of an object."""
    registry = Registry.from_warehouse(warehouse)
    return lineage_jobs.trace_lineage(
        registry, warehouse, args.region, args.objectid
    ).sort("depth")


def match(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Match free-text addresses from a CSV file with the header request_id,text to houses."""
    reader = warehouse.spark.read.options(header=True, enforceSchema=False, escape='"')
    requests = reader.csv(args.file, "request_id string, text string", mode="FAILFAST")
    return match_addresses(
        requests, Registry.from_warehouse(warehouse), resolve_as_of_date(args.day)
    )


def report(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run an audit or summary report on the stored tables."""
    registry = Registry.from_warehouse(warehouse)
    plan = _REPORTS[args.report]
    inputs = {
        "registry": registry,
        "params": registry.houses_params,
        "houses": registry.houses,
        "objects": registry.addressobjects,
        "day": resolve_as_of_date(args.day),
    }
    plan_params = inspect.signature(plan).parameters
    return plan(
        **{name: value for name, value in inputs.items() if name in plan_params}
    )


def export_xml(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Export a regional table as an XML dump and show the rows the format cannot represent."""
    folder = Location(warehouse.spark, args.dump)
    return export_dump(
        warehouse.read(args.table), args.table, folder, resolve_as_of_date(args.day)
    )


def export_jdbc(warehouse: Warehouse, args: Arguments) -> None:
    """Export a table over JDBC, authenticating with ZIPGROVE_JDBC_USER and ZIPGROVE_JDBC_PASSWORD."""
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    database = Database(args.url, args.schema, credentials)
    write_jdbc(warehouse.read(args.table), args.table, database, args.batch_size)


def get_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the snapshot query functions in `zipgrove.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            takes_snapshot = list(signature.parameters)[:2] == ["spark", "folder"]
            if takes_snapshot and signature.return_annotation == "DataFrame":
                queries_by_name[name] = function
    return queries_by_name


def region_list(text: str) -> list[int]:
    """Parse a string such as ``1-18,77`` into a sorted list of distinct region codes."""
    regions = set()
    for span in text.split(","):
        first, _, last = span.partition("-")
        regions.update(range(int(first), int(last or first) + 1))
    return sorted(regions)


def table_name(text: str) -> tables.DumpTable:
    if text not in tables.DUMP_TABLES_BY_NAME:
        raise argparse.ArgumentTypeError(
            f"choose from {', '.join(tables.DUMP_TABLES_BY_NAME)}"
        )
    return tables.DUMP_TABLES_BY_NAME[text]


_OPTIONS = {
    "dump": {"help": "folder of the dump"},
    "file": {},
    "region": {"type": int},
    "objectid": {"type": int},
    "table": {"type": table_name},
    "tables": {"type": table_name, "nargs": "+"},
    "report": {"choices": sorted(_REPORTS), "metavar": "report", "help": "%(choices)s"},
    "url": {"help": "JDBC URL"},
    "--tables": {"type": table_name, "nargs": "+", "default": tables.DUMP_TABLES},
    "--regions": {"type": region_list, "help": "such as 1-18,77; all by default"},
    "--day": {
        "type": date.fromisoformat,
        "help": "reporting day as yyyy-mm-dd; today by default",
    },
    "--dump-date": {
        "type": date.fromisoformat,
        "help": "by default from folder or file names",
    },
    "--up-to": {"type": int, "help": "last objectid of a range"},
    "--mode": {"choices": [mode.value for mode in importing.Mode], "default": "append"},
    "--portions": {"type": int, "default": 20},
    "--stop-after": {"type": int, "help": "commit only this many portions"},
    "--schema": {},
    "--batch-size": {"type": int, "default": DEFAULT_BATCH_SIZE},
}
_COMMANDS = {
    install: [],
    load: ["dump", "--tables", "--regions", "--mode", "--dump-date"],
    load_portions: ["dump", "--tables", "--regions", "--portions", "--stop-after"],
    load_evenly: ["dump", "--tables", "--regions", "--portions", "--stop-after"],
    load_cities: ["file"],
    update: ["dump", "--day", "--dump-date"],
    watch: ["dump"],
    cluster: [],
    empty_tables: ["tables"],
    stage_house_zips: ["--day"],
    build_localities: ["--day"],
    build_settlements: ["--day"],
    dump_to_settlements: ["dump", "--day"],
    build_directories: ["--day", "--regions"],
    dump_to_directories: ["dump", "--day", "--regions"],
    name_cities: ["--regions"],
    edges: ["region", "objectid", "--up-to"],
    store_edges: ["file"],
    card: ["region", "objectid", "--day"],
    lineage: ["region", "objectid"],
    match: ["file", "--day"],
    report: ["report", "--day"],
    export_xml: ["table", "dump", "--day"],
    export_jdbc: ["table", "url", "--schema", "--batch-size"],
}


def parse_arguments(argv: Sequence[str] | None) -> Arguments:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default what spark-submit gives"
    )
    common_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="else print this many rows"
    )

    parser = argparse.ArgumentParser(prog="zipgrove")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text, description=help_text
        )
        subparser.add_argument("warehouse", help="folder of the stored tables")
        subparser.add_argument(
            "--namespace", help="name of the warehouse in Spark's catalog"
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="Run a query over a snapshot."
    )
    query_names = sorted(get_snapshot_queries())
    query_parser.add_argument(
        "name", choices=query_names, metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "snapshot", help="folder with a <table>.parquet for each table"
    )
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a parsed command and return its result DataFrame, if any."""
    if args.command == "query":
        return get_snapshot_queries()[args.name](spark, args.snapshot)
    return args.run(Warehouse(spark, args.warehouse, args.namespace), args)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zipgrove").setLevel(logging.INFO)
    result = execute(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def _open_dump(warehouse: Warehouse, args: Arguments) -> Dump:
    return Dump(Location(warehouse.spark, args.dump), args.tables, args.regions)
