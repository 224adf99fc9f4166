from functools import partial

import pytest

from tests.support import AS_OF_DATE, to_multiset, edges, frame
from tests.test_directories import STREET_LISTS
from zipgrove import Warehouse, cli, tables
from zipgrove.jobs.directories import STREETS_BY_ZIP, store_house_directory
from zipgrove.jobs.lineage import EDGE_LOOKUP, UNFINISHED_LINEAGES
from zipgrove.jobs.settlements import HOUSE_ZIPS, LOCALITY_ZIPS
from zipgrove.sources.dump_writer import export_dump
from zipgrove.sources.files import Location
from zipgrove.staging import run_concurrently


def test_region_list_parses_ranges_and_lists():
    assert cli.region_list("77,1-3,2") == [1, 2, 3, 77]


def test_rejects_unknown_table(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["load", "warehouse", "dump", "--tables", "flats"])
    assert "choose from addressobjects" in capsys.readouterr().err


def test_loads_dump_and_builds_directories_end_to_end(spark, village, tmp_path, capsys):
    dump_path, warehouse_path, cities_path = (
        str(tmp_path / name) for name in ("dump", "warehouse", "cities.csv")
    )
    required_tables = [
        tables.ADDRESSOBJECTS,
        tables.HOUSES,
        tables.HOUSES_PARAMS,
        tables.MUN_HIERARCHY,
    ]
    for table in required_tables:
        export_dump(village.read(table), table, Location(spark, dump_path), AS_OF_DATE)
    cities_csv = "code,zip_code,city_name\n310102,,Луговка\n,770001,Столица\n"
    (tmp_path / "cities.csv").write_text(cities_csv, encoding="utf-8")

    cli.main(
        [
            "load",
            warehouse_path,
            dump_path,
            "--tables",
            *[table.name for table in required_tables],
        ]
    )
    cli.main(["load-cities", warehouse_path, cities_path])
    cli.main(["build-directories", warehouse_path, "--day", str(AS_OF_DATE)])
    assert to_multiset(
        Warehouse(spark, warehouse_path).read(STREETS_BY_ZIP)
    ) == to_multiset(STREET_LISTS)

    capsys.readouterr()
    cli.main(["card", warehouse_path, "77", "101", "--day", str(AS_OF_DATE)])
    assert "770001" in capsys.readouterr().out
    cli.main(
        ["report", warehouse_path, "unique_key_violations", "--day", str(AS_OF_DATE)]
    )
    assert "house_version" in capsys.readouterr().out


def test_query_writes_output_to_parquet(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "object_codes_preview", f"{data_dir}/sf0.01", "--output", output_path]
    )
    assert spark.read.parquet(output_path).count() == 50


@pytest.fixture(scope="module")
def stored(spark, village, tmp_path_factory):
    """Return a warehouse loaded with the `village` fixture, plus a self-loop on object 900."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("commands")))
    source_tables = [*tables.REGIONAL_TABLES, tables.HOUSETYPES, tables.CITY_INDEXES]
    run_concurrently(
        spark,
        *[
            partial(warehouse.append, table, village.read(table))
            for table in source_tables
        ],
    )
    warehouse.append(
        tables.ADM_HIERARCHY, frame(spark, tables.ADM_HIERARCHY, edges([(900, 900)]))
    )
    return warehouse


def run(warehouse, command, *options):
    args = cli.parse_arguments([command, str(warehouse.location), *map(str, options)])
    return cli.execute(warehouse.spark, args)


def test_stage_house_zips_runs_standalone(stored):
    run(stored, "stage-house-zips", "--day", AS_OF_DATE)
    assert stored.read(HOUSE_ZIPS).count() == 9


def test_build_localities_runs_standalone(stored):
    run(stored, "build-localities", "--day", AS_OF_DATE)
    assert to_multiset(stored.read(LOCALITY_ZIPS)) == to_multiset(
        [(1, "310101", "с", "Луговка", 6, 4)]
    )


def test_name_cities_updates_only_selected_regions(stored, village):
    store_house_directory(village, stored, AS_OF_DATE)
    city_names_df = run(stored, "name-cities", "--regions", "70-79").select(
        "region", "city_name"
    )
    assert to_multiset(city_names_df.distinct()) == to_multiset(
        [(1, None), (77, "Столица")]
    )


def test_edge_lookup_by_single_id_range_or_list(spark, stored, tmp_path):
    assert to_multiset(
        run(stored, "edges", 1, 105).select("parentobjid")
    ) == to_multiset([[5], [6]])
    assert run(stored, "edges", 77, 1, "--up-to", 6).count() == 2
    requests_df = spark.createDataFrame(
        [(77, 101), (77, 101), (2, 101)], ["region", "objectid"]
    )
    requests_df.write.parquet(str(tmp_path / "requests"))
    run(stored, "store-edges", tmp_path / "requests")
    assert to_multiset(
        stored.read(EDGE_LOOKUP).select("region", "parentobjid")
    ) == to_multiset([(77, 6)])


def test_reports_lineage_exceeding_max_depth(stored):
    assert run(stored, "lineage", 1, 900).count() == 32
    assert to_multiset(stored.read(UNFINISHED_LINEAGES)) == to_multiset([(1, 900)])


def test_empty_tables_truncates_only_specified_tables(stored):
    run(stored, "empty-tables", "housetypes", "addr_obj_params")
    assert stored.read(tables.HOUSETYPES).isEmpty()
    assert stored.read(tables.ADDR_OBJ_PARAMS).isEmpty()
    assert not stored.read(tables.HOUSES).isEmpty()
