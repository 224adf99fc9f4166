from datetime import date

import pytest

from tests.support import (
    AS_OF_DATE,
    to_multiset,
    list_data_files,
    get_executed_plan,
    frame,
    zips,
)
from zipgrove import tables
from zipgrove.jobs import directories as jobs
from zipgrove.operators.aggregates import IntegrityError
from zipgrove.operators.updates import apply_deliveries
from zipgrove.plans import directories
from zipgrove.plans.settlements import build_administrative_tree
from zipgrove.plans.zips import get_min_zips

# Whitespace in these expected values is significant.
HOUSE_LISTS = [
    (
        1,
        "Луговка",
        "310102",
        "ул",
        "Мира",
        "1 Дом, 10 Дом Корпус А Строение 3,2 Дом,  Гараж ",
    ),
    (1, "Луговка", "310102", "пер", "Мира", "5 "),
    (1, None, "310050", "г", "Светлый", "1 Дом "),
    (77, "Столица", "770001", "ул", "Новая", "1 Дом "),
]
STREET_LISTS = [
    (1, "Луговка", "310102", "Мира, Мира"),
    (1, None, "310050", "Светлый"),
    (77, "Столица", "770001", "Новая"),
]


def test_rebuild_skips_completed_tables_only_when_resuming(
    village, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "store_streets_by_zip", lambda *_: 1 / 0)
        jobs.rebuild_directories(village, warehouse, AS_OF_DATE)
    completed_files = list_data_files(warehouse, jobs.HOUSE_DIRECTORY)

    counts = dict(jobs.rebuild_directories(village, warehouse, AS_OF_DATE).collect())
    assert counts == dict(
        house_directory=7, street_zips=4, streets_by_zip=3, houses_by_street=4
    )
    assert list_data_files(warehouse, jobs.HOUSE_DIRECTORY) == completed_files
    assert to_multiset(warehouse.read(jobs.HOUSES_BY_STREET)) == to_multiset(
        HOUSE_LISTS
    )
    assert to_multiset(warehouse.read(jobs.STREETS_BY_ZIP)) == to_multiset(STREET_LISTS)

    jobs.rebuild_directories(village.in_regions([77]), warehouse, AS_OF_DATE)
    assert to_multiset(warehouse.read(jobs.HOUSES_BY_STREET)) == to_multiset(
        HOUSE_LISTS[-1:]
    )


def test_lookup_house_pushes_key_filter_down_to_scans(village, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    house_df = directories.lookup_house(village, AS_OF_DATE, 1, 102)
    street_fields = (1, 102, 6, 8, "310102", "ул", "Мира")
    assert to_multiset(house_df) == to_multiset(
        [(*street_fields, "Дом", "10", "Корпус", "А", "Строение", "3")]
    )
    assert get_executed_plan(house_df).count("LessThanOrEqual(objectid,102)") == 3
    scans = [
        line for line in get_executed_plan(house_df).splitlines() if "FileScan" in line
    ]
    objectid_scans = [scan for scan in scans if "objectid" in scan]
    assert all(
        "(objectid,102)" in scan or "EqualTo(objectid,6)" in scan
        for scan in objectid_scans
    )


def test_each_large_input_is_shuffled_once(village, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # One shuffle each for houses, zips and edges, then the join on parent id, plus five shuffles
    # of the small address object data.
    plan = get_executed_plan(directories.house_directory(village, AS_OF_DATE))
    assert plan.count("Exchange hashpartitioning(objectid") <= 3 + 5
    assert plan.count("Exchange hashpartitioning(parentobjid") == 2

    house_zips_df = get_min_zips(village.houses_params, AS_OF_DATE)
    plan = get_executed_plan(
        build_administrative_tree(village).at_parents(house_zips_df)
    )
    assert plan.count("Exchange hashpartitioning") == 3


def test_name_cities_overwrites_with_null_and_reports_ambiguous_matches(
    spark, village, warehouse
):
    jobs.store_house_directory(village, warehouse, AS_OF_DATE)
    jobs.name_cities(jobs.store_city_list(village, warehouse), warehouse)
    region_77_files = list_data_files(warehouse, jobs.HOUSE_DIRECTORY, region=77)

    conflicting_rows = [
        {"code": code, "city_name": name} for code in (310102, 999999) for name in "АБ"
    ]
    cities_df = directories.city_list(
        frame(spark, tables.CITY_INDEXES, conflicting_rows)
    )
    with pytest.raises(IntegrityError):
        jobs.name_cities(cities_df, warehouse, [1], strict=True)
    directory_df = jobs.name_cities(cities_df, warehouse, [1])
    assert to_multiset(
        directory_df.select("region", "city_name").distinct()
    ) == to_multiset([(1, None), (77, "Столица")])
    assert to_multiset(warehouse.read(jobs.AMBIGUOUS_CITIES)) == to_multiset(
        [("310102", "А"), ("310102", "Б")]
    )
    assert (
        list_data_files(warehouse, jobs.HOUSE_DIRECTORY, region=77) == region_77_files
    )


def test_incremental_refresh_matches_full_rebuild(spark, village, warehouse):
    jobs.store_house_directory(village, warehouse, AS_OF_DATE)
    region_77_files = list_data_files(warehouse, jobs.HOUSE_DIRECTORY, region=77)
    # House 101's zip row is reassigned to house 104, and house 102's zip row expires.
    refresh_date = date(2024, 11, 30)
    reassigned_rows = zips({104: "310555"}, id=1, dump_date=refresh_date, delivery_id=1)
    deliveries_df = frame(spark, tables.HOUSES_PARAMS_DELTA, reassigned_rows)

    city_indexes_df = frame(
        spark, tables.CITY_INDEXES, [{"code": 310555, "city_name": "Новая"}]
    )
    jobs.store_city_list(village.replacing(city_indexes=city_indexes_df), warehouse)
    changes_df = jobs.refresh_house_directory(
        village, deliveries_df, warehouse, AS_OF_DATE, refresh_date
    )
    expected = [("removed", 101), ("removed", 102), ("added", 104)]
    assert to_multiset(changes_df.select("status", "h_objectid")) == to_multiset(
        expected
    )
    updated_registry = village.replacing(
        houses_params=apply_deliveries(village.houses_params, deliveries_df)
    )
    directory_df = warehouse.read(jobs.HOUSE_DIRECTORY).drop("city_name")
    assert to_multiset(directory_df) == to_multiset(
        directories.house_directory(updated_registry, refresh_date)
    )
    city_names_df = (
        warehouse.read(jobs.HOUSE_DIRECTORY).select("h_objectid", "city_name").dropna()
    )
    assert to_multiset(city_names_df) == to_multiset([(104, "Новая")])
    assert (
        list_data_files(warehouse, jobs.HOUSE_DIRECTORY, region=77) == region_77_files
    )
