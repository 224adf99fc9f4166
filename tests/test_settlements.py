from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.support import (
    AS_OF_DATE,
    to_multiset,
    list_data_files,
    frame,
    write_files,
    build_dump_xml,
    zips,
)
from zipgrove import tables
from zipgrove.jobs import settlements as jobs
from zipgrove.operators.aggregates import IntegrityError
from zipgrove.plans import integrity, lookups, settlements
from zipgrove.sources.files import Location

# A wrong zip for the village identifies the bug: 310000 means dates were ignored, 310001 that an
# inactive street was traversed, 310050 that an inactive edge was followed, and 310102 that an
# inactive house was excluded.
VILLAGE = (1, "310101", "с", "Луговка", 6, 4)
SETTLEMENTS = [
    (1, "310050", "Респ", "Северная", 1, 1),
    (1, "310101", "р-н", "Озёрный", 2, 2),
    VILLAGE,
    (1, "310050", "г", "Светлый", 5, 5),
    (77, "770001", "г", "Столица", 1, 1),
]


def with_extra_rows(registry, table, rows):
    existing_df = registry.read(table)
    return registry.replacing(
        **{table.name: existing_df.union(frame(existing_df.sparkSession, table, rows))}
    )


def test_stores_settlement_zips_then_adds_codes(village, warehouse):
    assert to_multiset(
        jobs.store_settlement_zips(village, warehouse, AS_OF_DATE)
    ) == to_multiset(SETTLEMENTS)
    codes = (golden.GUID.lower(), "01202", "0100100", None)
    expected = [
        (*row, *(codes if row == VILLAGE else [None] * 4)) for row in SETTLEMENTS
    ]
    assert to_multiset(
        jobs.add_settlement_codes(village, warehouse, AS_OF_DATE)
    ) == to_multiset(expected)


def test_locality_zips_exclude_city_level_and_above(village):
    assert to_multiset(settlements.locality_zips(village, AS_OF_DATE)) == to_multiset(
        [VILLAGE]
    )


def test_conflicting_zips_are_reported_or_raise_in_strict_mode(village, warehouse):
    conflicting_registry = with_extra_rows(
        village, tables.HOUSES_PARAMS, zips({101: "310999"}, id=99)
    )
    with pytest.raises(IntegrityError, match="conflicting zips"):
        jobs.store_house_zips(conflicting_registry, warehouse, AS_OF_DATE, strict=True)
    assert warehouse.read(jobs.HOUSE_ZIPS).isEmpty()

    assert (
        jobs.store_house_zips(conflicting_registry, warehouse, AS_OF_DATE).count() == 9
    )
    assert to_multiset(warehouse.read(jobs.ZIP_CONFLICTS)) == to_multiset(
        [(1, 101, "310102", 2)]
    )


def test_strict_unique_key_check_raises_on_duplicate_row(village):
    with pytest.raises(IntegrityError, match="house_version"):
        integrity.unique_key_violations(village, AS_OF_DATE, strict=True)


def test_reports_duplicate_active_row_and_malformed_guid(village, warehouse):
    conflicting_row = {
        "id": 99,
        "objectid": 4,
        "name": "Новая",
        "level": 6,
        "objectguid": "xyz",
    }
    registry = with_extra_rows(village, tables.ADDRESSOBJECTS, [conflicting_row])
    assert jobs.store_settlement_zips(registry, warehouse, AS_OF_DATE).count() == len(
        SETTLEMENTS
    )
    assert to_multiset(warehouse.read(jobs.NAME_CONFLICTS)) == to_multiset([(1, 4, 2)])
    with pytest.raises(IntegrityError, match="malformed GUIDs"):
        jobs.add_settlement_codes(registry, warehouse, AS_OF_DATE, strict=True)
    assert to_multiset(warehouse.read(jobs.MALFORMED_GUIDS)) == to_multiset(
        [(1, 4, "xyz")]
    )


def test_refresh_allows_zips_to_increase_and_skips_unchanged_regions(
    spark, village, warehouse
):
    table = jobs.SETTLEMENT_ZIPS
    warehouse.append(table, spark.createDataFrame(SETTLEMENTS, table.schema))
    jobs.add_settlement_codes(village, warehouse, AS_OF_DATE)
    files_before = list_data_files(warehouse, jobs.SETTLEMENT_ZIPS, region=77)

    updated_registry = village.replacing(
        houses_params=village.houses_params.filter("objectid != 108")
    )
    diff_df = jobs.refresh_settlement_zips(updated_registry, warehouse, AS_OF_DATE)
    expected_changes = [
        (1, objectid, "310101", "310102", "changed") for objectid in (2, 4)
    ]
    assert to_multiset(diff_df.filter("status != 'same'")) == to_multiset(
        expected_changes
    )
    stored_df = warehouse.read(jobs.SETTLEMENT_ZIPS).filter("objectid = 4")
    assert to_multiset(stored_df.select("zip_code", "okato")) == to_multiset(
        [("310102", "01202")]
    )
    assert list_data_files(warehouse, jobs.SETTLEMENT_ZIPS, region=77) == files_before


def test_refresh_adds_codes_to_new_settlements(spark, village, warehouse):
    table = jobs.SETTLEMENT_ZIPS
    warehouse.append(table, spark.createDataFrame(SETTLEMENTS[:2], table.schema))
    jobs.add_settlement_codes(village, warehouse, AS_OF_DATE)
    jobs.refresh_settlement_zips(village, warehouse, AS_OF_DATE)
    added_df = (
        warehouse.read(table).filter("objectid = 4").select("objectguid", "okato")
    )
    assert to_multiset(added_df) == to_multiset([(golden.GUID.lower(), "01202")])


def test_pipeline_resumes_after_completed_stages(
    spark, warehouse, tmp_path, monkeypatch
):
    period = {"STARTDATE": "2020-01-01", "ENDDATE": "2020-12-31"}
    records = {
        tables.ADDRESSOBJECTS: [
            {"ID": 1, "OBJECTID": 1, "NAME": "Село", "LEVEL": 6, "ISACTIVE": 1}
        ],
        tables.HOUSES_PARAMS: [
            {"ID": 1, "OBJECTID": 2, "TYPEID": 5, "VALUE": "012300", **period}
        ],
        tables.ADM_HIERARCHY: [
            {"ID": n, "OBJECTID": n, "PARENTOBJID": n - 1, "ISACTIVE": 1}
            for n in (1, 2)
        ],
    }
    files = {
        f"05/{table.prefix}_2020.xml": build_dump_xml(table, records[table])
        for table in records
    }
    write_files(tmp_path / "dump", files)
    dump = Location(spark, str(tmp_path / "dump"))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "store_house_zips", lambda *_: 1 / 0)
        jobs.dump_to_settlements(dump, warehouse, date(2020, 6, 1))
    monkeypatch.setattr(jobs, "import_dump", lambda *_: pytest.fail("imported twice"))
    # When no as-of date is given, the restart must reuse the date of the original run.
    stored_df = jobs.dump_to_settlements(dump, warehouse)
    assert to_multiset(stored_df.select("region", "name", "zip_code")) == to_multiset(
        [(5, "Село", "012300")]
    )


def test_lineage_branches_on_historical_edges_and_names(village, caplog):
    lineage_df = lookups.lookup_lineage(village, 1, 105)
    expected = [
        (1, 105),
        (1, 105),
        (2, 5),
        (2, 6),
        (3, 1),
        (3, 4),
        (3, 4),
        (4, 2),
        (5, 1),
    ]
    assert to_multiset(lineage_df.select("depth", "objectid")) == to_multiset(expected)
    assert lookups.unfinished_lineages(lineage_df, village, max_depth=5).isEmpty()

    truncated_df = lookups.lookup_lineage(village, 1, 105, max_depth=4)
    assert caplog.text.count("goes on beyond depth") == 1
    assert to_multiset(truncated_df) == to_multiset(
        lineage_df.filter(F.col("depth") <= 4)
    )
    assert to_multiset(
        lookups.unfinished_lineages(truncated_df, village, max_depth=4)
    ) == to_multiset([(1, 105)])
