"""Tests for dump imports. All XML is synthetic, and some of it is intentionally malformed."""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    to_multiset,
    list_data_files,
    connect_duckdb,
    frame,
    count_max_stage_tasks,
    write_files,
    build_dump_xml,
)
from zipgrove.jobs import portions
from zipgrove.jobs.importing import LOADED_FILES, QUARANTINE, Mode, import_dump
from zipgrove.jobs.portions import (
    BalancedImport,
    BatchedImport,
    assign_balanced_batches,
)
from zipgrove.queries import imports, imports_sql
from zipgrove.sources.dump import Dump, parse_records, list_dump_files
from zipgrove.sources.dump_writer import export_dump, unpack_files
from zipgrove.sources.files import Location
from zipgrove.tables import DUMP_TABLES, HOUSES, HOUSES_PARAMS, HOUSETYPES

NAME = "AS_HOUSES_PARAMS_20241029"


def params(*ids, **attributes):
    return build_dump_xml(
        HOUSES_PARAMS, [{"ID": n, "OBJECTID": 9, **attributes} for n in ids]
    )


@pytest.fixture
def dump_of(spark, tmp_path):
    def write_dump(files, name="full_20241029", tables=(HOUSES_PARAMS,), regions=None):
        write_files(tmp_path / name, files)
        return Dump(Location(spark, str(tmp_path / name)), tables, regions)

    return write_dump


def read_stored_ids(warehouse):
    return to_multiset(warehouse.read(HOUSES_PARAMS).select("region", "id"))


def test_bad_records_and_truncated_files_are_reported_and_skipped(dump_of, warehouse):
    files = {
        f"01/{NAME}_a.xml": params(1, "x", 1, EXTRA="kept") + " \n" * 2000,
        f"01/{NAME}_b.xml": params(2)[:-3],
        f"01/{NAME}_c.xml": "",
        f"02/{NAME}_a.XML": '<PARAMS>\n<PARAM\nID="3" OBJECTID="9" VALUE="a>b/"></PARAM></PARAMS>',
    }
    report = import_dump(
        dump_of(files, name="any name", tables=[HOUSES, HOUSES_PARAMS]), warehouse
    )

    assert to_multiset(report.drop("table_name")) == to_multiset(
        [("01", 3, 2, 3, 2), ("02", 1, 0, 1, 1)]
    )
    assert read_stored_ids(warehouse) == to_multiset([(1, 1), (1, 1), (2, 3)])
    assert warehouse.read(HOUSES).isEmpty()
    (rejected,) = warehouse.read(QUARANTINE).collect()
    assert (rejected.path, rejected.bad_attributes) == (
        f"any name/01/{NAME}_a.xml",
        "ID",
    )
    assert rejected.record == '<PARAM ID="x" OBJECTID="9" EXTRA="kept" />'
    assert warehouse.read(LOADED_FILES).filter("cut_off").count() == 2


def test_unchecked_imports_append_or_replace_without_duplicating_lookup_tables(
    dump_of, warehouse
):
    files = {
        f"01/{NAME}.xml": params(1),
        f"02/{NAME}.xml": params(2),
        "AS_HOUSE_TYPES_20241029.xml": build_dump_xml(
            HOUSETYPES, [{"ID": 1, "DESC": "Дом"}]
        ),
    }
    for _ in range(2):
        import_dump(dump_of(files, tables=[HOUSES_PARAMS, HOUSETYPES]), warehouse)
    assert read_stored_ids(warehouse) == to_multiset([(1, 1), (2, 2)] * 2)
    assert to_multiset(warehouse.read(HOUSETYPES).select("id", "descr")) == to_multiset(
        [(1, "Дом")]
    )

    import_dump(dump_of(files, regions=[1, 3]), warehouse, Mode.REPLACE)
    assert read_stored_ids(warehouse) == to_multiset([(1, 1), (2, 2), (2, 2)])


def test_checked_imports_are_order_independent_and_idempotent(dump_of, warehouse):
    full = dump_of(
        {f"01/{NAME}.xml": params(1, 2, 2, VALUE="full"), f"02/{NAME}.xml": params(1)}
    )
    delta = dump_of({f"01/{NAME}.xml": params(2, 3, VALUE="delta")}, "delta_20241101")
    for dump in (delta, full):
        import_dump(dump, warehouse, Mode.CHECKED)
    files_before = list_data_files(warehouse, HOUSES_PARAMS, region=2)
    import_dump(delta, warehouse, Mode.CHECKED)

    stored_df = warehouse.read(HOUSES_PARAMS, [1]).select("id", "value")
    assert to_multiset(stored_df) == to_multiset(
        [(1, "full"), (2, "delta"), (3, "delta")]
    )
    assert list_data_files(warehouse, HOUSES_PARAMS, region=2) == files_before


def test_delta_from_undated_folder_takes_precedence_or_is_rejected(dump_of, warehouse):
    full_files = {f"01/{NAME}.xml": params(1, 2, VALUE="full", UPDATEDATE="2030-01-01")}
    import_dump(dump_of(full_files), warehouse, Mode.CHECKED)
    delta_files = {"01/AS_HOUSES_PARAMS_20241001_a.xml": params(2, VALUE="delta")}
    import_dump(dump_of(delta_files, "delta_xml"), warehouse, Mode.CHECKED)
    stored_df = warehouse.read(HOUSES_PARAMS).select("value", "dump_date", "from_delta")
    expected = [("full", date(2024, 10, 29), False), ("delta", date(2024, 10, 1), True)]
    assert to_multiset(stored_df) == to_multiset(expected)

    undated_dump = dump_of({"01/AS_HOUSES_PARAMS_20.xml": params(2)}, "inbox")
    with pytest.raises(ValueError, match="named by a date"):
        import_dump(undated_dump, warehouse, Mode.CHECKED)


def test_truncation_check_handles_final_tag_of_any_length(dump_of):
    complete = [
        params(1)[:-1] + " " * 3000 + ">",
        f'<PARAMS NOTE="{"x>" * 3000}" />' + "\n" * 9000,
    ]
    truncated = [
        params(1)[:-1] + " " * 3000,
        '<PARAMS NOTE="/>',
        "x" * 5000,
        " " * 5000,
    ]
    files = {f"01/{NAME}_{n}.xml": text for n, text in enumerate(complete + truncated)}
    listing = dump_of(files).files().sort("path").collect()
    assert [file.cut_off for file in listing] == [False] * len(complete) + [True] * len(
        truncated
    )


def test_paths_with_glob_characters_are_loaded(dump_of, warehouse):
    files = {
        f"01/{NAME}_{{a,b}}.xml": params(1),
        "AS_HOUSE_TYPES_20241029_[1].xml": build_dump_xml(HOUSETYPES, [{"ID": 1}]),
        "AS_HOUSE_TYPES_20241029_{*?.xml": build_dump_xml(HOUSETYPES, [{"ID": 2}]),
    }
    import_dump(dump_of(files, "dump [new]", [HOUSES_PARAMS, HOUSETYPES]), warehouse)
    assert read_stored_ids(warehouse) == to_multiset([(1, 1)])
    assert to_multiset(warehouse.read(HOUSETYPES).select("id")) == to_multiset(
        [[1], [2]]
    )


def test_malformed_and_commented_out_records_are_quarantined(dump_of, warehouse):
    body = '<!-- fine --><PARAM ID="1" OBJECTID="9" VALUE="a & b" /><!-- old: <PARAM /> -->'
    import_dump(dump_of({f"01/{NAME}.xml": f"<PARAMS>{body}</PARAMS>"}), warehouse)
    assert not read_stored_ids(warehouse)
    quarantined = {row.record[:9] for row in warehouse.read(QUARANTINE).collect()}
    assert quarantined == {"<PARAM ID", "<!-- old:", "<PARAM />"}


def test_table_can_be_read_directly_from_dump(dump_of):
    dump = dump_of({f"07/{NAME}.xml": params(1, "x"), f"08/{NAME}.xml": params(2)[:-1]})
    assert to_multiset(dump.read(HOUSES_PARAMS)) == to_multiset(
        [(7, 1, 9, *[None] * 7)]
    )
    assert dump.read(HOUSETYPES).isEmpty()


def test_parser_codegen_stays_below_jit_method_size_limit(dump_of, settings, capsys):
    settings({"spark.sql.adaptive.enabled": "false"})
    parse_records(dump_of({f"01/{NAME}.xml": params(1)}).tags(), DUMP_TABLES).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_missing_dump_raises_instead_of_loading_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Dump(Location(spark, str(tmp_path / "mistyped")))


def test_list_dump_files_filters_by_table_and_region(spark, dump_of, tmp_path):
    dump_of(
        {f"01/{NAME}.xml": "", f"02/{NAME}.xml": "", "01/AS_HOUSES_20241029.xml": ""}
    )
    files_df = list_dump_files(
        Location(spark, str(tmp_path)), [HOUSES_PARAMS], regions=[1]
    )
    assert to_multiset(files_df.select("path")) == to_multiset(
        [[f"full_20241029/01/{NAME}.xml"]]
    )


def test_batched_import_resumes_and_publishes_only_complete_regions(
    dump_of, warehouse, monkeypatch
):
    regions = [1, 2, 2, 2, 2, 3]
    files = {
        f"{region:02}/{NAME}_{n}.xml": params(n, n) for n, region in enumerate(regions)
    }
    dump = dump_of(files)
    expected = [(region, n) for n, region in enumerate(regions)] * 2

    BatchedImport(dump, warehouse, portions=3).run(stop_after=2)
    assert read_stored_ids(warehouse) == to_multiset([(1, 0)] * 2)
    committed_files = list_data_files(warehouse, HOUSES_PARAMS, region=1)

    # The last batch writes its rows but fails before it is marked complete.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(portions, "account_for", lambda *_: 1 / 0)
        BatchedImport(dump, warehouse, portions=3).run()

    report = BatchedImport(dump, warehouse, portions=3).run()
    assert read_stored_ids(warehouse) == to_multiset(expected)
    assert sum(row.rows_loaded for row in report.collect()) == len(expected)
    final_files = list_data_files(warehouse, HOUSES_PARAMS)
    BatchedImport(dump, warehouse, portions=3).run()
    assert committed_files < final_files == list_data_files(warehouse, HOUSES_PARAMS)


def test_batched_import_splits_files_by_size_in_path_order(dump_of, warehouse):
    files = {
        f"{n:02}/{NAME}.xml": params(*range(400 if n == 1 else 80)) for n in range(1, 7)
    }
    BatchedImport(dump_of(files), warehouse, portions=2).run(stop_after=1)
    assert read_stored_ids(warehouse) == to_multiset((1, n) for n in range(400))


@given(st.lists(st.integers(0, 10**6), max_size=40), st.integers(1, 9))
def test_batch_imbalance_is_bounded_by_smallest_file_of_largest_batch(
    sizes, num_batches
):
    batch_ids = assign_balanced_batches(sizes, num_batches)
    batches = [
        [size for size, batch_id in zip(sizes, batch_ids) if batch_id == n + 1]
        for n in range(num_batches)
    ]
    assert sum(map(len, batches)) == len(sizes)
    largest_batch = max(batches, key=sum)
    assert sum(largest_batch) - min(map(sum, batches)) <= min(
        filter(None, largest_batch), default=0
    )


def test_balanced_import_loads_rows_exactly_once_after_failure(
    dump_of, warehouse, monkeypatch
):
    files = {
        f"01/{NAME}_{n}.xml": params(*[n] * size) for n, size in enumerate([60, 30, 30])
    }
    files["AS_HOUSE_TYPES_2024_[1].xml"] = build_dump_xml(HOUSETYPES, [{"ID": 1}])
    dump = dump_of(files | {f"02/{NAME}.xml": ""}, tables=[HOUSES_PARAMS, HOUSETYPES])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(portions, "account_for", lambda *_: 1 / 0)
        BalancedImport(dump, warehouse, portions=2).run()

    report = BalancedImport(dump, warehouse, portions=2).run()
    assert sorted(row.rows_loaded for row in report.collect()) == [60, 61]
    assert read_stored_ids(warehouse) == to_multiset(
        [(1, 0)] * 60 + [(1, 1), (1, 2)] * 30
    )
    assert warehouse.read(HOUSETYPES).count() == 1


def test_small_files_in_a_batch_share_tasks_and_output_files(spark, dump_of, warehouse):
    num_files = 100 + 10 * spark.sparkContext.defaultParallelism
    dump = dump_of({f"0{n % 2}/{NAME}_{n}.xml": params(n) for n in range(num_files)})
    assert (
        count_max_stage_tasks(spark, BalancedImport(dump, warehouse, portions=1).run)
        < num_files / 3
    )
    assert read_stored_ids(warehouse) == to_multiset(
        (n % 2, n) for n in range(num_files)
    )
    assert len(list_data_files(warehouse, HOUSES_PARAMS)) == 2


def test_balanced_import_row_counts_match_single_import(spark, tangled_dir):
    files_df = imports.import_even_portions(spark, tangled_dir, portions=3)
    expected = connect_duckdb(tangled_dir).sql(
        "SELECT table_name, sum(rows_read), sum(rows_loaded) "
        f"FROM ({imports_sql.IMPORT_FULL_DUMP}) GROUP BY ALL"
    )
    totals_df = files_df.groupBy("table_name").sum("rows_read", "rows_loaded")
    assert to_multiset(totals_df) == to_multiset(expected.fetchall())


def test_single_line_file_is_split_across_tasks_without_data_loss(
    spark, warehouse, settings, tmp_path
):
    values = [
        None,
        "",
        " 007 ",
        'a<b>&"c"/>',
        "a\r\nb\tc",
        "ё😀\N{LINE SEPARATOR}",
        "&amp;",
    ]
    valid_rows = [
        {"objectid": n, "value": values[n % 7], "region": 77 * (n > 9)}
        for n in range(700)
    ]
    invalid_rows = [
        {"objectid": -1},
        {"objectid": 10**18},
        {"objectid": 1, "value": "\0"},
    ]
    invalid_rows.append({"objectid": 1, "region": 100})
    folder = Location(spark, str(tmp_path / "full_20241029"))

    df = frame(spark, HOUSES_PARAMS, valid_rows + invalid_rows)
    assert export_dump(df, HOUSES_PARAMS, folder, date(2024, 10, 29)).count() == len(
        invalid_rows
    )
    files = sorted(tmp_path.glob("full_20241029/*/*"))
    assert [file.parent.name for file in files] == ["00", "77"]
    assert all(b"\n" not in file.read_bytes() for file in files)

    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4001",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    dump = Dump(folder, [HOUSES_PARAMS])
    assert dump.tags().rdd.getNumPartitions() > 10
    import_dump(dump, warehouse)
    assert to_multiset(warehouse.read(HOUSES_PARAMS)) == to_multiset(
        frame(spark, HOUSES_PARAMS, valid_rows)
    )


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../outside.xml", "")], "path string, content string"
    )
    with pytest.raises(Exception, match="leads out of the dump folder"):
        unpack_files(files_df, Location(spark, str(tmp_path / "dumps")))
    assert not (tmp_path / "outside.xml").exists()
