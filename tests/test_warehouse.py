from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    uses_broadcast,
    list_data_files,
    get_executed_plan,
    frame,
    local_path,
    zips,
)
from zipgrove import Warehouse, staging
from zipgrove.jobs import maintenance, storage
from zipgrove.sources.files import Location
from zipgrove.tables import HOUSES_PARAMS, HOUSES_PARAMS_DELTA, Table

NOTES = Table("notes", "region bigint, id bigint, note string", key=("id", "region"))
ROWS = [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")]


@pytest.fixture
def notes(spark):
    return lambda rows: spark.createDataFrame(rows, NOTES.schema)


@pytest.fixture
def filled(warehouse, notes):
    warehouse.append(NOTES, notes(ROWS))
    return warehouse


def reopen_warehouse(warehouse):
    """Open the same location in another namespace to simulate a new session with an empty catalog."""
    return Warehouse(
        warehouse.spark, warehouse.location, f"{warehouse.namespace}_again"
    )


def test_append_matches_columns_by_name_and_keeps_existing_files(filled, notes):
    files_before = list_data_files(filled, NOTES)
    filled.append(NOTES, notes(ROWS[:1]).select("note", "id", "region"))
    assert to_multiset(filled.read(NOTES)) == to_multiset(ROWS + ROWS[:1])
    assert files_before < list_data_files(filled, NOTES)


def test_supports_concurrent_appends(spark, warehouse):
    def append_region(region):
        df = spark.range(region * 100_000, numPartitions=4).withColumn(
            "region", F.lit(region)
        )
        warehouse.append(NOTES, df)

    staging.run_concurrently(
        spark, *[partial(append_region, region) for region in range(1, 9)]
    )
    counts_df = warehouse.read(NOTES).groupBy("region").count()
    assert to_multiset(counts_df) == to_multiset(
        (region, region * 100_000) for region in range(1, 9)
    )


def test_replace_overwrites_only_listed_partitions(filled, notes):
    files_before = list_data_files(filled, NOTES, region=3)
    stored_df = filled.replace(
        NOTES, notes([(1, 9, "new"), (3, 9, "out of scope")]), [1, 2, 2, 50]
    )
    assert to_multiset(stored_df) == to_multiset([(1, 9, "new"), (3, 1, "d")])
    assert list_data_files(filled, NOTES, region=3) == files_before


def test_replace_and_truncate_remove_all_existing_rows(filled, notes):
    assert to_multiset(filled.replace(NOTES, notes([(4, 1, "x")]))) == to_multiset(
        [(4, 1, "x")]
    )
    filled.truncate(NOTES)
    assert (
        filled.read(NOTES).isEmpty() and reopen_warehouse(filled).read(NOTES).isEmpty()
    )


def test_read_by_region_prunes_partitions(filled):
    assert "PartitionFilters: [region" in get_executed_plan(filled.read(NOTES, [1, 2]))


def test_rows_and_added_columns_persist_without_catalog(filled):
    filled.add_columns(NOTES, "note string, size bigint")
    filled.rewrite(NOTES, lambda df: df.withColumn("size", F.lit(5)), [2])
    expected = [(*row, 5 if row[0] == 2 else None) for row in ROWS]
    assert to_multiset(reopen_warehouse(filled).read(NOTES)) == to_multiset(expected)


def test_failed_rewrite_preserves_existing_rows(filled):
    with pytest.raises(PySparkException, match="disk full"):
        filled.rewrite(NOTES, lambda df: df.filter(F.raise_error("disk full").isNull()))
    assert to_multiset(filled.read(NOTES)) == to_multiset(ROWS)
    assert to_multiset(filled.rewrite(NOTES, lambda df: df)) == to_multiset(ROWS)


def test_merge_failure_during_file_swap_loses_no_data(filled, notes, monkeypatch):
    def fail_mid_publish(*_):
        for file in list_data_files(filled, NOTES, region=1):
            file.unlink()
        raise ConnectionError

    changes_df = notes([(1, 2, "changed")])
    monkeypatch.setattr(filled, "_publish", fail_mid_publish)
    with pytest.raises(ConnectionError):
        filled.merge(NOTES, changes_df)

    restarted = reopen_warehouse(filled)
    expected = [ROWS[0], (1, 2, "changed"), *ROWS[2:]]
    assert to_multiset(restarted.merge(NOTES, changes_df)) == to_multiset(expected)
    # Recovery publishes the staged rows only once, not before every subsequent write.
    restarted.merge(NOTES, notes([(1, 3, "e")]))
    assert to_multiset(restarted.merge(NOTES, changes_df)) == to_multiset(
        [*expected, (1, 3, "e")]
    )


def test_interrupted_rewrite_is_not_replayed_after_truncate(filled, notes, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filled, "_publish", lambda *_: 1 / 0)
        filled.rewrite(NOTES, lambda df: df)
    filled.truncate(NOTES)
    filled.append(NOTES, notes([(4, 1, "x")]))
    assert to_multiset(filled.read(NOTES)) == to_multiset([(4, 1, "x")])


def test_merge_rewrites_only_files_with_changed_keys(filled, notes):
    files_before = list_data_files(filled, NOTES)
    filled.append(NOTES, notes([(1, 7, "x"), (1, 8, "y"), (1, 9, "z")]))
    changes_df = notes([(1, 7, "changed"), (1, 8, None), (2, 5, "new")])
    merged_df = filled.merge(NOTES, changes_df, deleted=F.isnull("note"))

    assert to_multiset(merged_df) == to_multiset(
        [*ROWS, (1, 7, "changed"), (1, 9, "z"), (2, 5, "new")]
    )
    assert files_before < list_data_files(filled, NOTES)
    warehouse_dir = local_path(filled.location)
    assert [path.name for path in warehouse_dir.rglob("_*")] == ["_warehouse.json"]


def test_merge_archives_files_from_previous_run(filled, notes):
    (old_file,) = list_data_files(filled, NOTES, region=3)
    merged_df = reopen_warehouse(filled).merge(NOTES, notes([(3, 1, "changed")]))
    assert to_multiset(merged_df) == to_multiset([*ROWS[:3], (3, 1, "changed")])
    assert (
        local_path(filled.location) / "_replaced/notes/region=3" / old_file.name
    ).exists()


def test_merge_interrupted_between_file_moves_is_recovered(filled, notes, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "retire_files", lambda *_: 1 / 0)
        filled.merge(NOTES, notes([(3, 1, "changed")]))
    restarted = reopen_warehouse(filled)
    restarted.append(NOTES, notes([]))
    assert to_multiset(restarted.read(NOTES)) == to_multiset(
        [*ROWS[:3], (3, 1, "changed")]
    )


def test_upsert_prefers_delivered_rows_and_rewrites_only_affected_regions(
    spark, warehouse
):
    existing_rows = [
        *zips({1: "old"}, updatedate=date(2030, 1, 1)),
        *zips({2: "kept"}, region=2),
    ]
    warehouse.append(HOUSES_PARAMS, frame(spark, HOUSES_PARAMS, existing_rows))
    files_before = list_data_files(warehouse, HOUSES_PARAMS, region=2)
    deliveries = [
        *zips({1: None}, id=1, dump_date=date(2024, 11, 5), delivery_id=1),
        *zips({1: "late"}, id=1, dump_date=date(2024, 11, 1), delivery_id=2),
    ]
    for _ in range(2):
        merged_df = maintenance.load_upsert(
            warehouse, HOUSES_PARAMS, frame(spark, HOUSES_PARAMS_DELTA, deliveries)
        )
        assert to_multiset(merged_df.select("objectid", "value")) == to_multiset(
            [(1, None), (2, "kept")]
        )
    assert list_data_files(warehouse, HOUSES_PARAMS, region=2) == files_before


def test_clustering_sorts_each_file_and_refreshes_statistics(
    spark, warehouse, tangled_dir
):
    params_df = spark.read.parquet(f"{tangled_dir}/houses_params.parquet")
    warehouse.append(HOUSES_PARAMS, params_df)
    storage.cluster_table(warehouse, HOUSES_PARAMS)

    assert to_multiset(warehouse.read(HOUSES_PARAMS)) == to_multiset(params_df)
    for file in list_data_files(warehouse, HOUSES_PARAMS):
        file_rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [
            [(row[key] is None, row[key]) for key in HOUSES_PARAMS.order]
            for row in file_rows
        ]
        assert sort_keys == sorted(sort_keys)
    column_stats = spark.sql(
        f"DESCRIBE EXTENDED {warehouse.name_of(HOUSES_PARAMS)} typeid"
    ).collect()
    assert dict(column_stats)["max"] == "10"


def test_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path))


def test_rejects_table_name_registered_at_another_location(spark, notes, tmp_path):
    warehouse_dir = str(tmp_path / "склад 1%20")
    Warehouse(spark, warehouse_dir, "taken").append(NOTES, notes(ROWS))
    assert to_multiset(
        Warehouse(spark, warehouse_dir, "taken").read(NOTES)
    ) == to_multiset(ROWS)
    with pytest.raises(ValueError, match="already stands for"):
        Warehouse(spark, str(tmp_path / "other"), "taken").truncate(NOTES)


def test_only_directories_created_by_current_run_can_be_deleted(spark, tmp_path):
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).discard()
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).make()


def test_staging_uses_shared_directory_and_cleans_up_on_scope_exit(
    spark, settings, tmp_path
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({staging.SHARED_FOLDER_SETTING: str(tmp_path)})
    with staging.scratch_scope():
        assert staging.stage(spark.range(3)).count() == 3
        assert local_path(staging.create_scratch_folder(spark)).parent == tmp_path
    assert not list(tmp_path.iterdir())


def test_large_merge_does_not_broadcast_keys(spark, filled, monkeypatch):
    broadcast_flags, original_swap = [], filled._swap

    def spy_swap(table, rows, *args, **kwargs):
        broadcast_flags.append(uses_broadcast(rows))
        original_swap(table, rows, *args, **kwargs)

    monkeypatch.setattr(filled, "_swap", spy_swap)
    changes_df = spark.range(150_000).selectExpr("1L AS region", "id", "'new' AS note")
    merged_df = filled.merge(NOTES, staging.stage(changes_df), rank=["note"])
    assert to_multiset(merged_df.groupBy("note").count()) == to_multiset(
        [("new", 150_000), ("c", 1), ("d", 1)]
    )
    assert broadcast_flags == [False]
