"""Streaming job results must be independent of arrival order, batch boundaries and failures."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AS_OF_DATE,
    to_multiset,
    connect_duckdb,
    get_executed_plan,
    frame,
    local_path,
    count_max_stage_tasks,
    write_files,
    write_snapshot,
    build_dump_xml,
)
from zipgrove import Registry, Warehouse
from zipgrove.jobs.importing import QUARANTINE
from zipgrove.queries import streams, streams_sql
from zipgrove.queries.snapshot import POST_DELTA_DATE
from zipgrove.session import MANY_FILES_SETTINGS
from zipgrove.sources.files import Location
from zipgrove.staging import run_concurrently
from zipgrove.streaming import deliveries, monitoring, zips
from zipgrove.streaming.dumps import TRUNCATED_FILES, watch_dumps
from zipgrove.streaming.feeds import drain, read_deliveries
from zipgrove.tables import (
    ADM_HIERARCHY,
    ADM_HIERARCHY_DELTA,
    HOUSES_PARAMS,
    HOUSES_PARAMS_DELTA,
)


def delete_last_commits(warehouse):
    """Delete each checkpoint's last commit to simulate a crash just after the batch was written."""
    for commits_dir in local_path(warehouse.location).glob("_checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            *commits_dir.glob(str(last_batch_id)),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            file.unlink()


@pytest.fixture(scope="module")
def after_a_bumpy_feed(spark, tangled_dir, tmp_path_factory):
    """Return a warehouse whose jobs received out-of-order deliveries and replayed a batch."""
    registry = Registry.from_parquet(spark, tangled_dir)
    root = Location(spark, str(tmp_path_factory.mktemp("feed")))
    warehouse = Warehouse(spark, root / "warehouse")
    warehouse.append(ADM_HIERARCHY, registry.adm_hierarchy.distinct())
    delta_tables = [ADM_HIERARCHY_DELTA, HOUSES_PARAMS_DELTA]
    edges_stream, params_stream = (
        read_deliveries((root / table.name).ensure(), table) for table in delta_tables
    )
    jobs = [
        lambda: deliveries.upsert_deliveries(edges_stream, ADM_HIERARCHY, warehouse),
        lambda: deliveries.deduplicate_deliveries(
            params_stream, HOUSES_PARAMS, warehouse
        ),
        lambda: deliveries.match_edges_with_zips(
            edges_stream, params_stream, warehouse
        ),
        lambda: monitoring.track_hourly_load(params_stream, warehouse),
        lambda: monitoring.track_load_slots(params_stream, warehouse),
        lambda: zips.track_zip_changes(
            params_stream, registry, warehouse, POST_DELTA_DATE
        ),
        lambda: zips.track_settlement_zips(
            params_stream, registry, warehouse, POST_DELTA_DATE
        ),
    ]
    for parity in (1, 0):
        for table in delta_tables:
            batch_df = registry.read(table).filter(F.col("delivery_id") % 2 == parity)
            batch_df.write.parquet(str(root / table.name), mode="append")
        with ThreadPoolExecutor(len(jobs)) as pool:
            list(pool.map(lambda job: drain(job()), jobs))
        delete_last_commits(warehouse)
    return warehouse


RECORDS = deliveries.get_deduplicated_table(HOUSES_PARAMS)
RESULTS = {
    "STREAM_UPSERT_EDGES": lambda warehouse: warehouse.read(ADM_HIERARCHY).drop(
        "delivery_id"
    ),
    "STREAM_DROP_RESENDS": lambda warehouse: warehouse.read(RECORDS),
    "STREAM_EDGE_ZIP_MATCH": lambda warehouse: warehouse.read(
        deliveries.EDGE_ZIP_PAIRS
    ),
    "STREAM_HOURLY_LOAD": lambda warehouse: warehouse.read(monitoring.HOURLY_LOAD).drop(
        "day"
    ),
    "STREAM_LOAD_SESSIONS": lambda warehouse: monitoring.sessionize_load_slots(
        warehouse.read(monitoring.LOAD_SLOTS)
    ),
    "STREAM_ZIP_CHANGES": lambda warehouse: warehouse.read(zips.ZIP_CHANGES),
    "STREAM_SETTLEMENT_ZIPS": lambda warehouse: warehouse.read(
        zips.LIVE_SETTLEMENT_ZIPS
    ),
}


@pytest.mark.parametrize("name", RESULTS)
def test_results_are_unaffected_by_arrival_order_and_batch_replay(
    after_a_bumpy_feed, tangled_dir, name
):
    expected = connect_duckdb(tangled_dir).sql(getattr(streams_sql, name)).fetchall()
    assert to_multiset(RESULTS[name](after_a_bumpy_feed)) == to_multiset(expected)


def test_watch_dumps_quarantines_bad_input_once(spark, warehouse, tmp_path):
    # Synthetic files: the first has a corrupt record, and two of the later ones are truncated.
    def build_params_xml(value, *ids):
        return build_dump_xml(
            HOUSES_PARAMS, [{"ID": n, "OBJECTID": 9, "VALUE": value} for n in ids]
        )

    name = "01/AS_HOUSES_PARAMS_2024"
    batches = [
        {f"delta_20241101/{name}.xml": build_params_xml("delta", 1, "x")},
        {
            f"full_20241029/{name}_a.xml": build_params_xml("full", 1, 2),
            f"full_20241029/{name}_b.xml": build_params_xml("cut off", 3)[:-1],
            f"full_20241029/{name}_c.xml": "",
        },
    ]
    for files in batches:
        write_files(tmp_path / "dumps", files)
        drain(
            watch_dumps(
                Location(spark, str(tmp_path / "dumps")), warehouse, [HOUSES_PARAMS]
            )
        )
        delete_last_commits(warehouse)

    stored_df = warehouse.read(HOUSES_PARAMS).select("id", "value", "from_delta")
    assert to_multiset(stored_df) == to_multiset(
        [(1, "delta", True), (2, "full", False)]
    )
    assert to_multiset(warehouse.read(QUARANTINE).select("raw_id")) == to_multiset(
        [["x"]]
    )
    assert {row.path[-5] for row in warehouse.read(TRUNCATED_FILES).collect()} == {
        "b",
        "c",
    }


def test_stream_import_does_not_create_one_task_per_file(spark, tmp_path):
    num_files = 100 + 10 * spark.sparkContext.defaultParallelism
    files = [
        {
            "path": f"full_20241029/01/AS_HOUSES_PARAMS_2024_{n}.xml",
            "received_at": datetime(2024, 10, 29, tzinfo=UTC),
            "content": build_dump_xml(HOUSES_PARAMS, [{"ID": n, "OBJECTID": n}]),
        }
        for n in range(num_files)
    ]
    snapshot_dir = write_snapshot(tmp_path, {"dump_files": files})
    conf_before = [*map(spark.conf.get, MANY_FILES_SETTINGS)]

    def run_import():
        result_df = streams.stream_dump_import(spark, snapshot_dir)
        assert to_multiset(result_df) == to_multiset(
            [("houses_params", 1, num_files, 0, None)]
        )

    assert count_max_stage_tasks(spark, run_import) < num_files / 3
    assert [*map(spark.conf.get, MANY_FILES_SETTINGS)] == conf_before


def test_join_jobs_keep_no_checkpoint_state(after_a_bumpy_feed):
    state_dirs = local_path(after_a_bumpy_feed.location).glob("_checkpoints/*/state")
    aggregation_jobs = {monitoring.HOURLY_LOAD.name, monitoring.LOAD_SLOTS.name}
    assert {state_dir.parent.name for state_dir in state_dirs} == aggregation_jobs


def test_batch_prunes_partitions_and_does_not_read_registry(
    spark, village, warehouse, tmp_path, monkeypatch
):
    landing = Location(spark, str(tmp_path / "landing")).ensure()
    params_stream = read_deliveries(landing, HOUSES_PARAMS_DELTA)
    edges_stream = read_deliveries(
        Location(spark, str(tmp_path / "edges")).ensure(), ADM_HIERARCHY_DELTA
    )
    trackers = [zips.track_zip_changes, zips.track_settlement_zips]
    run_concurrently(
        spark,
        *[
            partial(track, params_stream, village, warehouse, AS_OF_DATE)
            for track in trackers
        ],
    )

    scans, original_read = [], warehouse.read

    def spy_read(table, only=None):
        if only is not None:
            scans.append((table, only))
        return original_read(table, only)

    monkeypatch.setattr(warehouse, "read", spy_read)
    delivery = {"objectid": 101, "typeid": 5, "value": "770000", "region": 77, "id": 99}
    delivery_df = frame(
        spark,
        HOUSES_PARAMS_DELTA,
        [{**delivery, "dump_date": AS_OF_DATE, "delivery_id": 1}],
    )
    delivery_df.write.parquet(str(landing), mode="append")
    unreadable_registry = Registry(
        lambda table: pytest.fail(f"A restart read {table.name}")
    )
    jobs = [
        track(params_stream, unreadable_registry, warehouse, AS_OF_DATE)
        for track in trackers
    ]
    jobs.append(
        deliveries.deduplicate_deliveries(params_stream, HOUSES_PARAMS, warehouse)
    )
    jobs.append(
        deliveries.match_edges_with_zips(edges_stream, params_stream, warehouse)
    )
    run_concurrently(spark, *[partial(drain, job) for job in jobs])

    assert to_multiset(original_read(zips.ZIP_CHANGES)) == to_multiset(
        [(77, 101, "770001", "770000")]
    )
    assert to_multiset(original_read(zips.LIVE_SETTLEMENT_ZIPS, [77])) == to_multiset(
        [(77, 1, "770000")]
    )
    assert len(dict(scans)) == 9
    for table, partitions in dict(scans).items():
        assert partitions in ([77], [AS_OF_DATE])
        assert re.search(
            rf"PartitionFilters: \[[^]]*{partitions[0]}",
            get_executed_plan(original_read(table, partitions)),
        )
