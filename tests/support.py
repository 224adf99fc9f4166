"""Test helpers for building small tables and dumps and for comparing results."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema

from zipgrove import Registry, tables

AS_OF_DATE = date(2024, 10, 30)
ALWAYS_VALID = {"startdate": date(1900, 1, 1), "enddate": date(2079, 6, 6)}

SNAPSHOT_TABLES = [
    *tables.REGIONAL_TABLES,
    tables.HOUSETYPES,
    tables.ADDHOUSETYPES,
    tables.HOUSES_PARAMS_DELTA,
    tables.ADM_HIERARCHY_DELTA,
    tables.CITY_INDEXES,
    tables.DUMP_FILES,
]


def arrow_table(table, rows):
    """Build an Arrow table. Rows default to region 1, active, always valid and a sequential id."""
    defaults = {"region": 1, "isactive": 1, **ALWAYS_VALID}
    records = [{**defaults, "id": row_id, **row} for row_id, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def frame(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows))


def make_registry(spark, **rows_by_table):
    """Build a registry from rows keyed by table name; all other tables are empty."""
    return Registry(
        lambda table: frame(spark, table, rows_by_table.get(table.name, []))
    )


def write_snapshot(folder, rows_by_table):
    for table in SNAPSHOT_TABLES:
        data = arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(data, folder / f"{table.name}.parquet")
    return str(folder)


def edges(pairs, **columns):
    return [
        {"objectid": child, "parentobjid": parent, **columns} for child, parent in pairs
    ]


def zips(zip_by_house, **columns):
    return [
        {"objectid": house_id, "typeid": 5, "value": zip_code, **columns}
        for house_id, zip_code in zip_by_house.items()
    ]


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    if hasattr(rows, "toArrow"):
        rows = zip(*[column.to_pylist() for column in rows.toArrow().columns])
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table in SNAPSHOT_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def build_dump_xml(table, records, separator=""):
    """Build the XML of a complete dump file. Each record maps attribute names to values."""
    entities = {
        '"': "&quot;",
        "\n": "&#10;",
        "\r": "&#13;",
        "\t": "&#x9;",
        "№": "&#8470;",
    }
    elements = [
        f"<{table.record} "
        + "".join(
            f'{name}="{escape(str(text), entities)}" ' for name, text in record.items()
        )
        + "/>"
        for record in records
    ]
    declaration = '<?xml version="1.0" encoding="utf-8"?>'
    return separator.join(
        [declaration, f"<{table.root}>", *elements, f"</{table.root}>"]
    )


def write_files(folder, contents):
    for path, content in contents.items():
        file = Path(folder, path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode())


def local_path(location):
    return Path(str(location).removeprefix("file:"))


def list_data_files(warehouse, table, region="*"):
    """Return a warehouse table's Parquet files. File names change when the data is rewritten."""
    return set(
        local_path(warehouse.location / table.name).glob(f"region={region}/*.parquet")
    )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def uses_broadcast(df):
    """Return whether the DataFrame's physical plan contains a broadcast exchange."""
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def count_max_stage_tasks(spark, action):
    """Run an action and return the maximum task count across its stages."""
    sc = spark.sparkContext

    def probe_stage_id():
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = probe_stage_id()
    action()
    stages = map(
        sc.statusTracker().getStageInfo, range(first_stage_id, probe_stage_id())
    )
    return max(stage.numTasks for stage in stages if stage)
