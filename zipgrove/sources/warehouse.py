"""Parquet tables stored under one directory and registered in one Spark catalog namespace."""

from __future__ import annotations

import hashlib
import json
import logging
import re
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from zipgrove.operators.filters import project_to_schema
from zipgrove.operators.joins import hint_shuffle_if_large, semi_join, anti_join
from zipgrove.operators.ordering import repartition_by_salted_range
from zipgrove.operators.updates import upsert_by_rank
from zipgrove.sources.files import Location, literal_glob
from zipgrove.tables import Table

log = logging.getLogger(__name__)

Partitions = Iterable[int | str] | None

# Prefix of the staging directories that hold a write's output until it is published.
_PENDING_DIR = "_pending"
_PLAN_FILE = "_plan.json"


class Warehouse:
    """Creates, loads and updates tables.

    All state is stored in the warehouse directory, so it can be reopened from a new session even
    if the catalog is not persistent. A `partitions` argument lists values of the table's
    partition column, usually regions; files in all other partitions are left untouched.
    Except for appends, each partition supports only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Location,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, location)
        digest = hashlib.sha256(str(self.location).encode()).hexdigest()[:12]
        self.namespace = namespace or f"zipgrove_{digest}"
        if not re.fullmatch(r"\w+", self.namespace, re.ASCII):
            raise ValueError(f"Not a valid namespace: {namespace!r}")
        self._schemas: dict[str, StructType] = {}
        self._folders: dict[str, Location] = {}
        self._lock = threading.Lock()
        self._claim_folder()
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION :location",
            {"location": str(self.location)},
        )

    def name_of(self, table: Table) -> str:
        """Return the table's qualified Spark SQL name."""
        return f"`{self.namespace}`.`{table.name}`"

    def create(self, table: Table) -> StructType:
        """Create the table if it does not exist. Returns its schema, including added columns."""
        with self._lock:
            if table.name not in self._schemas:
                self._schemas[table.name] = self._register(table)
            return self._schemas[table.name]

    def add_partitions(self, table: Table, values: Iterable[int | str]) -> None:
        """Create an empty partition for each value that does not have one."""
        self.create(table)
        clauses = " ".join(
            f"PARTITION ({table.partition} = {str(value)!r})" for value in values
        )
        self.spark.sql(f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {clauses}")

    def add_columns(self, table: Table, ddl: str) -> None:
        """Add any columns in `ddl` that the table lacks. They are null for existing rows."""
        schema = self.create(table)
        new_fields = [
            field for field in StructType.fromDDL(ddl) if field.name not in schema.names
        ]
        if not new_fields:
            return
        catalog_columns = self.spark.table(self.name_of(table)).columns
        if missing_columns := StructType(
            [field for field in new_fields if field.name not in catalog_columns]
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD COLUMNS ({missing_columns.toDDL()})"
            )
        self._schemas[table.name] = StructType(schema.fields + new_fields)
        self._schema_file(table).write_json(self._schemas[table.name].jsonValue())

    def partitions(self, table: Table) -> list[int | str]:
        """List the partition values in the catalog, including empty partitions."""
        schema = self.create(table)
        if not table.partition:
            return []
        value_type = (
            int if isinstance(schema[table.partition].dataType, LongType) else str
        )
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name_of(table)}"
        ).collect()
        return [value_type(_parse_partition_value(row[0])) for row in partition_rows]

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        columns = self.create(table).names
        df = self.spark.table(self.name_of(table)).select(columns)
        return _filter_partitions(table, df, partitions)

    def append(
        self, table: Table, df: DataFrame, gather: bool = True, load: str | None = None
    ) -> None:
        """Append rows by column name, without validating or sorting. Missing columns become null.

        Disable `gather` to skip the shuffle if the rows are already clustered by partition. Plain
        appends can run concurrently. An append with a `load` ID is recovered after a failure and
        is idempotent: its rows are added only once, however often it is retried.
        """
        df = project_to_schema(df, self.create(table))
        self._finish_pending(table, None)
        if not (load and self._receipt(table, load).exists()):
            self._swap(
                table, _rebalance_by_partition(table, df) if gather else df, load=load
            )

    def truncate(self, table: Table) -> None:
        """Remove all rows."""
        self._finish_pending(table, None)
        self._insert(table, self._overwrite(table, "static"), self._no_rows(table))

    def replace(
        self, table: Table, df: DataFrame, partitions: Partitions = None
    ) -> DataFrame:
        """Overwrite the table, or only the given partitions, with `df` and return the updated table.

        Target partitions that receive no rows are emptied. Old partitions stay readable until
        all new files are written. Use `rewrite` if `df` is derived from the table itself.
        """
        partitions = None if partitions is None else list(partitions)
        df = _filter_partitions(
            table, project_to_schema(df, self.create(table)), partitions
        )
        self._finish_pending(table, partitions)
        self._overwrite_with(table, df, partitions)
        return self.read(table)

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions = None,
    ) -> DataFrame:
        """Overwrite existing rows with the result of `transform` and return the updated table.

        The new rows are staged before the table is modified. A failure during staging leaves the
        old rows intact. After a later failure, the next write to these partitions first completes
        the interrupted rewrite.
        """
        partitions = None if partitions is None else list(partitions)
        if partitions == []:
            return self.read(table)
        self._finish_pending(table, partitions)
        transformed_df = project_to_schema(
            transform(self.read(table, partitions)), self.create(table)
        )
        transformed_df = _filter_partitions(table, transformed_df, partitions)
        with self._saving(table) as staging_dir:
            transformed_df.write.parquet(str(staging_dir), mode="append")
        self._commit(table, staging_dir, {"only": partitions})
        return self.read(table)

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        rank: Sequence[str] = (),
        deleted: Column | bool = False,
    ) -> DataFrame:
        """Upsert changes by the table's key, rewriting only the files that contain a changed key.

        Without `rank`, each change replaces the existing rows with its key, or just deletes them
        if it matches `deleted`. With `rank`, the row that sorts highest by those columns is kept,
        whether existing or new. The merge is idempotent. `changes` should be cheap to scan.

        The merged rows are written once, to a staging directory, and committed as in `rewrite`.
        Replaced files written by an earlier run are archived in the ``_replaced`` directory.
        """
        schema = self.create(table)
        affected_partitions = (
            collect_partition_values(changes, table.partition)
            if table.partition
            else None
        )
        if affected_partitions == []:
            return self.read(table)
        self._finish_pending(table, affected_partitions)
        change_count = changes.count()
        affected_files = self._files_with_keys(
            table, hint_shuffle_if_large(changes, change_count), affected_partitions
        )
        folder = self._folders[table.name]
        paths = [literal_glob(f"{folder}/{file}") for file in affected_files]
        existing_df = (
            self.spark.read.schema(schema)
            .option("basePath", str(folder))
            .parquet(*paths)
        )
        existing_df = hint_shuffle_if_large(existing_df, change_count)
        if rank:
            merged_df = upsert_by_rank(
                existing_df, project_to_schema(changes, schema), table.key, rank
            )
        else:
            upserts_df = project_to_schema(changes.filter(~F.lit(deleted)), schema)
            merged_df = anti_join(existing_df, changes, table.key).unionByName(
                upserts_df
            )
        self._swap(
            table,
            _sort_within_partitions(table, _rebalance_by_partition(table, merged_df)),
            affected_partitions,
            replaced=affected_files,
        )
        return self.read(table)

    def analyze(self, table: Table) -> None:
        """Refresh the table and column statistics that Spark uses to plan joins."""
        self.create(table)
        self.spark.sql(
            f"ANALYZE TABLE {self.name_of(table)} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def _claim_folder(self) -> None:
        """Require an empty directory or existing warehouse, to avoid overwriting unrelated files."""
        marker = self.location / "_warehouse.json"
        if not marker.exists():
            if self.location.glob("*", folders=True) or self.location.glob(
                "[!._]*", folders=False
            ):
                raise FileExistsError(
                    f"{self.location} is neither empty nor a warehouse"
                )
            marker.write_json({"made_by": "zipgrove"})

    def _register(self, table: Table) -> StructType:
        """Register a table in the catalog, recovering any data written by an earlier session."""
        saved_schema = self._schema_file(table).read_json()
        schema = StructType.fromJson(saved_schema) if saved_schema else table.schema
        folder = self._folders[table.name] = self.location / table.name
        if self.spark.catalog.tableExists(self.name_of(table)):
            self._check_registered_at(table, folder)
        else:
            folder_existed = folder.exists()
            partition_clause = (
                f"PARTITIONED BY ({table.partition})" if table.partition else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({schema.toDDL()}) "
                f"USING parquet {partition_clause} LOCATION :folder",
                {"folder": str(folder.ensure())},
            )
            if folder_existed and table.partition:
                self.spark.catalog.recoverPartitions(self.name_of(table))
        return schema

    def _check_registered_at(self, table: Table, folder: Location) -> None:
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name_of(table)} AS JSON"
        ).first()[0]
        catalog_location = Location(self.spark, json.loads(metadata_json)["location"])
        if str(catalog_location) != str(folder):
            raise ValueError(
                f"{self.name_of(table)} already stands for a table at {catalog_location}"
            )

    def _files_with_keys(
        self, table: Table, changes: DataFrame, partitions: list | None
    ) -> list[str]:
        """List table-relative paths of files containing a key in `changes`. Reads only key columns."""
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -2 if table.partition else -1
        )
        existing_df = _filter_partitions(
            table, self.spark.table(self.name_of(table)), partitions
        )
        keys_df = existing_df.select(*table.key, relative_path.alias("file"))
        return [
            *map(
                unquote,
                collect_partition_values(
                    semi_join(keys_df, changes, table.key), "file"
                ),
            )
        ]

    def _swap(
        self,
        table: Table,
        df: DataFrame,
        partitions: list | None = None,
        replaced: Sequence[str] = (),
        load: str | None = None,
    ) -> None:
        """Stage `df` as data files, then move them into the table and remove the `replaced` files."""
        with self._saving(table) as staging_dir:
            df.write.parquet(
                str(staging_dir), mode="append", partitionBy=table.partition
            )
        staged_files = staging_dir.glob(
            "*=*/part-*" if table.partition else "part-*", folders=False
        )
        added_files = [file.removeprefix(f"{staging_dir}/") for file in staged_files]
        plan = {
            "only": partitions,
            "added": added_files,
            "replaced": list(replaced),
            "load": load,
        }
        self._commit(table, staging_dir, plan, recorded=bool(replaced or load))

    @contextmanager
    def _saving(self, table: Table) -> Iterator[Location]:
        """Yield a new staging directory, deleting it if the write fails."""
        dir_name = f"{_PENDING_DIR}-{table.name}-{time.time_ns()}-{uuid.uuid4().hex}"
        staging_dir = (self.location / dir_name).make()
        try:
            yield staging_dir
        except Exception:
            staging_dir.discard()
            raise

    def _commit(
        self, table: Table, staging_dir: Location, plan: dict, recorded: bool = True
    ) -> None:
        """Publish staged data. If `recorded`, persist the plan first so a later run can resume it."""
        if recorded:
            (staging_dir / _PLAN_FILE).write_json(plan)
        self._publish(table, staging_dir, plan)
        staging_dir.discard()

    def _publish(self, table: Table, staging_dir: Location, plan: dict) -> None:
        """Apply a commit plan and clear it. Idempotent, so it is safe to retry if interrupted."""
        if "added" in plan:
            folder = self._folders[table.name]
            folder.take_files(staging_dir, plan["added"])
            folder.retire_files(
                plan["replaced"], self.location / f"_replaced/{table.name}"
            )
            if table.partition and plan["added"]:
                partition_dirs = {file.partition("/")[0] for file in plan["added"]}
                self.add_partitions(table, map(_parse_partition_value, partition_dirs))
            self.spark.catalog.refreshTable(self.name_of(table))
            if plan["load"]:
                self._receipt(table, plan["load"]).write_json(
                    {"files": len(plan["added"])}
                )
        else:
            staged_df = self.spark.read.schema(self.create(table)).parquet(
                literal_glob(str(staging_dir))
            )
            self._overwrite_with(table, staged_df, plan["only"])
        (staging_dir / _PLAN_FILE).write_json(None)

    def _overwrite_with(
        self, table: Table, df: DataFrame, partitions: list | None
    ) -> None:
        df = _repartition_for_write(table, df, partitions)
        if not table.partition:
            self._insert(
                table,
                self._overwrite(table, "static"),
                _sort_within_partitions(table, df),
            )
            return
        target_partitions = set(
            self.partitions(table) if partitions is None else partitions
        )
        observation = Observation()
        df = df.observe(observation, F.collect_set(table.partition).alias("written"))
        self._insert(
            table, self._overwrite(table, "dynamic"), _sort_within_partitions(table, df)
        )
        # Dynamic partition overwrite skips partitions that receive no rows, so empty them explicitly.
        if skipped_partitions := target_partitions - set(observation.get["written"]):
            for value in collect_partition_values(
                self.read(table, skipped_partitions), table.partition
            ):
                self._empty_partition(table, value)

    def _empty_partition(self, table: Table, value: int | str) -> None:
        statement = f"INSERT OVERWRITE {self.name_of(table)} PARTITION ({table.partition} = :value)"
        self._insert(
            table, statement, self._no_rows(table).drop(table.partition), value=value
        )

    def _no_rows(self, table: Table) -> DataFrame:
        return project_to_schema(self.spark.range(0).select(), self.create(table))

    def _finish_pending(self, table: Table, partitions: list | None) -> None:
        """Complete any interrupted commits that affect the given partitions."""
        self.create(table)
        for path in self.location.glob(f"{_PENDING_DIR}-{table.name}-*", folders=True):
            staging_dir = Location(self.spark, path)
            plan = (staging_dir / _PLAN_FILE).read_json()
            if plan is None:
                continue
            if (
                partitions is None
                or plan["only"] is None
                or set(partitions) & set(plan["only"])
            ):
                log.warning("Finishing an interrupted change to %s", table.name)
                self._publish(table, staging_dir, plan)

    def _overwrite(self, table: Table, mode: str) -> str:
        return f"INSERT OVERWRITE {self.name_of(table)} WITH (partitionOverwriteMode = '{mode}')"

    def _insert(
        self, table: Table, statement: str, df: DataFrame, **sql_params
    ) -> None:
        self.spark.sql(
            f"{statement} BY NAME SELECT * FROM {{rows}}", sql_params, rows=df
        )
        self.spark.catalog.refreshTable(self.name_of(table))

    def _schema_file(self, table: Table) -> Location:
        return self.location / f"_schemas/{table.name}.json"

    def _receipt(self, table: Table, load: str) -> Location:
        return self.location / f"_loads/{table.name}/{load}.json"


def collect_partition_values(df: DataFrame, column: str = "region") -> list:
    """Collect the sorted distinct values of a partition-like column, such as region, dump or date."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("=")[2])


def _rebalance_by_partition(table: Table, df: DataFrame) -> DataFrame:
    """Cluster rows by the partition column without sampling. Spark splits skewed partitions."""
    return df.hint("rebalance", table.partition) if table.partition else df


def _filter_partitions(
    table: Table, df: DataFrame, partitions: Partitions
) -> DataFrame:
    return (
        df
        if partitions is None
        else df.filter(F.col(table.partition).isin(list(partitions)))
    )


def _repartition_for_write(
    table: Table, df: DataFrame, partitions: list | None
) -> DataFrame:
    """Repartition so that a small region is written to one file and a skewed one by many tasks."""
    is_multi_partition = table.partition and (partitions is None or len(partitions) > 1)
    keys = [table.partition, *table.order] if is_multi_partition else table.order
    return repartition_by_salted_range(df, keys) if keys else df


def _sort_within_partitions(table: Table, df: DataFrame) -> DataFrame:
    if not table.order:
        return df
    partition_columns = [table.partition] if table.partition else []
    return df.sortWithinPartitions(
        *partition_columns, *map(F.asc_nulls_last, table.order)
    )
