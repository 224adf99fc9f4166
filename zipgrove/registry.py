"""DataFrame access to the registry tables, independent of the storage backend."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from zipgrove import tables
from zipgrove.operators.aggregates import union_with_label
from zipgrove.operators.filters import in_regions
from zipgrove.sources.warehouse import Warehouse
from zipgrove.tables import Table


class Registry:
    """Provides the input tables for plans. Tables are opened lazily, on access."""

    def __init__(self, reader: Callable[[Table], DataFrame]):
        self.read = reader

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Registry:
        """Create a registry from a directory with one ``<table>.parquet`` per table."""

        @cache
        def read_table(table: Table) -> DataFrame:
            return spark.read.schema(table.schema).parquet(
                f"{folder}/{table.name}.parquet"
            )

        return cls(read_table)

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Registry:
        """Create a registry from the tables imported into a warehouse."""
        return cls(lambda table: warehouse.read(table).select(table.columns))

    def in_regions(self, regions: Iterable[int] | None) -> Registry:
        """Return a registry with regional tables filtered to `regions`; None keeps all regions."""
        if regions is None:
            return self
        regions = list(regions)
        return Registry(
            lambda table: in_regions(
                self.read(table), regions if table.partition else None
            )
        )

    def replacing(self, **overrides: DataFrame) -> Registry:
        """Return a registry with the named tables replaced by the given DataFrames."""
        return Registry(
            lambda table: (
                overrides[table.name] if table.name in overrides else self.read(table)
            )
        )

    def stack(
        self,
        source_tables: Iterable[Table],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Transform each table to a common schema and union them, adding a table_name column."""
        return union_with_label(
            {table.name: transform(self.read(table)) for table in source_tables}
        )

    @property
    def addressobjects(self) -> DataFrame:
        return self.read(tables.ADDRESSOBJECTS)

    @property
    def addr_obj_params(self) -> DataFrame:
        return self.read(tables.ADDR_OBJ_PARAMS)

    @property
    def houses(self) -> DataFrame:
        return self.read(tables.HOUSES)

    @property
    def houses_params(self) -> DataFrame:
        return self.read(tables.HOUSES_PARAMS)

    @property
    def adm_hierarchy(self) -> DataFrame:
        return self.read(tables.ADM_HIERARCHY)

    @property
    def mun_hierarchy(self) -> DataFrame:
        return self.read(tables.MUN_HIERARCHY)

    @property
    def housetypes(self) -> DataFrame:
        return self.read(tables.HOUSETYPES)

    @property
    def addhousetypes(self) -> DataFrame:
        return self.read(tables.ADDHOUSETYPES)

    @property
    def city_indexes(self) -> DataFrame:
        return self.read(tables.CITY_INDEXES)
