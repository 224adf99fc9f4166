"""Declared schemas, keys and file layout of the registry's tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "date": DateType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


@dataclass(frozen=True)
class Table:
    """A stored table. Every column is nullable.

    Attributes:
        ddl: Comma-separated ``name type`` pairs.
        partition: The column whose values get a folder each, if any.
        key: The columns that name a row when changes are merged in.
        order: Lookup keys. Files are sorted by them, so that Parquet statistics can skip data.
    """

    name: str
    ddl: str
    partition: str | None = "region"
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        pairs = (column.split() for column in self.ddl.split(","))
        return StructType([StructField(name, _TYPES[kind]) for name, kind in pairs])

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True, kw_only=True)
class DumpTable(Table):
    """A table that dumps deliver as files ``<prefix>_20*.xml``, one `record` element per row."""

    prefix: str
    root: str
    record: str

    @property
    def regional(self) -> bool:
        return self.partition == "region"

    @property
    def required(self) -> tuple[str, ...]:
        """The columns without which a record is rejected."""
        return ("id", "objectid") if self.regional else self.key

    @property
    def record_fields(self) -> list[StructField]:
        """The columns that a record carries; the region comes from the folder instead."""
        return [field for field in self.schema if field.name != "region"]


def xml_attribute(column: str) -> str:
    """The name of the XML attribute that carries a column."""
    return "DESC" if column == "descr" else column.upper()


_DATES = "updatedate date, startdate date, enddate date"
_PARAM_DDL = (
    "region bigint, id bigint, objectid bigint, changeid bigint, changeidend bigint, "
    f"typeid bigint, value string, {_DATES}"
)
_TYPE_DDL = (
    f"id bigint, name string, shortname string, descr string, {_DATES}, isactive bigint"
)

ADDRESSOBJECTS = DumpTable(
    "addressobjects",
    "region bigint, id bigint, objectid bigint, objectguid string, changeid bigint, "
    "name string, typename string, level bigint, opertypeid bigint, previd bigint, "
    f"nextid bigint, {_DATES}, isactual bigint, isactive bigint",
    key=("id", "region"),
    order=("objectid", "isactive"),
    prefix="AS_ADDR_OBJ",
    root="ADDRESSOBJECTS",
    record="OBJECT",
)
ADDR_OBJ_PARAMS = DumpTable(
    "addr_obj_params",
    _PARAM_DDL,
    key=("id", "region"),
    order=("typeid", "objectid"),
    prefix="AS_ADDR_OBJ_PARAMS",
    root="PARAMS",
    record="PARAM",
)
HOUSES = DumpTable(
    "houses",
    "region bigint, id bigint, objectid bigint, objectguid string, changeid bigint, "
    "housenum string, addnum1 string, addnum2 string, housetype bigint, addtype1 bigint, "
    f"addtype2 bigint, opertypeid bigint, previd bigint, nextid bigint, {_DATES}, "
    "isactual bigint, isactive bigint",
    key=("id", "region"),
    order=("objectid",),
    prefix="AS_HOUSES",
    root="HOUSES",
    record="HOUSE",
)
HOUSES_PARAMS = DumpTable(
    "houses_params",
    _PARAM_DDL,
    key=("id", "region"),
    order=("typeid", "objectid", "startdate", "enddate"),
    prefix="AS_HOUSES_PARAMS",
    root="PARAMS",
    record="PARAM",
)
ADM_HIERARCHY = DumpTable(
    "adm_hierarchy",
    "region bigint, id bigint, objectid bigint, parentobjid bigint, changeid bigint, "
    "regioncode string, areacode string, citycode string, placecode string, plancode string, "
    f"streetcode string, previd bigint, nextid bigint, {_DATES}, isactive bigint, path string",
    key=("id", "region"),
    order=("objectid", "isactive"),
    prefix="AS_ADM_HIERARCHY",
    root="ITEMS",
    record="ITEM",
)
MUN_HIERARCHY = DumpTable(
    "mun_hierarchy",
    "region bigint, id bigint, objectid bigint, parentobjid bigint, changeid bigint, "
    f"oktmo string, previd bigint, nextid bigint, {_DATES}, isactive bigint, path string",
    key=("id", "region"),
    order=("objectid", "isactive"),
    prefix="AS_MUN_HIERARCHY",
    root="ITEMS",
    record="ITEM",
)


def _dictionary(name: str, prefix: str, record: str, ddl: str = _TYPE_DDL) -> DumpTable:
    """A code table: unpartitioned, keyed by its first column."""
    key = (ddl.split()[0],)
    return DumpTable(
        name, ddl, None, key, prefix=prefix, root=f"{record}S", record=record
    )


HOUSETYPES = _dictionary("housetypes", "AS_HOUSE_TYPES", "HOUSETYPE")
ADDHOUSETYPES = _dictionary("addhousetypes", "AS_ADDHOUSE_TYPES", "HOUSETYPE")

REGIONAL_TABLES = (
    ADDRESSOBJECTS,
    ADDR_OBJ_PARAMS,
    HOUSES,
    HOUSES_PARAMS,
    ADM_HIERARCHY,
    MUN_HIERARCHY,
)
DICTIONARIES = (
    HOUSETYPES,
    ADDHOUSETYPES,
    _dictionary("apartmenttypes", "AS_APARTMENT_TYPES", "APARTMENTTYPE"),
    _dictionary("operationtypes", "AS_OPERATION_TYPES", "OPERATIONTYPE"),
    _dictionary("roomtypes", "AS_ROOM_TYPES", "ROOMTYPE"),
    _dictionary(
        "addressobjecttypes",
        "AS_ADDR_OBJ_TYPES",
        "ADDRESSOBJECTTYPE",
        f"id bigint, level bigint, shortname string, name string, descr string, {_DATES}, "
        "isactive bigint",
    ),
    _dictionary(
        "paramtypes",
        "AS_PARAM_TYPES",
        "PARAMTYPE",
        f"id bigint, name string, code string, descr string, {_DATES}, isactive bigint",
    ),
    _dictionary(
        "objectlevels",
        "AS_OBJECT_LEVELS",
        "OBJECTLEVEL",
        f"level bigint, name string, shortname string, {_DATES}, isactive bigint",
    ),
    _dictionary(
        "ndockinds", "AS_NORMATIVE_DOCS_KINDS", "NDOCKIND", "id bigint, name string"
    ),
    _dictionary(
        "ndoctypes",
        "AS_NORMATIVE_DOCS_TYPES",
        "NDOCTYPE",
        "id bigint, name string, startdate date, enddate date",
    ),
)
DUMP_TABLES = REGIONAL_TABLES + DICTIONARIES
DUMP_TABLES_BY_NAME = {table.name: table for table in DUMP_TABLES}


def delivery_log(table: Table) -> Table:
    """The log of a table's changes: one row for each time a whole record was delivered."""
    ddl = f"delivery_id bigint, dump_date date, received_at timestamp, {table.ddl}"
    return Table(f"{table.name}_delta", ddl)


HOUSES_PARAMS_DELTA = delivery_log(HOUSES_PARAMS)
ADM_HIERARCHY_DELTA = delivery_log(ADM_HIERARCHY)

# A user's own list of cities by zip; `code` is the zip as a number.
CITY_INDEXES = Table(
    "city_indexes", "code bigint, zip_code string, city_name string", None
)

# Dumps packed into a table, one row per file.
DUMP_FILES = Table(
    "dump_files", "path string, received_at timestamp, content string", None
)

# Addresses as customers type them.
TYPED_ADDRESSES = Table("typed_addresses", "request_id bigint, text string", None)
