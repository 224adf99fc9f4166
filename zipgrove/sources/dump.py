"""Read XML dumps.

A dump is a directory, usually ``full_YYYYMMDD`` or ``delta_YYYYMMDD``, containing the dictionary
files and one two-digit subdirectory per region. Each file has a root element that wraps empty
record elements, whose attributes are the table's columns.

A regional file can be a single multi-gigabyte line, which Spark's XML source would read in one
task. Files are therefore read as text delimited by ``<``, a character that XML allows only at the
start of a tag. This makes them splittable at any byte offset, and each tag is parsed independently.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zipgrove.functions.xml import WHITESPACE, parse_attributes, parse_typed_value
from zipgrove.operators.aggregates import count_rows, union_all
from zipgrove.operators.joins import broadcast_if_small
from zipgrove.sources import file_tasks
from zipgrove.sources.files import UNLIMITED_FILE_AGE_OPTIONS, Location, literal_glob
from zipgrove.staging import stage
from zipgrove.tables import DUMP_TABLES, DumpTable, xml_attribute

Tables = Sequence[DumpTable]

_TAG_SCHEMA = "file string, region bigint, prefix string, tag string"
_DUMP_GLOB = "{full,delta}_" + "[0-9]" * 8
_REGION_GLOB = "[0-9][0-9]"
_DUMP_NAME_PATTERN = "(?:full|delta)_[0-9]{8}"
_TABLE_FILE_PATTERN = r"\A[^/]+/(?:([0-9]{2})/)?([A-Z_]+)_20[^/]*\.(?i:xml)\z"
_ATTRIBUTES_PATTERN = r"""(?:\s++[^\s=]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*+\s*+"""

# Opening (without the leading ``<``) and closing delimiters of comments and CDATA sections.
_SECTION_DELIMITERS = {"!--": "-->", "![CDATA[": "]]>"}


@dataclass(frozen=True)
class Dump:
    """A dump directory filtered by table and region. ``regions=None`` selects all regions."""

    folder: Location
    tables: Tables = DUMP_TABLES
    regions: Sequence[int] | None = None

    def __post_init__(self) -> None:
        if not self.tables:
            raise ValueError("Select at least one table")
        if not self.folder.exists():
            raise FileNotFoundError(f"No dump at {self.folder}")

    @property
    def date(self) -> date | None:
        """The date parsed from a directory name like ``delta_20241101``, or None."""
        with suppress(ValueError):
            if re.fullmatch(_DUMP_NAME_PATTERN, self.folder.name):
                return date.fromisoformat(self.folder.name[-8:])
        return None

    def files(self) -> DataFrame:
        """List the selected files, with the same schema as `list_dump_files`."""
        folders = [self.folder.name]
        folders += [
            f"{self.folder.name}/{path[-2:]}" for path in self._region_folders()
        ]
        parent = self.folder / ".."
        files_df = _list_and_classify_files(
            parent, dict.fromkeys(folders, False), self.tables
        )
        return with_truncation_flag(_filter_table_files(files_df, self.regions), parent)

    def tags(self, path_range: Sequence[str] | None = None) -> DataFrame:
        """Read one row per XML tag, with columns file, region, prefix and tag. See `parse_records`.

        `path_range` limits the scan to regional files within an inclusive (first, last) path range.
        """
        regional_tables = [table for table in self.tables if table.regional]
        dictionary_tables = [table for table in self.tables if not table.regional]
        scans = []
        if regional_tables and (folders := self._region_folders()):
            text_df = self._split(
                folders, pathGlobFilter=_build_file_glob(regional_tables)
            )
            scans.append(_with_source_metadata(text_df, regional=True))
        if dictionary_tables and (
            files := self.folder.glob(
                _build_file_glob(dictionary_tables), folders=False
            )
        ):
            scans.append(_with_source_metadata(self._split(files), regional=False))
        tags_df = self._stacked(scans)
        return (
            tags_df.filter(F.col("file").between(*path_range))
            if path_range
            else tags_df
        )

    def tags_of(self, paths: Sequence[str]) -> DataFrame:
        """Read `tags` for a subset of the paths listed by `files`. No other file is opened."""
        parent, scans = self.folder / "..", []
        for regional in (True, False):
            if full_paths := [
                f"{parent}/{path}"
                for path in paths
                if (path.count("/") > 1) == regional
            ]:
                scans.append(_with_source_metadata(self._split(full_paths), regional))
        return self._stacked(scans)

    def read(self, table: DumpTable) -> DataFrame:
        """Read the typed rows of one regional or dictionary table without persisting them."""
        table_dump = replace(self, tables=[table])
        records_df = parse_records(
            drop_truncated_file_records(table_dump.tags(), stage(table_dump.files())),
            table_dump.tables,
        )
        return get_valid_rows(records_df, table).select(table.columns)

    def _split(self, paths: Sequence[str], **options: str) -> DataFrame:
        return self.folder.spark.read.text(
            [*map(literal_glob, paths)], lineSep="<", **options
        )

    def _stacked(self, scans: Sequence[DataFrame]) -> DataFrame:
        return (
            union_all(scans)
            if scans
            else self.folder.spark.createDataFrame([], _TAG_SCHEMA)
        )

    def _region_folders(self) -> list[str]:
        folders = self.folder.glob(_REGION_GLOB, folders=True)
        return [
            path
            for path in folders
            if self.regions is None or int(path[-2:]) in self.regions
        ]


def list_dump_folders(root: Location) -> list[Location]:
    """List the dump directories under `root`, oldest first."""
    paths = sorted(
        root.glob(_DUMP_GLOB, folders=True), key=lambda path: path.rpartition("_")[2]
    )
    return [Location(root.spark, path) for path in paths]


def list_dump_files(
    root: Location, tables: Tables | None = None, regions: Iterable[int] | None = None
) -> DataFrame:
    """List the files under a directory of dumps, reading at most the last tag of each.

    Returns path and size_bytes. Files that map to a table also get table_name, dump_date, region
    and cut_off, which is true if the file is truncated (does not end by closing its root element).
    If neither `tables` nor `regions` is given, files that map to no table are included too.
    """
    return with_truncation_flag(find_files(root, tables, regions), root)


def find_files(
    root: Location, tables: Tables | None = None, regions: Iterable[int] | None = None
) -> DataFrame:
    """List files like `list_dump_files`, but omit cut_off so that no file has to be opened."""
    dump_dirs = root.glob("*", folders=True)
    subdirs = root.glob("*/*", folders=True)
    recursive_by_path = dict.fromkeys([str(root), *dump_dirs], False) | dict.fromkeys(
        subdirs, True
    )
    folders = {
        posixpath.relpath(path, str(root)): recursive
        for path, recursive in recursive_by_path.items()
    }
    files_df = _list_and_classify_files(
        root, folders, DUMP_TABLES if tables is None else tables
    )
    in_dump = F.col("dump_date").isNotNull()
    for column in ("table_name", "region"):
        files_df = files_df.withColumn(column, F.when(in_dump, F.col(column)))
    return (
        files_df
        if tables is None and regions is None
        else _filter_table_files(files_df, regions)
    )


def with_truncation_flag(files_df: DataFrame, root: Location) -> DataFrame:
    """Add the cut_off column to the output of `find_files`.

    Repartitions first to avoid skew, since one directory may contain most of the files.
    """
    tails_df = files_df.repartition(
        root.spark.sparkContext.defaultParallelism
    ).mapInArrow(
        partial(file_tasks.read_tails, base=str(root)),
        f"{files_df.schema.toDDL()}, tail string",
    )
    end_patterns = {
        t.name: rf"\A(</{t.root}\s*|<{t.root}{_ATTRIBUTES_PATTERN}/)>\z"
        for t in DUMP_TABLES
    }
    is_complete = F.regexp_like("tail", _map_values("table_name", end_patterns))
    return tails_df.withColumn("cut_off", ~is_complete).drop("tail")


def stream_tags(root: Location, tables: Tables, bytes_per_batch: int) -> DataFrame:
    """Stream the tags of regional files as they arrive under a directory of dumps."""
    reader = root.spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    folder_glob = f"{literal_glob(str(root))}/{_DUMP_GLOB}/{_REGION_GLOB}"
    text_df = reader.text(
        folder_glob, lineSep="<", pathGlobFilter=_build_file_glob(tables)
    )
    return _with_source_metadata(text_df, regional=True)


def parse_records(tags_df: DataFrame, tables: Tables) -> DataFrame:
    """Parse record tags into typed columns for all tables in a single pass.

    Returns file, table_name, region and the columns of all the tables. `fault` is null for valid
    records. For rejected records, it holds the attributes that are missing or can't be cast,
    along with the raw record text.
    """
    fields = {field.name: field for table in tables for field in table.record_fields}
    attributes = sorted({"ID", "OBJECTID", *map(xml_attribute, fields)})
    parsed_df = _records(tags_df, tables).withColumn(
        "raw", parse_attributes(F.col("record"))
    )
    attribute_columns = [F.col("raw")[name].alias(name) for name in attributes]
    parsed_df = parsed_df.withColumn("raw", F.struct(*attribute_columns))
    typed_df = _add_codegen_barrier(parsed_df).withColumns(
        {
            column: parse_typed_value(_get_raw_attribute(column), field)
            for column, field in fields.items()
        }
    )
    non_string_columns = sorted(
        column for column, field in fields.items() if field.dataType != StringType()
    )
    invalid_attributes = [
        F.when(_is_invalid(column, tables), xml_attribute(column))
        for column in non_string_columns
    ]
    error_details = F.struct(
        _get_raw_attribute("id").alias("raw_id"),
        _get_raw_attribute("objectid").alias("raw_objectid"),
        "bad_attributes",
        "record",
    )
    return (
        _add_codegen_barrier(typed_df)
        .withColumn("bad_attributes", F.concat_ws(",", *invalid_attributes))
        .withColumn("fault", F.when(F.col("bad_attributes") != "", error_details))
        .select("file", "table_name", "region", *fields, "fault")
    )


def _records(tags_df: DataFrame, tables: Tables) -> DataFrame:
    """Filter to the record tags of each file's table and rebuild them as self-closing elements.

    A file split can't detect that it starts inside a comment or CDATA section. Any such section
    that contains tags is therefore emitted as a record, so that it gets rejected and reported.
    """
    tag = F.col("tag")
    unclosed_section_checks = [
        tag.startswith(start) & ~tag.contains(end)
        for start, end in _SECTION_DELIMITERS.items()
    ]
    element_name = _map_values(
        "prefix", {table.prefix: table.record for table in tables}
    )
    char_after_name = F.substring(tag, F.length(element_name) + 1, 1)
    tag_body = F.rtrim(tag, F.lit(f"{WHITESPACE}/>"))
    is_record = tag.startswith(element_name) & char_after_name.isin(
        *WHITESPACE, "/", ">"
    )
    return tags_df.filter(reduce(or_, unclosed_section_checks, is_record)).select(
        "file",
        _map_values("prefix", {table.prefix: table.name for table in tables}).alias(
            "table_name"
        ),
        "region",
        F.concat(F.lit("<"), tag_body, F.lit(" />")).alias("record"),
    )


def _get_raw_attribute(column: str) -> Column:
    return F.col(f"raw.{xml_attribute(column)}")


def _is_invalid(column: str, tables: Tables) -> Column:
    """Check whether a column of the record's table is null but required or non-empty in the XML."""
    tables_with_column = [table.name for table in tables if column in table.columns]
    expects_value = (_get_raw_attribute(column) != "") & F.col("table_name").isin(
        tables_with_column
    )
    if tables_requiring_column := [
        table.name for table in tables if column in table.required
    ]:
        expects_value |= F.col("table_name").isin(tables_requiring_column)
    return F.col(column).isNull() & expects_value


def _add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Break whole-stage code generation by inserting a row count observation.

    Parsing, casting and validating about forty columns would otherwise generate a single method
    that is too large for the JVM to JIT-compile and runs three times slower.
    """
    return df.observe(f"rows_with_{len(df.columns)}_columns", count_rows())


def drop_truncated_file_records(
    records_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Drop all records from truncated files, since the amount of missing data is unknown.

    `files_df` should be staged.
    """
    truncated_files_df = files_df.filter("cut_off").select(F.col("path").alias("file"))
    return records_df.join(broadcast_if_small(truncated_files_df), "file", "left_anti")


def get_valid_rows(records_df: DataFrame, table: DumpTable) -> DataFrame:
    """Return one table's valid records, with its columns plus dump_date and from_delta."""
    valid_df = records_df.filter(
        (F.col("table_name") == table.name) & F.col("fault").isNull()
    )
    return valid_df.select(
        *table.columns,
        extract_dump_date(F.col("file")).alias("dump_date"),
        (~F.col("file").startswith("full_")).alias("from_delta"),
    )


def get_rejected_rows(records_df: DataFrame) -> DataFrame:
    """Return rejected records as path, table_name, raw_id, raw_objectid, bad_attributes, record."""
    rejected_df = records_df.filter(F.col("fault").isNotNull())
    return rejected_df.select(F.col("file").alias("path"), "table_name", "fault.*")


def extract_dump_date(path: Column) -> Column:
    """Extract the date from a path's top-level directory, or null if that is not a dump name."""
    folder = F.substring_index(path, "/", 1)
    dump_date = F.try_to_date(F.substring_index(folder, "_", -1), "yyyyMMdd")
    return F.when(folder.rlike(rf"\A{_DUMP_NAME_PATTERN}\z"), dump_date)


def extract_file_date(path: Column) -> Column:
    """Extract the date that follows the prefix in a file name, or null if there is none."""
    digits = F.regexp_extract(path, r"/[A-Z_]+_(20[0-9]{6})(?![0-9])[^/]*\z", 1)
    return F.try_to_date(digits, "yyyyMMdd")


def _build_file_glob(tables: Tables) -> str:
    # Including the date's leading _20 stops a prefix from matching longer ones that start with it.
    return "{" + ",".join(table.prefix for table in tables) + "}_20*.[xX][mM][lL]"


def _map_values(column: str, mapping: Mapping[str, str | bool]) -> Column:
    literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.create_map(*literals)[F.col(column)]


def _with_source_metadata(text_df: DataFrame, regional: bool) -> DataFrame:
    """Derive each tag's file, region and prefix from file metadata. Paths start at the dump name."""
    encoded_path = F.substring_index(
        F.col("_metadata.file_path"), "/", -3 if regional else -2
    )
    region_folder = F.substring(F.substring_index(encoded_path, "/", -2), 1, 2)
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return text_df.select(
        F.when(encoded_path.contains("%"), decoded_path)
        .otherwise(encoded_path)
        .alias("file"),
        (region_folder if regional else F.lit(None)).cast("bigint").alias("region"),
        F.substring_index(F.col("_metadata.file_name"), "_20", 1).alias("prefix"),
        F.col("value").alias("tag"),
    )


def _list_and_classify_files(
    base: Location, folders: Mapping[str, bool], tables: Tables
) -> DataFrame:
    """List directories under `base` in parallel and match their files to tables.

    `folders` maps each relative path to whether it should be listed recursively.
    """
    tasks = pa.table({"folder": list(folders), "recursive": list(folders.values())})
    files_df = base.spark.createDataFrame(tasks).mapInArrow(
        partial(file_tasks.list_files, base=str(base)), "path string, size_bytes bigint"
    )
    region = F.regexp_extract("path", _TABLE_FILE_PATTERN, 1).try_cast("bigint")
    matches_layout = (
        _map_values("prefix", {t.prefix: t.regional for t in tables})
        == region.isNotNull()
    )
    file_metadata = F.struct(
        _map_values("prefix", {t.prefix: t.name for t in tables}).alias("table_name"),
        extract_dump_date(F.col("path")).alias("dump_date"),
        region.alias("region"),
    )
    return (
        files_df.withColumn("prefix", F.regexp_extract("path", _TABLE_FILE_PATTERN, 2))
        .withColumn("feeds", F.when(matches_layout, file_metadata))
        .select("path", "size_bytes", "feeds.*")
    )


def _filter_table_files(
    files_df: DataFrame, regions: Iterable[int] | None
) -> DataFrame:
    """Keep the files that map to a table: all dictionary files and those in the given regions."""
    files_df = files_df.filter(F.col("table_name").isNotNull())
    if regions is None:
        return files_df
    return files_df.filter(
        F.col("region").isNull() | F.col("region").isin(list(regions))
    )
