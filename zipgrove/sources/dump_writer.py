"""Write XML dumps from a DataFrame of table rows or of file contents."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.functions.xml import format_attribute_value, is_writable
from zipgrove.operators.ordering import repartition_by_salted_range
from zipgrove.sources import file_tasks
from zipgrove.sources.files import Location
from zipgrove.staging import create_scratch_folder
from zipgrove.tables import DumpTable, xml_attribute

_XML_DECLARATION = '<?xml version="1.0" encoding="utf-8"?>'


def unpack_files(files_df: DataFrame, root: Location) -> None:
    """Write each row's `content` as UTF-8 to its relative `path` under `root`."""
    write_files = partial(file_tasks.write_files, base=str(root.ensure()))
    _run_tasks(
        files_df.select("path", "content").mapInArrow(write_files, "path string")
    )


def is_exportable(table: DumpTable) -> Column:
    """Check whether a regional row can round-trip through a dump unchanged."""
    return reduce(
        and_, map(is_writable, table.record_fields), F.col("region").between(0, 99)
    )


def export_dump(
    df: DataFrame, table: DumpTable, folder: Location, day: date
) -> DataFrame:
    """Write a regional table to a dump directory as one single-line file per region.

    Records are serialized in parallel, with skewed regions spread over many tasks. The task that
    writes a region's file only has to concatenate the part files, a few megabytes at a time.
    Returns the rows that were skipped because the dump format can't represent them.
    """
    spark = df.sparkSession
    attributes = [
        F.concat(
            F.lit(f'{xml_attribute(field.name)}="'),
            format_attribute_value(field),
            F.lit('"'),
        )
        for field in table.record_fields
    ]
    unclosed_tag = F.concat_ws(" ", F.lit(f"<{table.record}"), *attributes)
    parts_dir = create_scratch_folder(spark)
    serialized_df = repartition_by_salted_range(
        df.filter(is_exportable(table)), ["region"]
    ).select("region", unclosed_tag)
    serialized_df.write.mode("append").partitionBy("region").text(
        str(parts_dir), "none", lineSep=" />"
    )

    file_name = f"{table.prefix}_{day:%Y%m%d}.XML"
    region_files = [
        (f"{int(path.rpartition('=')[2]):02}/{file_name}", path)
        for path in parts_dir.glob("region=*", folders=True)
    ]
    concat_parts = partial(
        file_tasks.join_files,
        base=str(folder.ensure()),
        head=f"{_XML_DECLARATION}<{table.root}>",
        foot=f"</{table.root}>",
    )
    files_df = spark.createDataFrame(region_files, "path string, parts string")
    _run_tasks(files_df.mapInArrow(concat_parts, "path string"))
    parts_dir.discard()
    return df.filter(~is_exportable(table))


def _run_tasks(tasks_df: DataFrame) -> None:
    tasks_df.write.format("noop").mode("append").save()
