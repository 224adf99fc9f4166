"""Read and write web pages as Zstandard-compressed WARC archives."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zipgrove.functions.text import or_empty
from zipgrove.llm.arrays import SLICE_BYTES, BatchIterator
from zipgrove.llm.frames import deduplicate_by_id, settled
from zipgrove.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    build_dictionary_frame,
    serialize_record,
)
from zipgrove.operators.joins import join_skewed_lookup
from zipgrove.sources.file_tasks import new_file, resolve_filesystem
from zipgrove.sources.files import Location, literal_glob
from zipgrove.staging import get_shuffle_partitions, stage

ARCHIVE_SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "Page-ID"

# The WARC profile URI for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The compression dictionary is trained on the leading bytes of about this many pages.
_SAMPLE_PAGES = 1000
_SAMPLE_BYTES = 8 << 10
_DICTIONARY_BYTES = 64 << 10
_ROWS_PER_BATCH = 256

_SPLIT_BOUNDARIES_SCHEMA = (
    "path string, length long, start long, end long, entry long, exit long"
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


@settled
def write_archives(
    pages: DataFrame,
    folder: Location,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a folder with no existing archives.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id becomes a response record and the others become revisit records. A null html is written as
    empty, and a null url is replaced by a URN. For a duplicate page_id, the row with the greatest
    html is kept. Rows with a null page_id are dropped.

    Each archive holds about `archive_bytes` before compression. Its name and content are
    deterministic, so task retries are idempotent. Returns each archive's path and n_records.
    """
    if folder.glob(f"*{ARCHIVE_SUFFIX}", folders=False):
        raise FileExistsError(f"{folder} has archives already")
    payload = or_empty("html").cast("binary").alias("payload")
    pages = deduplicate_by_id(pages.select("page_id", payload, "url"), "page_id")
    digest = F.unhex(F.sha2("payload", 256))
    size = F.length("payload")
    digests_df = stage(
        pages.select("page_id", digest.alias("digest"), size.alias("size"))
    )
    page_count, total_bytes = digests_df.agg(
        F.count("*"), F.sum(F.col("size") + len(_HTTP_HEADER))
    ).first()
    eligible_df = digests_df.where(F.col("size") >= min_revisit_bytes)
    originals_df = eligible_df.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits_df = join_skewed_lookup(eligible_df, originals_df, ["digest"]).where(
        F.col("page_id") != F.col("original")
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    render = partial(_build_page_record, base=str(folder.ensure()), date=date)
    write_partition = partial(
        _write_archive,
        base=str(folder),
        render=render,
        dictionary=_train_dictionary(pages, page_count, render),
    )
    num_archives = (total_bytes or 0) // archive_bytes + 1
    revisits_df = revisits_df.select("page_id", "original").repartition(
        num_archives, "page_id"
    )
    return (
        pages.repartition(num_archives, "page_id")
        .join(revisits_df, "page_id", "left")
        .sortWithinPartitions("page_id")
        .mapInArrow(write_partition, "path string, n_records long")
    )


def _build_page_record(page: Mapping, base: str, date: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{base}#{page_id}').urn}>"

    payload = page["payload"]
    original_id = page.get("original")
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        PAGE_ID_FIELD: str(page["page_id"]),
        "Content-Type": "application/http;msgtype=response",
    }
    if original_id is None:
        return serialize_record(headers, _HTTP_HEADER % len(payload) + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
    }
    return serialize_record(headers, _HTTP_HEADER % len(payload))


def _train_dictionary(pages: DataFrame, page_count: int, render) -> bytes:
    """Train a Zstandard dictionary on a bounded sample. Return b"" if the sample is too small."""
    truncated_df = pages.withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
    sample_df = truncated_df.sample(
        min(2 * _SAMPLE_PAGES / max(page_count, 1), 1.0), seed=0
    )
    sample_rows = sample_df.orderBy(F.xxhash64("page_id")).take(_SAMPLE_PAGES)
    records = [render(page.asDict()) for page in sample_rows]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_archive(
    batches: BatchIterator, base: str, render, dictionary: bytes
) -> BatchIterator:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    record_count = 0
    with new_file(*resolve_filesystem(base), filename) as file:
        buffer = bytearray(build_dictionary_frame(dictionary) if dictionary else b"")
        for page in chain([first_page], pages):
            buffer += compressor.compress(render(page))
            record_count += 1
            if len(buffer) >= SLICE_BYTES:
                file.write(bytes(buffer))
                buffer.clear()
        file.write(bytes(buffer))
    yield pa.record_batch({"path": [f"{base}/{filename}"], "n_records": [record_count]})


def read_archives(
    folder: Location,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
    split_bytes: int = 128 << 20,
) -> DataFrame:
    """Read all archives under a folder recursively, streaming splits of about `split_bytes`.

    Returns path, offset (of the frame), record_type, record_id, target_uri, refers_to, `headers`
    keyed by lowercase name, payload and error. Frame checksums, mandatory headers, lengths and
    digests are validated. A corrupt record fails the job if `strict` is set; otherwise it produces
    a row with only path, offset and error.
    """
    options = {"pathGlobFilter": f"*{ARCHIVE_SUFFIX}", "recursiveFileLookup": "true"}
    files_df = folder.spark.read.load(
        literal_glob(str(folder)), "binaryFile", **options
    )
    splits_df = split_archives(files_df, split_bytes, max_record_bytes)
    read_partition = partial(
        _read_archive_splits, strict=strict, max_record_bytes=max_record_bytes
    )
    headers = F.col("headers")
    return splits_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    ).select(
        "path",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-target-uri"].alias("target_uri"),
        headers["warc-refers-to"].alias("refers_to"),
        *["headers", "payload", "error"],
    )


def split_archives(
    files_df: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Divide archives (path, length) into frame-aligned, range-partitioned splits (path, start, end).

    Each byte range is scanned for a candidate first record, and frames are followed from there.
    A candidate is verified if the frames of all earlier ranges lead to it. After a false match,
    which requires an archive nested in a payload, the rest of the file is kept as a single split.
    """
    length, start = F.col("length"), F.col("start")
    starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(split_bytes))
    splits_df = files_df.select("path", "length", F.explode(starts).alias("start"))
    splits_df = splits_df.withColumn("end", F.least(start + split_bytes, length))
    split_count, max_start = splits_df.agg(F.count("*"), F.max(start)).first()
    num_partitions = min(
        max(split_count, 1), 16 * get_shuffle_partitions(files_df.sparkSession)
    )
    splits_df = splits_df.repartitionByRange(num_partitions, "path", "start")
    if not max_start:
        return splits_df.drop("length")

    file_window = Window.partitionBy("path").orderBy("start")
    end = F.coalesce(F.lead("entry").over(file_window), length)
    return (
        stage(
            splits_df.mapInArrow(
                partial(_find_split_boundaries, max_record_bytes=max_record_bytes),
                _SPLIT_BOUNDARIES_SCHEMA,
            )
        )
        .withColumn(
            "is_reached", F.lag("exit", default=0).over(file_window) == F.col("entry")
        )
        .withColumn("is_proven", F.min("is_reached").over(file_window))
        .where("is_proven")
        .select("path", F.col("entry"), end.alias("end"))
        .withColumnRenamed("entry", "start")
        .repartitionByRange(num_partitions, "path", "start")
    )


@contextmanager
def _open_archive(path: str, max_record_bytes: int) -> Iterator[ArchiveReader]:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as stream:
        yield ArchiveReader(stream, max_record_bytes)


def _find_split_boundaries(
    batches: BatchIterator, max_record_bytes: int
) -> BatchIterator:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open_archive(split["path"], max_record_bytes) as reader:
            split["entry"], split["exit"] = reader.crossing(
                split["start"], split["end"]
            )
        yield pa.RecordBatch.from_pylist([split])


def _read_archive_splits(
    batches: BatchIterator, strict: bool, max_record_bytes: int
) -> BatchIterator:
    rows, buffered_bytes = [], 0
    for row in _records(batches, max_record_bytes):
        if strict and row["error"]:
            raise CorruptArchiveError(
                f"{row['path']} at byte {row['offset']}: {row['error']}"
            )
        rows.append(row)
        buffered_bytes += len(row["payload"] or b"") + 1024
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _records(batches: BatchIterator, max_record_bytes: int) -> Iterator[dict]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open_archive(split["path"], max_record_bytes) as reader:
            for record in reader.between(split["start"], split["end"]):
                yield {"path": split["path"], **vars(record)}


def extract_page_id(headers: Column) -> Column:
    """Extract the source page id from the headers of a record written by `write_archives`."""
    return headers[PAGE_ID_FIELD.lower()].try_cast("bigint")


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the record that stores the payload.

    For a revisit, that is the referenced record (null if missing); otherwise it is the record
    itself. The input is scanned several times, so it should be staged first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals_df = records_df.where(~is_revisit).withColumn(
        "original", F.struct(*columns)
    )
    lookup_df = originals_df.select(F.col("record_id").alias("refers_to"), "original")
    return originals_df.unionByName(
        join_skewed_lookup(
            records_df.where(is_revisit), lookup_df, ["refers_to"], "left"
        )
    )
