"""WARC tests. All pages and archives are synthetic, and some archives are deliberately corrupt."""

import io
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, random_text, with_conflicting_columns
from tests.support import to_multiset
from zipgrove.llm import warc
from zipgrove.llm.warc_format import (
    ArchiveReader,
    build_dictionary_frame,
    serialize_record,
)
from zipgrove.sources.files import Location
from zipgrove.staging import stage

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-10-30",
}
RECORD = serialize_record(HEADERS, b"hello")


def frame(content, dictionary=None):
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress(
        content
    )


def read(*frames, max_record_bytes=10_000):
    records = ArchiveReader(io.BytesIO(b"".join(frames)), max_record_bytes)
    return [record.error or record.payload for record in records]


def test_write_read_round_trip_preserves_pages(spark, tmp_path):
    rng = random.Random(9)
    htmls = [
        *ODD_TEXTS,
        "é" * 50,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        random_text(rng, 200_000),
    ] * 2
    htmls += [f"<html><p>{random_text(rng, 200)}</p></html>" for _ in range(300)]
    urls = [None, "", "http://example.com/a b\r\nWARC-Type: x", "http://example.com/é"]
    rows = [(page_id, urls[page_id % 4], html) for page_id, html in enumerate(htmls)]
    pages_df = spark.createDataFrame(
        [*rows, rows[5], (None, None, "no id")], PAGES_SCHEMA
    )
    location = Location(spark, str(tmp_path / "crawl [1] %20"))
    archives_df = warc.write_archives(
        with_conflicting_columns(pages_df), location, archive_bytes=1 << 20
    )
    assert archives_df.count() > 1
    assert all(
        file.read_bytes()[:4] == b"\x5d\x2a\x4d\x18" for file in tmp_path.rglob("*.zst")
    )

    records_df = warc.read_archives(location).withColumn(
        "page_id", warc.extract_page_id(F.col("headers"))
    )
    resolved_df = warc.resolve_revisits(stage(records_df), "page_id", "payload")
    expected = []
    for page_id, html in enumerate(htmls):
        payload = (html or "").encode()
        original_id = htmls.index(html) if len(payload) >= 100 else page_id
        expected.append(
            (
                page_id,
                "response" if original_id == page_id else "revisit",
                original_id,
                payload,
            )
        )
    assert to_multiset(
        resolved_df.select("page_id", "record_type", "original.*")
    ) == to_multiset(expected)
    assert (
        resolved_df.filter("page_id = 3").first().target_uri
        == "http://example.com/%C3%A9"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, location)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_writes_archives_with_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    location = Location(spark, str(tmp_path))
    warc.write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), location)
    assert warc.read_archives(location).count() == len(rows)


def test_corrupt_record_raises_if_strict_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(frame(RECORD) + frame(RECORD)[:-2])
    location = Location(spark, str(tmp_path))
    records_df = warc.read_archives(location, strict=False).select(
        "offset", "payload", "error"
    )
    expected = [(0, b"hello", None), (len(frame(RECORD)), None, "frame is cut off")]
    assert to_multiset(records_df) == to_multiset(expected)
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        warc.read_archives(location).collect()


def build_large_archive(inserted_bytes):
    """Build an archive of compressed, raw and RLE blocks, with `inserted_bytes` partway through."""
    rng, dictionary = random.Random(3), RECORD * 3
    payloads = [random_text(rng, rng.randrange(900)).encode() for _ in range(200)]
    payloads[20:20] = [rng.randbytes(150_000), bytes(400_000), b""]
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    frames = [
        frame(serialize_record(HEADERS, payload), zstd_dict) for payload in payloads
    ]
    return b"".join(
        [
            build_dictionary_frame(dictionary),
            *frames[:150],
            inserted_bytes,
            *frames[150:],
        ]
    )


def build_raw_frame(content):
    """Build a zstd frame that stores the content uncompressed in a single raw block."""
    return (
        b"\x28\xb5\x2f\xfd\x00\x58"
        + (len(content) << 3 | 1).to_bytes(3, "little")
        + content
    )


def test_split_read_matches_sequential_read(spark, tmp_path):
    archives = {
        "sound": build_large_archive(b"\x50\x2a\x4d\x18\x01\0\0\0x"),
        "nested": build_large_archive(
            build_raw_frame(serialize_record(HEADERS, frame(RECORD) * 300))
        ),
        "damaged": build_large_archive(b"junk" * 6000 + frame(RECORD)[:-1] + b"?")[:-9],
        "empty": b"",
    }
    expected = []
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
        sequential_reader = ArchiveReader(io.BytesIO(content), 1 << 20)
        expected += [
            (name, record.offset, record.payload, record.error)
            for record in sequential_reader
        ]
    name = F.regexp_extract("path", r"(\w+)\.warc", 1)
    records_df = warc.read_archives(
        Location(spark, str(tmp_path)), strict=False, split_bytes=10_000
    )
    assert to_multiset(
        records_df.select(name, "offset", "payload", "error")
    ) == to_multiset(expected)

    splits_df = warc.split_archives(
        spark.read.load(str(tmp_path), "binaryFile"), 10_000, 1 << 20
    )
    split_counts = dict(splits_df.groupBy(name).count().collect())
    assert all(
        split_counts[name] > len(archives[name]) // 10_000
        for name in ("sound", "damaged")
    )
    assert 1 < split_counts["nested"] < split_counts["sound"]


def test_loads_compressed_and_uncompressed_dictionaries():
    content = RECORD * 3
    record = frame(RECORD, zstandard.ZstdCompressionDict(content))
    uncompressed_dict_frame = (
        b"\x5d\x2a\x4d\x18" + len(content).to_bytes(4, "little") + content
    )
    other_skippable_frame = b"\x50\x2a\x4d\x18\x01\0\0\0x"
    assert (
        read(build_dictionary_frame(content), record, other_skippable_frame, record)
        == [b"hello"] * 2
    )
    assert read(uncompressed_dict_frame, record) == [b"hello"]
    assert read(record) != [b"hello"]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            frame(RECORD.replace(b"Length: 5", b"Length: 6")),
            "content-length 6 for 5 bytes",
        ),
        (frame(RECORD * 2), "content-length 5"),
        (frame(RECORD[:-1]), "no blank line"),
        (frame(RECORD.replace(b"WARC/1.1", b"HTTP/1.1")), "no WARC header"),
        (frame(RECORD.replace(b"WARC-Date", b"Date")), "missing warc-date"),
        (frame(RECORD.replace(b"Type:", b"Type")), "malformed header line"),
        (
            frame(serialize_record(HEADERS | {"WARC-Block-Digest": "sha1:AA"}, b"")),
            "wrong warc-block",
        ),
        (frame(RECORD)[:-1] + b"?", "checksum"),
        (frame(b"x" * 20_000), "over 10000 bytes"),
        (b"junk" * 3000, "frame descriptor"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_after_corrupt_record(damaged, error):
    before, actual_error, after = read(frame(RECORD), damaged, frame(RECORD))
    assert before == after == b"hello" and error in actual_error


def test_parses_folded_headers_and_base32_digests():
    digest = {"WARC-Payload-Digest": "\r\n\tsha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"}
    assert read(frame(serialize_record(HEADERS | digest, b"hello"))) == [b"hello"]
