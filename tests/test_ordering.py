import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset
from zipgrove.operators.ordering import (
    MIN_SLICE_ROWS_SETTING,
    SkewAwareWindow,
    repartition_by_salted_range,
    ordered_string_agg,
    preview,
)


@pytest.fixture(scope="module")
def entries():
    """Return (group, place, value) rows with a null group and a hot key holding half the rows."""
    rng = random.Random(1)
    groups = ["hot"] * 10 + [None] * 5 + list("abcde")
    positions = rng.sample(range(10_000), 1500)
    return [
        (rng.choice(groups), position, rng.choice([None, rng.randrange(position + 1)]))
        for position in positions
    ]


@pytest.fixture(params=["whole", "sliced"])
def slicing(request, settings):
    settings({MIN_SLICE_ROWS_SETTING: "20" if request.param == "sliced" else "100000"})
    return request.param


def group_sorted_rows(rows, sort_key):
    rows = sorted(rows, key=lambda row: (str(row[0]), sort_key(row)))
    return [
        (group, list(members)) for group, members in groupby(rows, lambda row: row[0])
    ]


def test_window_functions_match_python_reference(spark, entries, slicing):
    df = spark.createDataFrame(entries, "group string, place bigint, value bigint")
    window = SkewAwareWindow.measure(df, ["group"], ["place"])
    assert (window.cuts is not None) == (slicing == "sliced")
    df = window.with_row_number(df, "number")
    df = window.with_max_before(df, "highest", F.col("value"))
    df = window.with_previous(df, "previous", F.col("value"))

    expected = []
    for _, members in group_sorted_rows(entries, lambda row: row[1]):
        for index, row in enumerate(members):
            preceding = [value for _, _, value in members[:index] if value is not None]
            expected.append(
                (
                    *row,
                    index + 1,
                    max(preceding, default=None),
                    (preceding or [None])[-1],
                )
            )
    assert to_multiset(df) == to_multiset(expected)


def test_ordered_string_agg_keeps_duplicates_skips_nulls_and_sorts_null_keys_last(
    spark, entries, slicing
):
    rows = [
        (group, position % 40 or None, None if value is None else "ab"[: value % 3])
        for group, position, value in entries
    ]
    rows.append(("only nulls", 1, None))
    df = spark.createDataFrame(rows, "group string, key bigint, text string")

    expected = []
    for group, members in group_sorted_rows(
        rows, lambda row: (row[1] is None, row[1] or 0, row[2] or "")
    ):
        non_null_texts = [text for _, _, text in members if text is not None]
        expected.append((group, ",".join(non_null_texts) if non_null_texts else None))
    assert to_multiset(
        ordered_string_agg(df, ["group"], "text", ",", order=["key"])
    ) == to_multiset(expected)


def test_ordered_string_agg_supports_collation(spark, slicing):
    names = [f"{letter}{n:02}" for letter in "аБЁя" for n in range(50)]
    df = spark.createDataFrame(
        [(1, name) for name in reversed(names)], "zip int, name string"
    )
    result = ordered_string_agg(df, ["zip"], "name", " ", collation="ru")
    assert to_multiset(result) == to_multiset([(1, " ".join(names))])


def test_salting_spreads_identical_rows_across_partitions(spark):
    df = spark.range(8000, numPartitions=8).select(F.lit(77).alias("region"))
    partition_sizes = (
        repartition_by_salted_range(df, ["region"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) <= 2000


def test_preview_sorts_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",), ("b",)], "name string")
    assert to_multiset(preview(df, 3)) == to_multiset([(1, "a"), (2, "b"), (3, "b")])
