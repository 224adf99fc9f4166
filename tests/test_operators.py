from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import AS_OF_DATE, to_multiset, get_executed_plan, frame, zips
from zipgrove.operators import aggregates, filters, joins, updates
from zipgrove.tables import HOUSES_PARAMS, HOUSETYPES


def test_filter_valid_on_includes_both_bounds_and_excludes_nulls(spark):
    rows = [
        {"startdate": AS_OF_DATE},
        {"enddate": AS_OF_DATE},
        {"enddate": date(2024, 10, 29)},
        {"startdate": None},
        {"enddate": None},
    ]
    valid_df = filters.filter_valid_on(frame(spark, HOUSES_PARAMS, rows), AS_OF_DATE)
    assert to_multiset(valid_df.select("id")) == to_multiset([[1], [2]])


def test_lookup_object_by_id_or_range(village):
    def get_parent_ids(*key):
        return to_multiset(
            filters.lookup_object(village.adm_hierarchy, *key).select("parentobjid")
        )

    assert get_parent_ids(1, 105) == to_multiset([[5], [6]])
    assert get_parent_ids(77, 1, 6) == to_multiset([[0], [1]])


def test_project_to_schema_matches_by_name_and_fills_missing_columns_with_null(spark):
    df = spark.createDataFrame([("x", 1, 2)], "name string, id int, other int")
    projected_df = filters.project_to_schema(df, HOUSETYPES.schema)
    assert projected_df.schema == HOUSETYPES.schema
    assert to_multiset(projected_df) == to_multiset([(1, "x", *[None] * 6)])


def test_find_duplicate_keys_ignores_null_keys(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (2, "a"), (None, "a"), (None, "a")]
    duplicates_df = aggregates.find_duplicate_keys(
        spark.createDataFrame(rows, "key int, value string"), ["key"]
    )
    assert to_multiset(duplicates_df) == to_multiset([(1, 3, 2)])


def test_update_from_writes_null_only_for_matched_rows(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c")]
    target_df = spark.createDataFrame(rows, "key int, value string")
    source_df = spark.createDataFrame(
        [(1, None), (2, "new"), (4, "x")], target_df.schema
    )
    updated_df = updates.update_from(target_df, source_df, ["key"])
    assert to_multiset(updated_df) == to_multiset(
        [(1, None), (2, "new"), (2, "new"), (3, "c")]
    )


def test_applying_row_diff_reproduces_new_rows_and_is_idempotent(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, "b"), (3, None)], "key int, value string"
    )
    new_df = spark.createDataFrame([(1, None), (2, "c"), (4, None)], old_df.schema)
    changes_df = updates.diff_rows(old_df, new_df)
    assert changes_df.count() == 4
    updated_df = updates.apply_row_changes(old_df, changes_df)
    assert (
        to_multiset(updated_df)
        == to_multiset(updates.apply_row_changes(updated_df, changes_df))
        == to_multiset(new_df)
    )


def test_strict_lookup_raises_only_for_referenced_ambiguous_keys(spark):
    names = [("1", "a"), ("1", "a"), ("1", None), ("2", "b"), ("2", "B")]
    lookup_df = spark.createDataFrame(names, "key string, name string")

    def run_lookup(keys, strict):
        df = spark.createDataFrame([(key,) for key in keys], "key string")
        return to_multiset(joins.lookup_scalar(df, lookup_df, "key", "name", strict))

    assert run_lookup(["1", "2", None], False) == to_multiset(
        [("1", "a"), ("2", None), (None, None)]
    )
    assert run_lookup(["1", "3"], True) == to_multiset([("1", "a"), ("3", None)])
    with pytest.raises(PySparkException, match="More than one name for key 2"):
        run_lookup(["2"], True)


def test_pivot_params_keeps_latest_value_even_if_null(spark):
    rows = [
        *zips({1: None}, startdate=AS_OF_DATE),
        *zips({1: "old", 2: "first"}),
        *zips({2: "second"}),
    ]
    pivoted_df = aggregates.pivot_params(
        frame(spark, HOUSES_PARAMS, rows), AS_OF_DATE, {"zip": 5, "okato": 6}
    )
    assert to_multiset(pivoted_df.drop("region")) == to_multiset(
        [(1, None, None), (2, "second", None)]
    )


def test_only_tables_within_size_limit_are_broadcast(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    houses_df = spark.range(10).withColumnRenamed("id", "housetype")
    types_df = frame(spark, HOUSETYPES, [{"descr": "x" * 100}])
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.decode_types(houses_df, {"housetype": types_df})
    )
    oversized_df = joins.broadcast_if_small(
        types_df.select("id", "descr"), max_bytes=100
    )
    assert "Broadcast" not in get_executed_plan(
        spark.range(10).join(oversized_df, "id")
    )


def test_skewed_partition_is_split_despite_aggregations_before_and_after_join(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(30_000, numPartitions=8)
    df = df.select(skewed_key.alias("key"), F.xxhash64("id").alias("load"))
    lookup_df = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    assert "skew=true" not in get_executed_plan(df.join(lookup_df, "key"))
    assert "skew=true" in get_executed_plan(
        joins.join_skewed_lookup(df, lookup_df, ["key"]).distinct()
    )
