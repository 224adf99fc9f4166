"""Test zip code and house type predictions for holdout accuracy and label leakage."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AS_OF_DATE,
    to_multiset,
    connect_duckdb,
    edges,
    make_registry,
    zips,
)
from zipgrove import Registry
from zipgrove.jobs.prediction import MODEL_ACCURACY, propose_house_types, propose_zips
from zipgrove.queries.snapshot_sql import all_zips_sql, latest_active_sql

ZIP_LABELS_SQL = f"""(
    SELECT region, objectid, min(zip_code) AS label FROM {all_zips_sql()}
    WHERE regexp_full_match(zip_code, '[0-9]{{6}}') GROUP BY ALL
)"""
TYPE_LABELS_SQL = f"""(
    SELECT region, objectid, housetype AS label FROM {latest_active_sql("houses")}
    WHERE housetype IN (SELECT id FROM housetypes)
)"""


def baseline(folder, labels_sql, fallback_key):
    """Return each house to predict with its split, label and most frequent nearby training label."""
    sql = f"""
        WITH house AS (
            SELECT region, objectid, parentobjid, label, {fallback_key} AS wider,
                CASE WHEN label IS NULL THEN 'missing' WHEN objectid % 5 = 0 THEN 'test' END
                    AS split
            FROM {latest_active_sql("houses")} LEFT JOIN {labels_sql} USING (region, objectid)
            LEFT JOIN {latest_active_sql("mun_hierarchy")} USING (region, objectid)
        ), near AS (
            SELECT DISTINCT ON (region, parentobjid) region, parentobjid, label FROM house
            WHERE split IS NULL GROUP BY region, parentobjid, label ORDER BY count(*) DESC, label
        ), far AS (
            SELECT DISTINCT ON (wider) wider, label FROM house
            WHERE split IS NULL GROUP BY wider, label ORDER BY count(*) DESC, label
        )
        SELECT region, objectid, split, house.label, coalesce(near.label, far.label)
        FROM house LEFT JOIN near USING (region, parentobjid) LEFT JOIN far USING (wider)
        WHERE split IS NOT NULL
    """
    return connect_duckdb(folder).sql(sql).fetchall()


def accuracy(rows):
    is_correct = [row[3] == row[4] for row in rows if row[2] == "test"]
    return sum(is_correct) / len(is_correct)


@pytest.mark.parametrize(
    "propose, labels, fallback",
    [
        (partial(propose_zips, day=AS_OF_DATE), ZIP_LABELS_SQL, "region"),
        (propose_house_types, TYPE_LABELS_SQL, "0"),
    ],
    ids=["zips", "types"],
)
def test_model_outperforms_baseline(
    spark, warehouse, data_dir, propose, labels, fallback
):
    folder = f"{data_dir}/sf0.1"
    model_rows = propose(Registry.from_parquet(spark, folder), warehouse).collect()
    baseline_rows = baseline(folder, labels, fallback)
    assert to_multiset(row[:4] for row in model_rows) == to_multiset(
        row[:4] for row in baseline_rows
    )
    assert all(
        row[4] is not None and all(0 <= score <= 1 for score in row[5:])
        for row in model_rows
    )
    assert accuracy(model_rows) > accuracy(baseline_rows)
    recorded_metrics = warehouse.read(MODEL_ACCURACY).first()
    assert recorded_metrics[2:] == pytest.approx(
        (accuracy(model_rows), accuracy(baseline_rows))
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, warehouse, tangled_dir):
    registry = Registry.from_parquet(spark, tangled_dir)

    def relabel_holdout(df, column, label):
        is_holdout = F.col("objectid") % 5 == 0
        return df.withColumn(column, F.when(is_holdout, label).otherwise(F.col(column)))

    def collect_predictions(registry):
        zips_df = propose_zips(registry, warehouse, AS_OF_DATE).drop(
            "split", "actual_zip"
        )
        types_df = propose_house_types(registry, warehouse)
        return to_multiset(zips_df), to_multiset(
            types_df.select("region", "objectid", "predicted_type")
        )

    relabeled_registry = registry.replacing(
        houses_params=relabel_holdout(registry.houses_params, "value", "999999"),
        houses=relabel_holdout(registry.houses, "housetype", 3),
    )
    assert collect_predictions(relabeled_registry) == collect_predictions(registry)


def test_zip_prediction_uses_neighbors_on_multi_zip_street_and_falls_back_to_wider_areas(
    spark, warehouse
):
    house_numbers = {n: str(n) for n in range(1, 31)} | {41: "1", 42: None}
    known_zips = {
        n: "100001" if n <= 20 else "100002" for n in range(1, 31) if n not in (3, 27)
    }
    registry = make_registry(
        spark,
        houses=[
            {"objectid": n, "housenum": number} for n, number in house_numbers.items()
        ]
        + [{"objectid": 43, "region": 2}],
        houses_params=zips(known_zips | {2: "100009", 41: "1000"}),
        mun_hierarchy=edges(
            [*[(n, 100) for n in range(1, 31)], (41, 101), (100, 200), (101, 200)]
        ),
    )
    missing_df = propose_zips(registry, warehouse, AS_OF_DATE).filter(
        "split = 'missing'"
    )
    expected = {3: "100001", 27: "100002", 41: "100001", 42: "100001", 43: None}
    assert dict(missing_df.select("objectid", "predicted_zip").collect()) == expected


@pytest.mark.parametrize("trained, expected", [(99, (None, None)), (2, (2, 1.0))])
def test_type_prediction_with_zero_or_one_training_label(
    spark, warehouse, trained, expected
):
    houses = [{"objectid": 1, "housetype": trained}, {"objectid": 5, "housetype": 1}]
    registry = make_registry(spark, houses=houses, housetypes=[{"id": 1}, {"id": 2}])
    holdout_df = propose_house_types(registry, warehouse).filter("split = 'test'")
    assert to_multiset(
        holdout_df.select("predicted_type", "confidence")
    ) == to_multiset([expected])
