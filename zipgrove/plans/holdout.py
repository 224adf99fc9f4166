"""Deterministic train/test split of labelled houses, and accuracy on the holdout set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.operators.aggregates import count_rows

# Hold out one in N labelled houses. Splitting on objectid keeps the split stable over time.
HOLDOUT_MODULUS = 5


def with_split(houses: DataFrame) -> DataFrame:
    """Add a `split` column: 'missing' if `label` is null, otherwise 'test' or 'train'."""
    is_holdout = F.col("objectid") % HOLDOUT_MODULUS == 0
    split = (
        F.when(F.col("label").isNull(), "missing")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return houses.withColumn("split", split)


def filter_training_rows(houses: DataFrame) -> DataFrame:
    return houses.filter(F.col("split") == "train")


def filter_prediction_rows(houses: DataFrame) -> DataFrame:
    return houses.filter(F.col("split") != "train")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set size and the accuracy of `predicted` and `baseline`."""

    def compute_accuracy(column: str) -> Column:
        return F.avg(F.col(column).eqNullSafe(F.col("label")).cast("int"))

    return predictions.filter(F.col("split") == "test").agg(
        count_rows("test_houses"),
        compute_accuracy("predicted").alias("accuracy"),
        compute_accuracy("baseline").alias("baseline_accuracy"),
    )
