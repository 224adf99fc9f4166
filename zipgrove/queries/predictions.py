"""Queries that predict missing house attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipgrove.jobs import prediction
from zipgrove.queries.snapshot import REPORTING_DATE, open_snapshot


def predict_missing_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a zip code from neighbouring houses for each unlabelled or holdout house."""
    return prediction.propose_zips(*open_snapshot(spark, folder), REPORTING_DATE)


def predict_house_types(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a type and confidence score for houses with no known type or in the holdout set."""
    return prediction.propose_house_types(*open_snapshot(spark, folder))
