"""Predict missing values and record model accuracy on held-out houses."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.functions.dates import resolve_as_of_date
from zipgrove.plans import holdout
from zipgrove.plans.type_prediction import HouseTypeModel, build_type_examples
from zipgrove.plans.zip_prediction import predict_zips, build_zip_examples
from zipgrove.registry import Registry
from zipgrove.sources.warehouse import Warehouse
from zipgrove.staging import stage
from zipgrove.tables import Table

log = logging.getLogger(__name__)

MODEL_ACCURACY = Table(
    "model_accuracy",
    "model string, test_houses bigint, accuracy double, baseline_accuracy double",
    partition="model",
)


def propose_zips(
    registry: Registry, warehouse: Warehouse, day: date | None = None
) -> DataFrame:
    """Predict a zip for each active house that has none or is in the test split."""
    predictions = stage(
        predict_zips(stage(build_zip_examples(registry, resolve_as_of_date(day))))
    )
    _record_accuracy(predictions, warehouse, "zips")
    return predictions.select(
        "region",
        "objectid",
        "split",
        F.col("label").alias("actual_zip"),
        F.col("predicted").alias("predicted_zip"),
    )


def propose_house_types(registry: Registry, warehouse: Warehouse) -> DataFrame:
    """Predict a type for each current house that has no known type or is in the test split.

    Each run saves its model to a new folder under ``_models`` and reloads it for inference, so the
    recorded accuracy reflects the persisted model.
    """
    examples = stage(build_type_examples(registry))
    model_path = (
        warehouse.location
        / f"_models/house_types-{date.today()}-{uuid.uuid4().hex[:8]}"
    )
    HouseTypeModel.fit(examples).save(model_path)
    log.info("Saved the house type model at %s", model_path)
    predictions = stage(
        HouseTypeModel.load(model_path).predict(
            holdout.filter_prediction_rows(examples)
        )
    )
    _record_accuracy(predictions, warehouse, "house_types")
    return predictions.select(
        "region",
        "objectid",
        "split",
        F.col("label").alias("actual_type"),
        F.col("predicted").alias("predicted_type"),
        "confidence",
    )


def _record_accuracy(
    predictions: DataFrame, warehouse: Warehouse, model_name: str
) -> None:
    metrics = holdout.accuracy(predictions).withColumn("model", F.lit(model_name))
    warehouse.replace(MODEL_ACCURACY, metrics, [model_name])
    log.info(
        "Accuracy on held-out houses: %s",
        warehouse.read(MODEL_ACCURACY, [model_name]).first(),
    )
