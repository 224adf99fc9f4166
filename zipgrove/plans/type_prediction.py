"""Predict a house's type from its street and the format of its house number.

Street cardinality is too high to learn a weight per street. Streets are instead target-encoded as
each type's share of their training houses, and a logistic regression combines these shares with
the other features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import OBJECT_KEY, PARENT_KEY
from zipgrove.functions.text import fold_number, leading_number, or_empty
from zipgrove.operators.aggregates import count_rows, get_current_rows
from zipgrove.operators.joins import join_skewed_lookup, join_objects, join_parent
from zipgrove.plans import holdout
from zipgrove.registry import Registry
from zipgrove.sources.files import Location

_FEATURE_COLUMNS = ["addition", "number_form", "parent_kind"]


def build_type_examples(registry: Registry) -> DataFrame:
    """Return each current house with its parent, features, split and label (its type, if known)."""
    houses = get_current_rows(
        registry.houses, "housetype", "housenum", "addtype1", "addnum1"
    )
    houses = join_objects(
        houses, get_current_rows(registry.mun_hierarchy, "parentobjid"), "left"
    )
    houses = join_parent(
        houses, get_current_rows(registry.addressobjects, "level", "typename"), "left"
    )
    known_types = registry.housetypes.select(
        F.col("id").alias("housetype"), F.col("id").alias("label")
    )
    number_form = F.regexp_replace(fold_number("housenum"), r"\p{L}+", "a")
    number_form = F.regexp_replace(number_form, "[0-9]+", "1")
    parent_kind = F.concat_ws(
        " ", "level", F.rtrim(F.lower(or_empty("typename")), F.lit("."))
    )
    return holdout.with_split(
        join_skewed_lookup(
            houses, known_types.distinct(), ["housetype"], "left"
        ).select(
            *OBJECT_KEY,
            "parentobjid",
            "label",
            (F.col("addtype1").isNotNull() | F.col("addnum1").isNotNull()).alias(
                "addition"
            ),
            number_form.alias("number_form"),
            F.log1p(F.coalesce(leading_number("housenum"), F.lit(0))).alias(
                "log_number"
            ),
            parent_kind.alias("parent_kind"),
        )
    )


@dataclass(frozen=True)
class HouseTypeModel:
    """A trained house type model that can be saved and loaded.

    Attributes:
        types: Labels seen in training, most frequent first. Bounded by the house type lookup table.
        streets: Per-parent `counts` of training houses, in the order of `types`.
        classifier: The fitted pipeline, or None if the training data had fewer than two types.
    """

    types: list[int]
    streets: DataFrame
    classifier: PipelineModel | None = None

    @classmethod
    def fit(cls, examples: DataFrame) -> HouseTypeModel:
        """Fit the model on the training split of staged `build_type_examples` output."""
        train = holdout.filter_training_rows(examples)
        label_counts = (
            train.groupBy("label")
            .agg(count_rows())
            .orderBy(F.desc("row_count"), "label")
        )
        types = [row.label for row in label_counts.collect()]
        counts = F.array(*[F.count_if(F.col("label") == label) for label in types])
        streets = train.groupBy(*PARENT_KEY).agg(
            counts.cast("array<bigint>").alias("counts")
        )
        model = cls(types, streets)
        if len(types) < 2:
            return model
        share_columns = [f"share_{index}" for index in range(len(types))]
        stages = [
            FeatureHasher(
                inputCols=_FEATURE_COLUMNS, outputCol="traits", numFeatures=256
            ),
            VectorAssembler(
                inputCols=[*share_columns, "log_number", "traits"], outputCol="features"
            ),
            LogisticRegression(
                labelCol="index", family="multinomial", maxIter=20, regParam=1e-3
            ),
        ]
        label_index = (
            F.array_position(F.lit(types).cast("array<bigint>"), F.col("label")) - 1
        )
        indexed_train = model._with_shares(train).withColumn("index", label_index)
        return cls(types, streets, Pipeline(stages=stages).fit(indexed_train))

    def save(self, folder: Location) -> None:
        """Save the model to a folder, which must not already exist."""
        self.streets.write.parquet(str(folder / "streets"))
        if self.classifier:
            self.classifier.save(str(folder / "classifier"))
        (folder / "types.json").write_json(self.types)

    @classmethod
    def load(cls, folder: Location) -> HouseTypeModel:
        types = (folder / "types.json").read_json()
        if types is None:
            raise FileNotFoundError(f"No complete model at {folder}")
        classifier = (
            PipelineModel.load(str(folder / "classifier")) if len(types) > 1 else None
        )
        return cls(
            types, folder.spark.read.parquet(str(folder / "streets")), classifier
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return `predicted`, `confidence` and `baseline` (the street's most common type) per house."""
        types = F.lit(self.types).cast("array<bigint>")
        most_common_type = F.get(types, 0)
        houses = self._with_shares(examples)
        predicted = most_common_type
        confidence = F.when(most_common_type.isNotNull(), 1.0)
        if self.classifier:
            houses = self.classifier.transform(houses)
            predicted = F.get(types, F.col("prediction").cast("int"))
            confidence = F.array_max(vector_to_array(F.col("probability")))
        baseline_candidates = F.zip_with(
            "counts", types, lambda count, label: F.struct(-count, label.alias("label"))
        )
        return houses.select(
            *OBJECT_KEY,
            "split",
            "label",
            predicted.alias("predicted"),
            confidence.alias("confidence"),
            F.coalesce(
                F.array_min(baseline_candidates)["label"], most_common_type
            ).alias("baseline"),
        )

    def _with_shares(self, examples: DataFrame) -> DataFrame:
        """Add each type's share of the street, leaving out a training house's own label."""
        houses = join_skewed_lookup(examples, self.streets, PARENT_KEY, "left")
        own_label = F.when(F.col("split") == "train", F.col("label"))
        leave_one_out_counts = [
            F.coalesce(
                F.get("counts", index) - own_label.eqNullSafe(label).cast("int"),
                F.lit(0),
            )
            for index, label in enumerate(self.types)
        ]
        total = sum(leave_one_out_counts, F.lit(1))
        shares = [
            (count / total).alias(f"share_{index}")
            for index, count in enumerate(leave_one_out_counts)
        ]
        return houses.select("*", *shares)
