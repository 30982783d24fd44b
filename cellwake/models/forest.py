"""Random forest classifier over named numeric columns and a fixed list of classes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwake.models.training import to_feature_vector, order_deterministically

MISSING_VALUE = -1.0
"""Sentinel for null features. Features are never negative, so a tree split can isolate it."""


@dataclass(frozen=True)
class Classifier:
    """Feature, label and hyperparameter configuration shared by training and inference."""

    features: Sequence[str]
    label: str
    classes: Sequence[str]
    n_trees: int = 40
    depth: int = 8

    def _values(self) -> Column:
        feature_exprs = (
            f"coalesce(double({name}), {MISSING_VALUE}D)" for name in self.features
        )
        return F.expr(f"array({', '.join(feature_exprs)})")

    def fit(
        self, examples: DataFrame, path: str, seed: int = 0
    ) -> RandomForestClassificationModel:
        """Train on the labelled ``examples`` and save the model to ``path``.

        If there are no labelled examples, the model assigns equal probability to every class.
        """
        label_index = (
            F.array_position(F.lit(list(self.classes)), F.col(self.label)) - 1.0
        )
        labelled = examples.where(label_index >= 0)
        if labelled.isEmpty():
            dummy_features = to_feature_vector(
                F.lit([MISSING_VALUE] * len(self.features))
            )
            class_ids = examples.sparkSession.range(len(self.classes))
            train_df = class_ids.select(dummy_features, F.expr("double(id) AS label"))
            forest = RandomForestClassifier(numTrees=1, bootstrap=False)
        else:
            train_df = order_deterministically(
                labelled, self._values(), label_index.alias("label")
            )
            forest = RandomForestClassifier(
                numTrees=self.n_trees, maxDepth=self.depth, seed=seed
            )
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(self.classes)}}
        model = forest.fit(train_df.withMetadata("label", label_metadata))
        model.write().overwrite().save(path)
        return model

    @staticmethod
    def load(path: str) -> RandomForestClassificationModel:
        """Load a model saved by :meth:`fit`."""
        return RandomForestClassificationModel.load(path)

    def predict(
        self, model: RandomForestClassificationModel, df: DataFrame
    ) -> DataFrame:
        """Add the ``predicted`` class and a ``probabilities`` array in ``classes`` order."""
        return model.transform(
            df.select("*", to_feature_vector(self._values()))
        ).select(
            *df.columns,
            F.get(F.lit(list(self.classes)), F.col("prediction").cast("int")).alias(
                "predicted"
            ),
            vector_to_array(F.col("probability")).alias("probabilities"),
        )
