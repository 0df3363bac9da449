"""Base interfaces for learners and fitted classifiers."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrade.errors import InputError
from roadgrade.functions.values import index_in
from roadgrade.functions.vectors import assemble_feature_array, feature_names
from roadgrade.learning.training_set import TrainingSet
from roadgrade.operators.metrics import PREDICTION_COLUMN
from roadgrade.operators.probabilities import PROBABILITIES_COLUMN
from roadgrade.operators.stage import Stage


@dataclass(eq=False)
class Classifier(Stage):
    """A fitted model. `transform` adds `probabilities`, in the order of `classes`, and `predicted`.

    The prediction is the most probable class, with ties going to the lowest. Both columns are null if a feature is
    missing. `n_infinite` counts how many of the `n_train` training rows had an infinite input.
    """

    inputs: list[str]
    feature_names: list[str]
    classes: list
    label_type: str
    n_train: int
    n_infinite: int

    @staticmethod
    def describing(training_set: TrainingSet) -> dict[str, Any]:
        """Return the base `Classifier` field values for a model fitted on `training_set`."""
        return {
            "inputs": training_set.inputs,
            "feature_names": training_set.feature_names,
            "classes": training_set.classes,
            "label_type": training_set.rows.schema[
                training_set.label
            ].dataType.simpleString(),
            "n_train": training_set.n_rows,
            "n_infinite": training_set.n_infinite,
        }

    @property
    def needed_columns(self) -> list[str]:
        """The columns required for scoring."""
        return self.inputs

    def features_of(self, df: DataFrame) -> Column:
        """Assemble the features of `df` into one array column, in the model's feature order."""
        return assemble_feature_array(df, self.inputs)

    def likeliest(self, scores: Column) -> Column:
        """Return the class with the highest score, with ties going to the lowest class."""
        return self.class_at(F.array_position(scores, F.array_max(scores)) - 1)

    def class_at(self, index: Column) -> Column:
        """Return the label at a zero-based index into `classes`."""
        return F.get(F.lit(self.classes), index.cast("int")).cast(self.label_type)

    def probability_of(self, label: Column) -> Column:
        """Return a scored row's predicted probability for `label`, or null for an unknown class."""
        return F.get(PROBABILITIES_COLUMN, index_in(self.classes, label))

    @abstractmethod
    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add the `probabilities` column."""

    def _transform(self, df: DataFrame) -> DataFrame:
        if feature_names(df, self.inputs) != self.feature_names:
            raise InputError(
                "the rows are not encoded like those that the model was fitted on"
            )
        scored_df = self._with_probabilities(
            df.drop(PROBABILITIES_COLUMN, PREDICTION_COLUMN)
        )
        return scored_df.withColumn(
            PREDICTION_COLUMN, self.likeliest(F.col(PROBABILITIES_COLUMN))
        )


class Learner(Protocol):
    """An estimator that holds hyperparameters and fits a `Classifier`."""

    def fit(self, training_set: TrainingSet) -> Classifier:
        """Fit a model on all rows of `training_set`."""
