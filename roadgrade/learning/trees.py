"""Decision trees, random forests and bagged trees, trained with MLlib and pruned to limits it does not support."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from statistics import fmean
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.functions.vectors import assemble_feature_array
from roadgrade.learning.batches import map_matrix
from roadgrade.learning.classifier import PROBABILITIES_COLUMN, Classifier
from roadgrade.learning.concurrency import map_concurrently, get_max_concurrent_actions
from roadgrade.learning.growing import MAX_DEPTH, fit_and_save_trees, load_tree_nodes
from roadgrade.learning.nodes import NO_FEATURE, PruningCriteria, Nodes
from roadgrade.learning.training_set import ClassWeight, TrainingSet
from roadgrade.operators.metrics import PREDICTION_COLUMN, compute_confusion_counts
from roadgrade.settings import MAX_NODES
from roadgrade.sources.scratch import create_temp_path

log = logging.getLogger(__name__)

PASSES_PER_CHECKPOINT = 30

# MLlib's node ID cache (one ID per row per tree) is rewritten on every pass, with up to three copies held at once.
MAX_CACHED_NODE_IDS = 100_000_000


@dataclass(frozen=True)
class DecisionTree:
    """An estimator for a single decision tree.

    `min_samples_leaf` and `min_samples_split` are row counts or, as floats, fractions of the training rows.
    `max_features`, the number of features considered per split, is a count, a fraction, `sqrt`, `log2` or None for
    all. `criterion` is `gini` or `entropy`. Split thresholds come from `max_bins` quantiles of each feature. MLlib
    limits depth to 30: a larger `max_depth` is rejected, and None means 30, with a warning if a tree reaches it.
    Infinite inputs are treated as the minimum or maximum value of their feature.
    """

    EFFORT: ClassVar[float] = 1.0

    max_depth: int | None = None
    min_samples_leaf: int | float = 1
    min_samples_split: int | float = 2
    min_weight_fraction_leaf: float = 0.0
    min_impurity_decrease: float = 0.0
    max_features: int | float | str | None = None
    criterion: str = "gini"
    class_weight: ClassWeight = None
    max_bins: int = 128
    seed: int = 42

    def __post_init__(self) -> None:
        if self.max_depth is not None and not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must be from 0 to {MAX_DEPTH}, not {self.max_depth}"
            )

    @property
    def is_random(self) -> bool:
        """Whether training samples rows or features. If so, the samples depend on the training depth."""
        return self.max_features is not None

    def fit(self, training_set: TrainingSet) -> TreeClassifier:
        """Fit the trees on all rows of `training_set`."""
        (nodes,) = self.grow_each([training_set])
        base_fields = Classifier.describing(training_set)
        return TreeClassifier(
            **base_fields,
            kind=type(self).__name__,
            settings=self.settings(),
            nodes=nodes,
        )

    def grow_each(self, training_sets: Sequence[TrainingSet]) -> list[Nodes]:
        """Fit the trees on each training set, concurrently where resources allow."""
        spark = training_sets[0].spark
        pruning_criteria = [
            self.cut(training_set.n_rows) for training_set in training_sets
        ]
        nodes_by_index = {
            index: _build_single_leaf_tree(training_set, self.class_weight)
            for index, (training_set, criteria) in enumerate(
                zip(training_sets, pruning_criteria)
            )
            if training_set.n_rows
            and (
                training_set.n_rows < criteria.min_samples_split
                or len(training_set.classes) == 1
            )
        }
        if pending := [
            index for index in range(len(training_sets)) if index not in nodes_by_index
        ]:
            temp_dir = create_temp_path(spark, "grown-trees")
            concurrency = get_max_concurrent_actions(
                spark,
                self.EFFORT * fmean(training_sets[index].n_rows for index in pending),
            )
            sizes = map_concurrently(
                spark,
                lambda i: self._grow(training_sets[i], f"{temp_dir}/{i}"),
                pending,
                concurrency,
            )
            nodes_by_index |= load_tree_nodes(
                spark, temp_dir, sum(sizes), are_forests=self.is_random
            )
        trees = [
            nodes_by_index[index].cut(criteria)
            for index, criteria in enumerate(pruning_criteria)
        ]
        if self.max_depth is None and any(
            len(list(tree.levels())) == MAX_DEPTH for tree in trees
        ):
            log.warning("a tree without a max_depth was stopped at depth %d", MAX_DEPTH)
        return trees

    def settings(self) -> dict[str, Any]:
        """Return the hyperparameters recorded on a fitted model, including the effective depth limit."""
        params = {
            name: value
            for name, value in asdict(self).items()
            if name != "class_weight"
        }
        return params | {"max_depth": self.cut(0).max_depth}

    def cut(self, n_rows: int) -> PruningCriteria:
        """Return the post-pruning criteria for a training set of `n_rows` rows."""
        depth = MAX_DEPTH if self.max_depth is None else self.max_depth
        return PruningCriteria(
            depth,
            _resolve_row_count(self.min_samples_split, n_rows),
            self.min_impurity_decrease,
        )

    def uncut(self, max_depth: int | None = None) -> DecisionTree:
        """Return an unpruned estimator whose fit can be pruned to match this one exactly.

        It trains to `max_depth`, unless `is_random` is true, in which case the depth is unchanged.
        """
        depth = self.max_depth if self.is_random else max_depth
        return replace(
            self, max_depth=depth, min_samples_split=2, min_impurity_decrease=0.0
        )

    def _grow(self, training_set: TrainingSet, path: str) -> int:
        train_df = training_set.arranged(self.EFFORT).for_mllib(self.class_weight)
        tree_params = self._limits(training_set.n_rows)
        sampling_params = self._sampling(training_set)
        max_leaves = min(
            2 ** tree_params["maxDepth"],
            training_set.n_rows // tree_params["minInstancesPerNode"],
        )
        if 2 * max_leaves * sampling_params.get("numTrees", 1) > MAX_NODES.of(
            training_set.spark
        ):
            log.warning(
                "these settings allow more nodes than %s, so the fitted model may be refused",
                MAX_NODES.name,
            )
        return fit_and_save_trees(train_df, tree_params, sampling_params, path)

    def _limits(self, n_rows: int) -> dict[str, Any]:
        return {
            "maxDepth": self.cut(n_rows).max_depth,
            "minInstancesPerNode": _resolve_row_count(self.min_samples_leaf, n_rows),
            "minWeightFractionPerNode": self.min_weight_fraction_leaf,
            "impurity": self.criterion,
            "maxBins": self.max_bins,
            "seed": self.seed,
        }

    def _sampling(self, training_set: TrainingSet) -> dict[str, Any]:
        return (
            {}
            if self.max_features is None
            else {"numTrees": 1, "bootstrap": False} | self._subset(training_set)
        )

    def _subset(self, training_set: TrainingSet) -> dict[str, Any]:
        return {
            "featureSubsetStrategy": str(
                _resolve_max_features(
                    self.max_features, len(training_set.feature_names)
                )
            )
        }


@dataclass(frozen=True)
class BaggedTrees(DecisionTree):
    """An ensemble of `n_estimators` trees whose class probabilities are averaged.

    Each tree trains on about `max_samples` rows (a count or a fraction), sampled with replacement if `bootstrap` is set.
    """

    n_estimators: int = 10
    bootstrap: bool = True
    max_samples: int | float = 1.0

    @property
    def is_random(self) -> bool:
        """Always true, since ensembles are treated as randomized."""
        return True

    def _sampling(self, training_set: TrainingSet) -> dict[str, Any]:
        return self._subset(training_set) | {
            "numTrees": self.n_estimators,
            "bootstrap": self.bootstrap,
            "subsamplingRate": min(
                _resolve_row_count(self.max_samples, training_set.n_rows)
                / training_set.n_rows,
                1.0,
            ),
            "cacheNodeIds": training_set.n_rows * self.n_estimators
            <= MAX_CACHED_NODE_IDS,
            "checkpointInterval": PASSES_PER_CHECKPOINT,
        }


@dataclass(frozen=True)
class RandomForest(BaggedTrees):
    """Bagged trees in which each split considers a random subset of the features."""

    EFFORT: ClassVar[float] = 4.0

    n_estimators: int = 100
    max_features: int | float | str | None = "sqrt"


@dataclass(eq=False)
class TreeClassifier(Classifier):
    """One or more fitted trees, with the estimator type (`kind`) and hyperparameters (`settings`) used to train them."""

    kind: str
    settings: dict[str, Any]
    nodes: Nodes

    def predictions_under(
        self, df: DataFrame, pruning_criteria: Sequence[PruningCriteria], index_col: str
    ) -> DataFrame:
        """Predict each row's class under each entry of `pruning_criteria`.

        Returns one row per input row and entry, with the entry's zero-based index in `index_col`.
        """
        predict_proba = self.nodes.scorer(
            [self.nodes.stops(criteria) for criteria in pruning_criteria]
        )
        class_indices = map_matrix(
            lambda batch: predict_proba(batch).argmax(axis=2).T, self.features_of(df)
        )
        scored_df = df.select(
            "*", F.posexplode(class_indices).alias(index_col, PREDICTION_COLUMN)
        )
        return scored_df.withColumn(
            PREDICTION_COLUMN, self.class_at(F.col(PREDICTION_COLUMN))
        )

    def confusion_under(
        self,
        df: DataFrame,
        label: str,
        pruning_criteria: Sequence[PruningCriteria],
        index_col: str,
    ) -> DataFrame:
        """Return `compute_confusion_counts` of `predictions_under` for each entry of `pruning_criteria`.

        In a single tree, a row's leaf determines its class under any pruning, so rows are aggregated per leaf
        before the explode.
        """
        nodes = self.nodes
        if len(nodes.roots) > 1:
            return compute_confusion_counts(
                self.predictions_under(df, pruning_criteria, index_col),
                label,
                [index_col],
            )
        node_classes = nodes.class_shares.argmax(axis=1)[
            np.column_stack([nodes.stops(criteria) for criteria in pruning_criteria])
        ]
        leaf_id = map_matrix(
            lambda batch: nodes.leaves(batch, 0)[:, None], self.features_of(df)
        )[0]
        leaf_counts_df = (
            df.select(label, leaf_id.alias("_leaf"))
            .groupBy(label, "_leaf")
            .agg(F.count("*").alias("n_rows"))
        )
        leaf_or_nan = assemble_feature_array(leaf_counts_df, ["_leaf"])
        class_indices = map_matrix(
            lambda batch: node_classes[np.nan_to_num(batch[:, 0]).astype(int)],
            leaf_or_nan,
        )
        scored_df = leaf_counts_df.select(
            label,
            "n_rows",
            F.posexplode(class_indices).alias(index_col, PREDICTION_COLUMN),
        )
        grouped = scored_df.groupBy(
            index_col,
            label,
            self.class_at(F.col(PREDICTION_COLUMN)).alias(PREDICTION_COLUMN),
        )
        return grouped.agg(F.sum("n_rows").alias("n_rows"))

    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            PROBABILITIES_COLUMN, map_matrix(self.nodes.scorer(), self.features_of(df))
        )

    def save_state(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Save the nodes as a Parquet table and return the remaining model state."""
        self.save_nodes(spark, f"{folder}/nodes")
        return {
            name: value
            for name, value in super().save_state(spark, folder).items()
            if name != "nodes"
        }

    def save_nodes(self, spark: SparkSession, path: str) -> None:
        """Write the node table to `path` as Parquet."""
        spark.createDataFrame(self.nodes.to_table()).write.parquet(path)

    @classmethod
    def load_state(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Load the nodes from Parquet."""
        return {
            "nodes": Nodes.from_table(spark.read.parquet(f"{folder}/nodes").toArrow())
        }


def _resolve_row_count(count_or_fraction: int | float, n_rows: int) -> int:
    return (
        math.ceil(count_or_fraction * n_rows)
        if isinstance(count_or_fraction, float)
        else count_or_fraction
    )


def _resolve_max_features(
    max_features: int | float | str | None, n_features: int
) -> int:
    match max_features:
        case None:
            return n_features
        case "sqrt":
            return math.isqrt(n_features)
        case "log2":
            return max(int(math.log2(n_features)), 1)
        case float(fraction):
            return max(int(fraction * n_features), 1)
        case int(count):
            return min(count, n_features)
    raise ValueError(f"unknown max_features {max_features!r}")


def _build_single_leaf_tree(
    training_set: TrainingSet, class_weight: ClassWeight
) -> Nodes:
    class_totals = [
        weight * training_set.class_sizes[label]
        for label, weight in training_set.class_weights(class_weight).items()
    ]
    leaf = {
        "tree": 0,
        "node": 0,
        "left": 0,
        "right": 0,
        "feature": NO_FEATURE,
        "threshold": 0.0,
        "gain": 0.0,
    }
    return Nodes.from_table(
        pa.Table.from_pylist(
            [leaf | {"n_rows": training_set.n_rows, "class_totals": class_totals}]
        )
    )
