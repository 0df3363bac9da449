"""Fit multiple models on one table: one per group, or one per cross-validation fold."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.errors import InputError
from roadgrade.functions.values import index_in
from roadgrade.learning.batches import map_matrix
from roadgrade.learning.classifier import PROBABILITIES_COLUMN, Classifier, Learner
from roadgrade.learning.concurrency import map_concurrently
from roadgrade.learning.nodes import Nodes
from roadgrade.learning.training_set import TrainingSet
from roadgrade.learning.trees import DecisionTree, TreeClassifier
from roadgrade.settings import MAX_GROUPS
from roadgrade.sources.scratch import create_temp_path


@dataclass(eq=False)
class TreePerGroup(TreeClassifier):
    """Scores each row with the tree for its `group`. Tree `i` belongs to `groups[i]`; unknown groups get null."""

    group: str
    groups: list

    @property
    def needed_columns(self) -> list[str]:
        """The input columns and the group column."""
        return [*self.inputs, self.group]

    def model_of(self, group_value: Any) -> TreeClassifier:
        """Return one group's tree as a standalone model."""
        nodes = Nodes.from_table(
            self.nodes.to_table().filter(
                pc.field("tree") == self.groups.index(group_value)
            )
        )
        base_fields = {
            field.name: getattr(self, field.name) for field in fields(TreeClassifier)
        }
        return TreeClassifier(
            **base_fields | {"n_train": int(nodes.n_rows[0]), "nodes": nodes}
        )

    def save_nodes(self, spark: SparkSession, path: str) -> None:
        """Write the nodes as Parquet, partitioned by tree so that each group has its own directory."""
        spark.createDataFrame(self.nodes.to_table()).write.partitionBy("tree").parquet(
            path
        )

    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        nodes = self.nodes
        node_probs = self.nodes.class_shares
        roots = self.nodes.roots

        def predict_proba(features: np.ndarray) -> np.ndarray:
            return node_probs[
                nodes.leaves(
                    features, roots[np.nan_to_num(features[:, -1]).astype(int)]
                )
            ]

        # Append the tree index as the last feature. It is NaN for unknown groups, so those rows score as null.
        tree_index = F.coalesce(index_in(self.groups, F.col(self.group)), F.lit(np.nan))
        return df.withColumn(
            PROBABILITIES_COLUMN,
            map_matrix(
                predict_proba, F.concat(self.features_of(df), F.array(tree_index))
            ),
        )


def fit_tree_per_group(
    learner: DecisionTree, training_set: TrainingSet, group_column: str
) -> TreePerGroup:
    """Fit one tree for each non-null value of `group_column`.

    All groups are partitioned and sorted in one pass, so each fit reads only its own partitions. Large groups are
    split into buckets so that they are read by multiple tasks.
    """
    if type(learner) is not DecisionTree:
        raise TypeError("only single trees can be fitted per group")
    df = training_set.rows.dropna(subset=[group_column])
    counts_df = df.groupBy(group_column, training_set.label).count()
    class_counts = F.map_from_entries(
        F.collect_list(F.struct(training_set.label, "count"))
    )
    counts_by_group = dict(
        MAX_GROUPS.collect(
            counts_df.groupBy(group_column).agg(class_counts),
            f"values of {group_column}",
        )
    )
    if not counts_by_group:
        raise InputError(f"there are no rows with a {group_column} to learn from")
    groups = sorted(counts_by_group)
    zero_counts = dict.fromkeys(training_set.classes, 0)
    subsets = [
        replace(
            training_set,
            class_sizes=zero_counts | counts_by_group[value],
            is_arranged=True,
        )
        for value in groups
    ]

    group_index = index_in(groups, F.col(group_column))
    temp_dir = create_temp_path(training_set.spark, "groups")
    bucket = F.pmod(
        F.xxhash64(training_set.key),
        F.get(F.lit([subset.n_partitions() for subset in subsets]), group_index),
    )
    bucketed_df = df.withColumns({"_group": group_index, "_slice": bucket}).repartition(
        "_group", "_slice"
    )
    bucketed_df.sortWithinPartitions(
        "_group", "_slice", training_set.key
    ).write.partitionBy("_group", "_slice").parquet(temp_dir)
    staged_df = training_set.spark.read.schema(bucketed_df.schema).parquet(temp_dir)
    trees = learner.grow_each(
        [
            replace(subset, rows=staged_df.where(f"_group = {i}"))
            for i, subset in enumerate(subsets)
        ]
    )
    return TreePerGroup(
        **Classifier.describing(training_set),
        kind=TreePerGroup.__name__,
        settings=learner.settings(),
        nodes=Nodes.side_by_side(trees),
        group=group_column,
        groups=groups,
    )


def predict_out_of_fold(
    learner: Learner, training_set: TrainingSet, fold_column: str, n_folds: int
) -> DataFrame:
    """Score each fold with a model fitted on the other folds. Folds are numbered from 0."""
    shared_set = training_set.shared()

    def predict_fold(holdout_fold: int) -> DataFrame:
        model = learner.fit(exclude_fold(holdout_fold))
        return model.transform(
            shared_set.rows.where(F.col(fold_column) == holdout_fold)
        )

    with shared_set.leaving_out(F.col(fold_column)) as exclude_fold:
        scored_dfs = map_concurrently(
            shared_set.spark, predict_fold, range(n_folds), shared_set.fits_at_once
        )
    return reduce(DataFrame.unionByName, scored_dfs)
