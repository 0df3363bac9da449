"""Fit trees with MLlib and load their nodes from the saved models."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.learning.nodes import NO_FEATURE, Nodes
from roadgrade.settings import MAX_NODES
from roadgrade.sources.files import escape_glob

# MLlib encodes a node's position in the tree as a 32-bit id, which limits the depth.
MAX_DEPTH = 30

# Node schema of a saved MLlib model. The saved files are the only way to read a node's row count from Python.
SAVED_NODE_SCHEMA = """
    id int, impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>>
"""


def fit_and_save_trees(
    train_df: DataFrame,
    tree_params: Mapping[str, Any],
    forest_params: Mapping[str, Any],
    path: str,
) -> int:
    """Fit an MLlib decision tree with `tree_params` or, if `forest_params` is non-empty, a random forest with both.

    Save the model to `path` and return its total node count.
    """
    model = (_ForestEstimator if forest_params else DecisionTreeClassifier)(
        weightCol="weight", **tree_params, **forest_params
    ).fit(train_df)
    model.write().session(train_df.sparkSession).save(path)
    return model.totalNumNodes if forest_params else model.numNodes


def load_tree_nodes(
    spark: SparkSession, models_dir: str, n_nodes: int, are_forests: bool
) -> dict[int, Nodes]:
    """Load, in one job, the nodes of all models that `fit_and_save_trees` wrote to numbered subdirectories."""
    MAX_NODES.require(
        spark, n_nodes, "nodes to score with; set max_depth or min_samples_leaf"
    )
    schema = (
        f"treeID int, nodeData struct<{SAVED_NODE_SCHEMA}>"
        if are_forests
        else SAVED_NODE_SCHEMA
    )
    nodes_df = spark.read.schema(schema).parquet(f"{escape_glob(models_dir)}/*/data")
    model_id_col = (
        F.regexp_extract("_metadata.file_path", r"/(\d+)/data/[^/]*$", 1)
        .cast("int")
        .alias("model")
    )
    columns = (
        ["treeID", "nodeData.*"] if are_forests else [F.lit(0).alias("treeID"), "*"]
    )
    table = _collect_node_table(nodes_df.select(model_id_col, *columns)).sort_by(
        "model"
    )
    return {
        int(model_id): Nodes.from_table(
            table.slice(offset, length).drop_columns("model")
        )
        for model_id, offset, length in zip(
            *np.unique(table["model"], return_index=True, return_counts=True)
        )
    }


def _collect_node_table(nodes_df: DataFrame) -> pa.Table:
    projected_df = nodes_df.selectExpr(
        "model",
        "bigint(treeID) AS tree",
        "id AS node",
        f"bigint(if(leftChild < 0, {NO_FEATURE}, split.featureIndex)) AS feature",
        "if(leftChild < 0, 0D, get(split.leftCategoriesOrThreshold, 0)) AS threshold",
        "if(leftChild < 0, id, leftChild) AS left",
        "if(leftChild < 0, id, rightChild) AS right",
        "rawCount AS n_rows",
        "if(leftChild < 0, 0D, gain) AS gain",
        "impurityStats AS class_totals",
    )
    return projected_df.toArrow()


class _FittedForestModel(RandomForestClassificationModel):
    # Stop PySpark from wrapping every tree in a Python model after fitting, which takes a second per hundred trees.
    trees = None


class _ForestEstimator(RandomForestClassifier):
    def _create_model(self, java_model: Any) -> _FittedForestModel:
        return _FittedForestModel(java_model)
