"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

The model predicts the log-odds that each node's subtree contains main text. Decoding then finds the most likely
consistent labelling, in which every selected node has a selected parent and every selected element a selected child.
Training uses MLlib. Inference runs in the task that parses a page, so neither pages nor nodes are shuffled.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.errors import InputError
from roadgrade.llm.batches import to_list_array, to_struct_array, map_texts
from roadgrade.llm.dom import DomForest
from roadgrade.llm.dom_features import extract_node_features
from roadgrade.llm.page_layouts import generate_pages
from roadgrade.sources.scratch import checkpoint, create_temp_path

NODES_PER_TASK = 20_000

_DEFAULT_MODEL_CACHE: WeakKeyDictionary[SparkContext, NodeModel] = WeakKeyDictionary()


class NodeModel(NamedTuple):
    """Gradient-boosted trees flattened into per-node arrays. Both child indices of a leaf point to the leaf itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of `features`."""
        row_offsets = np.arange(len(features)) * features.shape[1]
        values = features.ravel()
        total = np.zeros(len(features))
        for root in self.roots:
            nodes = np.full(len(features), root)
            for _ in range(self.depth):
                nodes = self.children[
                    2 * nodes
                    + (
                        values[row_offsets + self.feature[nodes]]
                        > self.threshold[nodes]
                    )
                ]
            total += self.log_odds[nodes]
        return total


def extract_main_text(pages: DataFrame, model: NodeModel | None = None) -> DataFrame:
    """Add a `text` column with the main text of `html`, using `model` or falling back to `get_default_model`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order. A single `<br>` counts as whitespace and two in a row end a block. Malformed markup is
    parsed on a best-effort basis. Null pages, empty pages and pages with no main text produce an empty string. No rows
    are shuffled.
    """
    model = model or get_default_model(pages.sparkSession)
    return pages.withColumn(
        "text", map_texts("html", partial(main_texts, model), "string")
    )


def get_default_model(spark: SparkSession) -> NodeModel:
    """Return a model of common page layouts, fitted on the output of `generate_pages` once per Spark application."""
    if spark.sparkContext not in _DEFAULT_MODEL_CACHE:
        _DEFAULT_MODEL_CACHE[spark.sparkContext] = load_node_model(
            spark, fit_node_classifier(generate_pages(spark))
        )
    return _DEFAULT_MODEL_CACHE[spark.sparkContext]


def fit_node_classifier(
    examples: DataFrame,
    max_pages: int = 10_000,
    n_trees: int = 30,
    max_depth: int = 6,
    step_size: float = 0.4,
) -> GBTClassificationModel:
    """Fit the node classifier on rows of `html` and main `text`, downsampling larger inputs to about `max_pages`."""
    n_pages = examples.count()
    sample = examples.where(
        F.pmod(F.xxhash64("html"), F.lit(max(n_pages, 1))) < max_pages
    )
    nodes = checkpoint(build_labelled_nodes(sample))
    n_nodes = nodes.count()
    if not n_nodes:
        raise InputError("there are no labelled pages to learn from")
    # MLlib samples split thresholds per partition, so partition and sort by row hash to keep training deterministic.
    n_partitions = n_nodes // NODES_PER_TASK + 1
    row_hash = F.xxhash64("features", "label")
    partitioned = nodes.repartitionById(
        n_partitions, F.pmod(row_hash, F.lit(n_partitions)).cast("int")
    ).sortWithinPartitions(row_hash)
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=step_size,
        minInstancesPerNode=10,
        seed=0,
    )
    return classifier.fit(
        checkpoint(partitioned.withColumn("features", array_to_vector("features")))
    )


def load_node_model(spark: SparkSession, model: GBTClassificationModel) -> NodeModel:
    """Convert a fitted MLlib model to a `NodeModel` by saving it and reading back its trees."""
    model_path = create_temp_path(spark, "boosted-trees")
    model.write().session(spark).save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .selectExpr("treeID AS tree", "nodeData.*")
        .collect()
    )
    nodes.sort(key=lambda node: (node.tree, node.id))
    node_index = {(node.tree, node.id): index for index, node in enumerate(nodes)}
    children = [
        [
            node_index.get((node.tree, child), index)
            for child in (node.leftChild, node.rightChild)
        ]
        for index, node in enumerate(nodes)
    ]
    weights = model.treeWeights
    return NodeModel(
        roots=np.array([node_index[tree, 0] for tree in range(len(weights))]),
        feature=np.array([max(node.split.featureIndex, 0) for node in nodes]),
        threshold=np.array(
            [sum(node.split.leftCategoriesOrThreshold) for node in nodes], float
        ),
        children=np.array(children).ravel(),
        log_odds=np.array([2 * weights[node.tree] * node.prediction for node in nodes]),
        depth=model.getMaxDepth(),
    )


def build_labelled_nodes(examples: DataFrame) -> DataFrame:
    """Return `features` and `label` for each node with text. The label is 1 if its subtree has a main-text line."""

    def label_nodes(html: pa.Array, text: pa.Array) -> pa.Array:
        forest = DomForest(html.fill_null("").to_pylist())
        main_lines = [
            set(main_text.split("\n")) for main_text in text.fill_null("").to_pylist()
        ]
        is_main = np.array(
            [
                bool(node_text) and node_text in main_lines[page]
                for node_text, page in zip(forest.texts, forest.pages)
            ]
        )
        has_text = forest.below(forest.chars) > 0
        features = extract_node_features(forest)[has_text]
        feature_rows = to_list_array(features.ravel(), np.full(*features.shape))
        nodes = to_struct_array(
            features=feature_rows,
            label=(forest.below(is_main) > 0)[has_text].astype(float),
        )
        return to_list_array(
            nodes, np.bincount(forest.pages[has_text], minlength=len(html))
        )

    label_nodes_udf = F.arrow_udf(
        label_nodes, "array<struct<features array<double>, label double>>"
    )
    return examples.select(F.inline(label_nodes_udf("html", "text")))


def main_texts(model: NodeModel, pages: pa.Array) -> pa.Array:
    """Return the main text of each page."""
    forest = DomForest(pages.to_pylist())
    is_selected = decode(forest, model.predict(extract_node_features(forest)))
    blocks = [[] for _ in range(len(pages))]
    for node in np.flatnonzero(is_selected & (forest.chars > 0)).tolist():
        blocks[forest.pages[node]].append(forest.texts[node])
    return pa.array(map("\n".join, blocks), pa.string())


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask selecting the union of root-to-text-node paths with the highest total log-odds."""
    n_nodes, parents = len(log_odds), forest.parents
    gain = np.zeros(n_nodes)
    child_gain_sum = np.zeros(n_nodes)
    best_child_gain = np.where(forest.chars > 0, 0, -np.inf)
    for level in reversed(forest.levels):
        gain[level] = log_odds[level] + np.where(
            best_child_gain[level] > 0, child_gain_sum[level], best_child_gain[level]
        )
        children = level[forest.depths[level] > 0]
        np.add.at(child_gain_sum, parents[children], np.maximum(gain[children], 0))
        np.maximum.at(best_child_gain, parents[children], gain[children])

    # A selected element needs a selected child, so if none has a positive gain, take the first with the highest gain.
    best_children = np.flatnonzero(
        (forest.depths > 0) & (gain == best_child_gain[parents])
    )
    is_selected = gain > 0
    is_selected[
        best_children[np.unique(parents[best_children], return_index=True)[1]]
    ] = True
    for level in forest.levels[1:]:
        is_selected[level] &= is_selected[parents[level]]
    return is_selected
