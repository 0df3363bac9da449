"""Array representation of fitted MLlib trees, for pruning and batch scoring.

Trees are built greedily from the root, so lowering `max_depth` or raising `min_samples_split` yields a pruned version
of the same tree. Pruning provides `min_samples_split`, which MLlib lacks, and lets many grid search candidates share
one fit.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from roadgrade.learning.batches import matrix_to_lists, lists_to_matrix

# Pickle this module by value so that executors need numpy and pyarrow for scoring, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_FEATURE = -1


@dataclass(frozen=True)
class PruningCriteria:
    """Thresholds that turn a node into a leaf: maximum depth, minimum row count and minimum impurity decrease."""

    max_depth: int
    min_samples_split: int = 2
    min_impurity_decrease: float = 0.0


@dataclass(frozen=True, eq=False)
class Nodes:
    """Parallel arrays with one entry per node, ordered by tree, with parents before their children.

    A leaf's `left` and `right` point to itself. Rows whose `feature` is at most `threshold` go left. `class_totals`
    holds the training weight of each class at the node, and `gain` its split's impurity decrease per unit of weight.
    """

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n_rows: np.ndarray
    gain: np.ndarray
    class_totals: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> Nodes:
        """Build from a node table in which `node`, `left` and `right` are zero-based indices within each `tree`."""
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        arrays = {
            name: table[name].to_numpy()
            for name in table.column_names
            if name != "class_totals"
        }
        tree_offsets = np.arange(len(table)) - arrays.pop("node")
        children = {side: arrays[side] + tree_offsets for side in ("left", "right")}
        return cls(
            **arrays | children,
            class_totals=lists_to_matrix(table["class_totals"].combine_chunks()),
        )

    @classmethod
    def side_by_side(cls, trees: Sequence[Nodes]) -> Nodes:
        """Concatenate single trees into one ensemble, numbering them in order."""
        indexed_trees = (
            replace(nodes, tree=np.full_like(nodes.tree, index))
            for index, nodes in enumerate(trees)
        )
        return cls.from_table(
            pa.concat_tables(nodes.to_table() for nodes in indexed_trees)
        )

    def to_table(self) -> pa.Table:
        """Convert to an Arrow node table; the inverse of `from_table`."""
        tree_offsets = np.searchsorted(self.tree, self.tree)
        global_indices = {
            "node": np.arange(len(self.tree)),
            "left": self.left,
            "right": self.right,
        }
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        arrays |= {name: index - tree_offsets for name, index in global_indices.items()}
        return pa.table(arrays | {"class_totals": matrix_to_lists(self.class_totals)})

    @property
    def roots(self) -> np.ndarray:
        """The index of each tree's root node."""
        return np.unique(self.tree, return_index=True)[1]

    @property
    def splits(self) -> np.ndarray:
        """A boolean mask of the internal (non-leaf) nodes."""
        return self.feature != NO_FEATURE

    @property
    def class_shares(self) -> np.ndarray:
        """The class probabilities at each node."""
        return self.class_totals / self.class_totals.sum(axis=1, keepdims=True)

    @property
    def impurity_decrease(self) -> np.ndarray:
        """The gain of each split, scaled by the node's fraction of its tree's total training weight."""
        node_weights = self.class_totals.sum(axis=1)
        return (
            self.gain
            * node_weights
            / node_weights[np.searchsorted(self.tree, self.tree)]
        )

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the indices of the internal nodes at each depth, starting from the roots."""
        nodes = self.roots
        while len(nodes := nodes[self.feature[nodes] != NO_FEATURE]):
            yield nodes
            nodes = np.concatenate([self.left[nodes], self.right[nodes]])

    def stops(self, criteria: PruningCriteria) -> np.ndarray:
        """Map each node to itself or, if `criteria` prunes it, to the ancestor that becomes a leaf."""
        below_minimum = (self.n_rows < criteria.min_samples_split) | (
            self.impurity_decrease < criteria.min_impurity_decrease
        )
        node_map = np.arange(len(self.tree))
        for depth, parents in enumerate(self.levels()):
            collapsed = parents[
                (depth >= criteria.max_depth)
                | below_minimum[parents]
                | (node_map[parents] != parents)
            ]
            node_map[self.left[collapsed]] = node_map[self.right[collapsed]] = node_map[
                collapsed
            ]
        return node_map

    def cut(self, criteria: PruningCriteria) -> Nodes:
        """Return a copy of the trees pruned according to `criteria`."""
        node_ids = np.arange(len(self.tree))
        keep_mask = self.stops(criteria) == node_ids
        is_split = self.splits & keep_mask[self.left]
        new_index = np.cumsum(keep_mask) - 1
        return Nodes(
            tree=self.tree[keep_mask],
            feature=np.where(is_split, self.feature, NO_FEATURE)[keep_mask],
            threshold=np.where(is_split, self.threshold, 0.0)[keep_mask],
            left=new_index[np.where(is_split, self.left, node_ids)][keep_mask],
            right=new_index[np.where(is_split, self.right, node_ids)][keep_mask],
            n_rows=self.n_rows[keep_mask],
            gain=np.where(is_split, self.gain, 0.0)[keep_mask],
            class_totals=self.class_totals[keep_mask],
        )

    def leaves(self, features: np.ndarray, roots: np.ndarray | int) -> np.ndarray:
        """Return the index of the leaf that each row of a feature matrix reaches from its root."""
        *_, leaf_ids = self._descend(features, roots)
        return leaf_ids

    def tested_features(self, features: np.ndarray) -> np.ndarray:
        """Return a row-by-feature mask of the features on each row's decision path in any tree."""
        path_mask = np.zeros((len(features), features.shape[1] + 1), bool)
        for root in self.roots:
            for node_ids in self._descend(features, root):
                path_mask[np.arange(len(features)), self.feature[node_ids]] = True
        return path_mask[:, :NO_FEATURE]

    def scorer(
        self, node_maps: Sequence[np.ndarray] = ()
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to class probabilities averaged over the trees.

        Given `node_maps` from `stops`, the function returns one probability matrix per node map.
        """
        node_probs, roots = self.class_shares, self.roots

        def predict_proba(features: np.ndarray) -> np.ndarray:
            total = 0.0
            for root in roots:
                leaf_ids = self.leaves(features, root)
                total += node_probs.take(
                    (
                        [node_map[leaf_ids] for node_map in node_maps]
                        if node_maps
                        else leaf_ids
                    ),
                    axis=0,
                )
            return total / len(roots)

        return predict_proba

    def _descend(
        self, features: np.ndarray, roots: np.ndarray | int
    ) -> Iterator[np.ndarray]:
        flat_values = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        yield (node_ids := np.broadcast_to(roots, len(features)))
        while (feature_ids := self.feature[node_ids]).max(
            initial=NO_FEATURE
        ) != NO_FEATURE:
            node_ids = np.where(
                flat_values[row_offsets + feature_ids] <= self.threshold[node_ids],
                self.left[node_ids],
                self.right[node_ids],
            )
            yield node_ids
