from dataclasses import replace

import numpy as np
import pytest

from roadgrade import accidents
from roadgrade.learning import DecisionTree
from tests.support import rows

GRID = {"min_samples_split": [2, 200], "max_depth": [1, 5]}


@pytest.fixture(scope="module")
def folded(training):
    return training.with_folds(2, seed=1).shared()


@pytest.fixture
def fits(monkeypatch):
    """Record each `DecisionTree` that is fitted during a test."""
    fitted, original_fit = [], DecisionTree.fit
    monkeypatch.setattr(
        DecisionTree,
        "fit",
        lambda self, training: fitted.append(self) or original_fit(self, training),
    )
    return fitted


def collect_fold_scores(search, training):
    return {
        (row.grid_position, row.fold): row.score
        for row in search.score_folds(training).collect()
    }


def test_tree_search_fits_once_per_min_leaf_size_and_forest_search_also_per_depth():
    searches = (accidents.TREE_SEARCH, accidents.FOREST_SEARCH)
    assert [
        (len(search.candidates()), search.fits_per_fold()) for search in searches
    ] == [(150, 5), (8, 4)]
