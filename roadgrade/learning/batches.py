"""Vectorized model scoring on Arrow batches of feature rows."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors need numpy and pyarrow for scoring, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_matrix(func: Callable[[np.ndarray], np.ndarray], features: Column) -> Column:
    """Apply a matrix-to-matrix function to a column of equal-length arrays. Rows containing NaN return null."""

    @F.arrow_udf("array<double>")
    def score(batch: pa.Array) -> pa.Array:
        matrix = lists_to_matrix(batch)
        return matrix_to_lists(
            func(matrix).astype(float), is_null=np.isnan(matrix).any(axis=1)
        )

    return score(features)


def lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def matrix_to_lists(matrix: np.ndarray, is_null: np.ndarray | None = None) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if is_null is None else pa.array(is_null)
    )
