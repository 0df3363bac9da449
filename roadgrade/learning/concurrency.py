"""Run independent fits concurrently, so that one fit's short stages do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLELISM = 10

# MLlib caches the training rows of every fit. Rows that spill to disk are re-read on each pass of the fit.
CACHED_ROWS_PER_CORE = 2_000_000

# A forest, or a grid search with concurrent fits, caches about as much data as this many single trees.
FITS_PER_LEARNER = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_max_concurrent_actions(spark: SparkSession, n_rows: float) -> int:
    """Return how many actions can run concurrently if each caches `n_rows` rows."""
    cache_capacity = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(max(int(cache_capacity / max(n_rows, 1)), 1), PARALLELISM)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = PARALLELISM,
) -> list[Result]:
    """Run a Spark `action` for each item and return the results in order. Jobs inherit the caller's group and tags."""
    pool = ThreadPoolExecutor(parallelism)
    try:
        # Wrap each call separately: threads sharing one wrapper would also share its job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
