"""Helpers for applying vectorized functions to a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roadgrade.llm.text import text_or_empty

BATCH_BYTES = 2 * 2**20

# Spark and Python each hold several off-heap copies of an Arrow batch. The default batch size is 64 MB.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 8 * 2**20

Tool = TypeVar("Tool")


def map_texts(
    text_col: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to `text_col` as an Arrow UDF, in batches of about `max_bytes`.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD. As a side effect, this
    lowers the session's Arrow batch size limit unless it is already set.
    """
    conf = SparkSession.active().conf
    if conf.get(TRANSFER_SETTING, None) is None:
        conf.set(TRANSFER_SETTING, TRANSFER_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[chunk]) for chunk in split_by_bytes(texts, max_bytes)
            )
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or a filter on its result would make the optimiser evaluate it twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.make_valid_utf8(text_or_empty(text_col))
    )


def split_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of `texts` of roughly equal byte size. A slice may exceed `max_bytes` by less than its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = int(sizes.sum())
    if total_bytes:
        n_chunks = -(-total_bytes // max_bytes)
        starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] * n_chunks // total_bytes, prepend=-1)
        ).tolist()
        yield from map(slice, starts, [*starts[1:], len(texts)])


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: Any
) -> Callable[[], Tool]:
    """Return a getter that calls `factory(*args)` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(texts: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all texts as one flat array."""
    return np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<i4")
