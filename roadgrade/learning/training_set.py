"""Labelled training data and its conversion to the input format of MLlib estimators."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cache, cached_property
from typing import Any, ClassVar, Literal, NamedTuple

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.errors import InputError, require_columns
from roadgrade.functions.values import index_in
from roadgrade.functions.vectors import (
    assemble_feature_array,
    feature_names,
    get_feature_exprs,
    get_float_feature_exprs,
)
from roadgrade.learning.concurrency import FITS_PER_LEARNER, get_max_concurrent_actions
from roadgrade.operators.cleaning import columns_except
from roadgrade.operators.ranking import with_row_key
from roadgrade.operators.sampling import sample, with_folds
from roadgrade.operators.scaling import RangeScaler
from roadgrade.session import configure_huge_method_limit
from roadgrade.settings import MAX_CLASSES, TRAINING_PARTITIONS
from roadgrade.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Finite replacements for -inf and +inf. They preserve sort order, which is all that tree splits depend on.
INFINITY_SENTINELS = (-1e300, 1e300)

MIN_ROWS_PER_TASK = 3_000
MAX_SMALL_PARTITIONS = 12
MAX_PARTITION_ROWS = 1_000_000
TASKS_PER_CORE = 3
SIGN_BITS_PER_LONG = 63

# Concurrent fits need fewer tasks each, so their per-row cost is scaled down by this factor.
SHARED_EFFORT = 0.25

ClassWeight = Mapping[Any, float] | Literal["balanced"] | None


class Folds(NamedTuple):
    """Training sets that share cached vectors: `whole` has all rows, and `without(fold)` excludes one fold."""

    whole: TrainingSet
    without: Callable[[Any], TrainingSet]


@dataclass(frozen=True)
class TrainingSet:
    """A training DataFrame with its label column, unique key column, input columns and per-class row counts.

    `n_infinite` is the number of rows with an infinite input. Each learner documents how it handles them.
    """

    FOLD: ClassVar[str] = "_fold"

    rows: DataFrame
    label: str
    key: str
    inputs: list[str]
    class_sizes: dict[Any, int]
    n_infinite: int = 0
    is_arranged: bool = False
    # Labels and precomputed feature vectors for exactly these rows. Copies made by `replace` reset this to None.
    _vectors: DataFrame | None = field(
        default=None, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str,
        key: str | None = None,
        inputs: Sequence[str] | None = None,
    ) -> TrainingSet:
        """Build a training set from `df`. By default, all columns but label and key are inputs, and a key is generated."""
        require_columns(df, [label, key] if key else [label])
        inputs = list(columns_except(df, label, key) if inputs is None else inputs)
        if not feature_names(df, inputs):
            raise InputError("there are no features to learn from")
        configure_huge_method_limit(df.sparkSession)
        if key is None:
            key = "_row_key"
            df = with_row_key(df, key)
        training_set = cls(df, label, key, inputs, {})._with_subset(df)
        if training_set.n_infinite:
            log.warning(
                "%d of %d training rows have an infinite input",
                training_set.n_infinite,
                training_set.n_rows,
            )
        return training_set

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def classes(self) -> list:
        """The class labels in ascending order."""
        return sorted(self.class_sizes)

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())

    @property
    def feature_names(self) -> list[str]:
        """The feature names in feature vector order."""
        return feature_names(self.rows, self.inputs)

    @cached_property
    def range_scaler(self) -> RangeScaler:
        """A scaler fitted to each feature's finite range, cached for all fits on this training set."""
        return RangeScaler.fit(self.rows, self.inputs, finite_only=True)

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits on `shared` rows that saturates the cluster.

        Each fit caches its input, so higher concurrency only costs memory.
        """
        target_tasks = TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        return min(
            math.ceil(target_tasks / self.n_partitions(SHARED_EFFORT)),
            get_max_concurrent_actions(self.spark, self.n_rows),
        )

    @property
    def learners_at_once(self) -> int:
        """The maximum number of concurrent learners on this data, including forests and hyperparameter searches."""
        return get_max_concurrent_actions(self.spark, FITS_PER_LEARNER * self.n_rows)

    def n_partitions(self, cost_factor: float = 1.0) -> int:
        """Return the partition count for a fit. `cost_factor` is its per-row cost relative to a single tree."""
        # A pass costs a fixed overhead per partition plus the rows per task, so the optimum is near the square root.
        optimal_partitions = 2 ** round(
            math.log2(max(cost_factor * self.n_rows / MIN_ROWS_PER_TASK, 1)) / 2
        )
        # Each partition sends a histogram per node. Once tasks queue for cores, more partitions only add overhead.
        capped_partitions = min(optimal_partitions, MAX_SMALL_PARTITIONS)
        return TRAINING_PARTITIONS.of(self.spark) or max(
            capped_partitions, math.ceil(self.n_rows / MAX_PARTITION_ROWS)
        )

    def where(self, condition: Column) -> TrainingSet:
        """Return the training set filtered by `condition`."""
        return self._with_subset(self.rows.where(condition))

    def capped(self, max_rows: int | None, seed: int) -> TrainingSet:
        """Downsample uniformly to `max_rows` rows for an expensive fit. None keeps all rows."""
        if max_rows is None or max_rows >= self.n_rows:
            return self
        return self._with_subset(
            sample(self.rows, self.key, max_rows, seed, step="cap")
        )

    def with_folds(self, n_folds: int, seed: int | None = None) -> TrainingSet:
        """Assign stratified folds in the `FOLD` column, in key order or randomly if `seed` is given."""
        rows = with_folds(self.rows, self.key, self.label, n_folds, seed, self.FOLD)
        return replace(self, rows=rows, is_arranged=False)

    def arranged(self, cost_factor: float = 1.0) -> TrainingSet:
        """Repartition, sort and checkpoint the rows so that their layout depends only on the data.

        MLlib scans its input several times, and samples split thresholds and bootstrap rows by position. A
        deterministic layout makes a seeded fit reproducible on any cluster and after executor loss. `cost_factor`,
        the per-row cost relative to a single tree, controls the number of partitions.
        """
        if self.is_arranged:
            return self
        # Rows with the same sign bits follow the same branches, so sorting them together improves CPU cache locality.
        feature_exprs = get_feature_exprs(self.rows, self.inputs)
        offsets = range(0, len(feature_exprs), SIGN_BITS_PER_LONG)
        bitmasks = {
            f"_flags{offset}": _pack_sign_bits(
                feature_exprs[offset : offset + SIGN_BITS_PER_LONG]
            )
            for offset in offsets
        }
        sorted_df = (
            self.rows.repartition(self.n_partitions(cost_factor), self.key)
            .withColumns(bitmasks)
            .sortWithinPartitions(*bitmasks, F.expr(feature_exprs[0]), self.key)
            .drop(*bitmasks)
        )
        return replace(self, rows=checkpoint(sorted_df), is_arranged=True)

    def shared(self) -> TrainingSet:
        """Return the `arranged` training set, partitioned for reuse by many concurrent fits."""
        return self.arranged(SHARED_EFFORT)

    @contextmanager
    def leaving_out(self, fold: Column) -> Iterator[Callable[[Any], TrainingSet]]:
        """Yield a function that maps a held-out `fold` value to the remaining folds, cached as in `by_fold`."""
        with self.by_fold(fold) as folds:
            yield folds.without

    @contextmanager
    def by_fold(self, fold: Column) -> Iterator[Folds]:
        """Yield the training set split by `fold`. Class counts for all folds are computed in one pass.

        MLlib scans its input three times per tree and validates every stored value on each scan. Feature vectors are
        therefore built once, lazily, in sparse format where that is smaller. They stay cached until the context
        exits, on disk if a fit needs the memory. Partitioning and row order are preserved, so fits are unaffected.
        """
        dense_df = self.rows.select(
            self.label, fold.alias(self.FOLD), self._sized(self._vector(), "_dense")
        )
        assembler = VectorAssembler(
            inputCols=["_dense"], outputCol="_vector", handleInvalid="keep"
        )
        vectors_df = assembler.transform(dense_df).drop("_dense")
        fold_counts_df = checkpoint(
            self._count_classes(self.rows, fold.alias(self.FOLD))
        )

        @cache
        def exclude_fold(held_out: Any) -> TrainingSet:
            is_train = F.col(self.FOLD) != held_out
            class_counts_df = (
                fold_counts_df.where(is_train)
                .groupBy(self.label)
                .sum("_n_rows", "_n_infinite")
            )
            return self._counted(
                self.rows.where(fold != held_out), class_counts_df
            )._with_vectors(vectors_df.where(is_train))

        has_spare_memory = get_max_concurrent_actions(self.spark, self.n_rows) > 1
        vectors_df.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
            if has_spare_memory
            else StorageLevel.DISK_ONLY
        )
        try:
            yield Folds(self._with_vectors(vectors_df), exclude_fold)
        finally:
            vectors_df.unpersist()

    def class_weights(self, class_weight: ClassWeight) -> dict[Any, float]:
        """Return the per-row weight of each class. `balanced` gives every class the same total weight."""
        if class_weight == "balanced":
            class_counts = {
                label: count for label, count in self.class_sizes.items() if count
            }
            class_weight = {
                label: self.n_rows / (len(class_counts) * count)
                for label, count in class_counts.items()
            }
        elif isinstance(class_weight, str):
            raise ValueError(
                f"class_weight must be 'balanced', a mapping or None, not {class_weight!r}"
            )
        return {
            label: float((class_weight or {}).get(label, 1)) for label in self.classes
        }

    def row_weight(self, class_weight: ClassWeight) -> Column:
        """Return a column that looks up each row's label in `class_weights`. Unknown classes yield null."""
        return F.get(
            F.lit(list(self.class_weights(class_weight).values())), self._class_index()
        )

    def for_mllib(
        self,
        class_weight: ClassWeight = None,
        sentinels: tuple[float, float] | None = None,
    ) -> DataFrame:
        """Return the `features`, `label` (index into `classes`) and `weight` columns. MLlib rejects missing values.

        `sentinels` replace infinite values. They default to `INFINITY_SENTINELS` if `n_infinite` is nonzero.
        """
        if not self.n_rows:
            raise InputError("there are no rows to learn from")
        # The metadata lets MLlib skip the passes that count features and classes.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.classes), 2)}
        }
        use_cached_vectors = self._vectors is not None and sentinels is None
        df, vector = (
            (self._vectors, F.col("_vector"))
            if use_cached_vectors
            else (self.rows, self._vector(sentinels))
        )
        return df.select(
            self._sized(vector, "features"),
            self._class_index().cast("double").alias("label", metadata=label_metadata),
            self.row_weight(class_weight).alias("weight"),
        )

    def _vector(self, sentinels: tuple[float, float] | None = None) -> Column:
        # Checking every value for infinity can make the generated code too large for the JVM to compile.
        replacements = sentinels or (INFINITY_SENTINELS if self.n_infinite else None)
        return array_to_vector(
            assemble_feature_array(self.rows, self.inputs, replacements)
        )

    def _sized(self, vector: Column, name: str) -> Column:
        return vector.alias(
            name, metadata={"ml_attr": {"num_attrs": len(self.feature_names)}}
        )

    def _class_index(self) -> Column:
        return index_in(self.classes, F.col(self.label))

    def _with_vectors(self, vectors_df: DataFrame) -> TrainingSet:
        copy = replace(self)
        object.__setattr__(copy, "_vectors", vectors_df)
        return copy

    def _with_subset(self, rows: DataFrame) -> TrainingSet:
        return self._counted(rows, self._count_classes(rows))

    def _count_classes(self, rows: DataFrame, *by: Column) -> DataFrame:
        is_infinite_sql = " OR ".join(
            f"abs({expr}) = double('inf')"
            for expr in get_float_feature_exprs(rows, self.inputs)
        )
        n_infinite = F.count_if(F.expr(is_infinite_sql or "false"))
        return rows.groupBy(*by, self.label).agg(
            F.count("*").alias("_n_rows"), n_infinite.alias("_n_infinite")
        )

    def _counted(self, rows: DataFrame, counts: DataFrame) -> TrainingSet:
        class_stats = MAX_CLASSES.collect(counts, f"classes of {self.label}")
        class_sizes = {label: size for label, size, _ in class_stats}
        if None in class_sizes:
            raise InputError(f"{class_sizes[None]} training rows have no {self.label}")
        return replace(
            self,
            rows=rows,
            class_sizes=class_sizes,
            n_infinite=sum(n_infinite for *_, n_infinite in class_stats),
        )


def _pack_sign_bits(values: Sequence[str]) -> Column:
    """Pack one sign bit per value into a long, with the first value in the most significant position.

    Unlike a long string, a numeric sort key can be compared without fetching its row.
    """
    bit_exprs = (
        f"if({expr} <= 0, 0L, {1 << shift}L)"
        for shift, expr in enumerate(reversed(values))
    )
    return F.expr(" | ".join(bit_exprs))
