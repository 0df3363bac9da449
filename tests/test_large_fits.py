"""Tests for large-scale training optimisations: partitioning, caching and shared passes over the data."""

from dataclasses import replace
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from roadgrade import accidents
from roadgrade.learning import (
    DecisionTree,
    RandomForest,
    TrainingSet,
    concurrency,
    training_set,
    trees,
)
from roadgrade.learning.grouped import predict_out_of_fold
from roadgrade.learning.nodes import PruningCriteria
from roadgrade.operators.metrics import compute_confusion_counts
from roadgrade.plans.training import tune_with_caller_options
from roadgrade.session import HUGE_METHOD_LIMIT_KEY
from tests.examples import FEATURES
from tests.support import physical_plan, rows


def with_row_count(training, n_rows):
    """Return a copy of the training set that reports `n_rows` for planning, without changing its data."""
    return replace(training, class_sizes={10: n_rows // 2, 30: n_rows // 2})


def spy_on(target, name):
    """Patch a function or method to record its calls while still calling the original."""
    return patch.object(target, name, autospec=True, side_effect=getattr(target, name))


def measure_parallelism_at_memory_limit(job, spark, data_dir):
    """Return the parallelism a job requests when a single fit uses the entire cache budget."""

    def capture_parallelism(spark, action, items, parallelism=concurrency.PARALLELISM):
        raise InterruptedError(parallelism)

    with patch.object(concurrency, "CACHED_ROWS_PER_CORE", 1), patch(
        f"{job.__module__}.map_concurrently", capture_parallelism
    ):
        with pytest.raises(InterruptedError) as exc_info:
            job(spark, data_dir)
    return exc_info.value.args[0]


def test_forests_on_large_data_fit_sequentially_without_node_id_cache(spark, training):
    large_set = with_row_count(
        training,
        concurrency.CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    assert not accidents.FOREST._sampling(large_set)["cacheNodeIds"]
    assert (
        large_set.fits_at_once
        == large_set.learners_at_once
        == accidents.FOREST_SEARCH._fits_at_once(large_set)
        == 1
    )
    assert accidents.FOREST._sampling(training)["cacheNodeIds"]
    assert training.learners_at_once == concurrency.PARALLELISM


def test_forest_partition_count_grows_only_with_enough_rows(training):
    sizes = (900, 80_000, 1_000_000, 9_000_000, 50_000_000)
    assert [
        with_row_count(training, size).n_partitions(accidents.FOREST.EFFORT)
        for size in sizes
    ] == [1, 8, 12, 12, 50]


def test_cached_vectors_produce_same_forest_and_are_not_reused_for_other_rows(training):
    cv_set = training.with_folds(2).shared()
    fold = F.col(TrainingSet.FOLD)
    learner = RandomForest(3, n_estimators=3)
    with cv_set.leaving_out(fold) as exclude_fold:
        train_set = exclude_fold(0)
        assert "InMemoryTableScan" in physical_plan(train_set.for_mllib())
        assert replace(train_set, rows=train_set.rows.limit(5)).for_mllib().count() == 5
        model_from_cache = learner.fit(train_set)
    assert "InMemoryTableScan" not in physical_plan(train_set.for_mllib())
    assert (
        model_from_cache.nodes.to_table()
        == learner.fit(cv_set.where(fold != 0)).nodes.to_table()
    )


def test_grid_searches_run_sequentially_at_memory_limit(spark, small_dir):
    assert (
        measure_parallelism_at_memory_limit(tune_with_caller_options, spark, small_dir)
        == 1
    )


def test_rows_are_sorted_by_feature_signs_without_higher_order_functions(
    training, frame
):
    with spy_on(training_set, "checkpoint") as checkpoint_spy:
        sorted_pdf = training.arranged().rows.toPandas()
    assert "lambdafunction" not in physical_plan(checkpoint_spy.call_args.args[0])
    signs = (frame[FEATURES] > 0).apply(tuple, axis=1)
    assert list(sorted_pdf.id) == list(
        frame.assign(signs=signs).sort_values(["signs", FEATURES[0]]).id
    )


def test_bagged_trees_limit_partitions_for_histogram_aggregation(training):
    assert (
        with_row_count(training, 7_000_000)
        .arranged(accidents.BAGGED_TREES.EFFORT)
        .rows.rdd.getNumPartitions()
        == 12
    )


def test_out_of_fold_trees_share_one_vector_conversion(training):
    with spy_on(training_set, "array_to_vector") as conversion_spy:
        scored = predict_out_of_fold(
            DecisionTree(max_depth=1), training.with_folds(2), TrainingSet.FOLD, 2
        )
    assert (conversion_spy.call_count, scored.dropna().count()) == (1, 900)


def test_training_set_configures_huge_method_limit_when_unset(spark):
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    TrainingSet.of(
        session.range(4).selectExpr("id", "id % 2 AS grade", "id / 2 AS half"),
        "grade",
        "id",
    )
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"


def test_vectors_over_memory_limit_persist_sparse_on_disk_and_produce_same_tree(
    training,
):
    flags = {f"flag{i}": F.col("id") % 12 == i for i in range(12)}
    cv_set = (
        TrainingSet.of(training.rows.withColumns(flags), "grade", "id")
        .with_folds(2)
        .shared()
    )
    fold = F.col(TrainingSet.FOLD)
    learner = DecisionTree(max_depth=6)
    with patch.object(concurrency, "CACHED_ROWS_PER_CORE", 1), cv_set.leaving_out(
        fold
    ) as exclude_fold:
        vectors_df = exclude_fold(0).for_mllib()
        assert "StorageLevel(disk, 1 replicas)" in physical_plan(vectors_df)
        assert isinstance(vectors_df.first().features, SparseVector)
        model_from_disk = learner.fit(exclude_fold(0))
    assert (
        model_from_disk.nodes.to_table()
        == learner.fit(cv_set.where(fold != 0)).nodes.to_table()
    )


def test_confusion_from_leaf_counts_matches_row_level_scoring_for_each_pruning(
    training,
):
    model = DecisionTree(max_depth=6).fit(training)
    criteria = [PruningCriteria(0), PruningCriteria(3, 150), PruningCriteria(6)]
    df_with_nulls = training.rows.withColumn("noise", F.expr("if(id < 7, NULL, noise)"))
    expected = rows(
        compute_confusion_counts(
            model.predictions_under(df_with_nulls, criteria, "cut"), "grade", ["cut"]
        )
    )
    with spy_on(trees.TreeClassifier, "predictions_under") as predictions_spy:
        assert (
            rows(model.confusion_under(df_with_nulls, "grade", criteria, "cut"))
            == expected
        )
    assert (predictions_spy.call_count, sum(n_rows for *_, n_rows in expected)) == (
        0,
        3 * 893,
    )


def test_signs_spanning_multiple_bitmasks_sort_numerically_in_feature_order(
    spark, setting
):
    setting("spark.sql.debug.maxToStringFields", "100")
    feature_names = [f"f{i}" for i in range(70)]
    feature_exprs = (
        f"if(pmod(hash(id, '{name}'), 40) = 0, 1, -(id % 2)) AS {name}"
        for name in feature_names
    )
    wide_df = spark.range(300).selectExpr("id", "id % 2 AS grade", *feature_exprs)
    with spy_on(training_set, "checkpoint") as checkpoint_spy:
        sorted_pdf = TrainingSet.of(wide_df, "grade", "id").arranged().rows.toPandas()
    assert "concat" not in physical_plan(checkpoint_spy.call_args.args[0])
    signs = (sorted_pdf[feature_names] > 0).apply(tuple, axis=1)
    assert list(sorted_pdf.id) == list(
        sorted_pdf.assign(signs=signs).sort_values(["signs", feature_names[0], "id"]).id
    )
    assert sorted(sorted_pdf.id) == list(range(300))


def test_excluding_fold_updates_class_sizes_and_infinite_count(spark):
    sizes = [float("inf"), 0, -1, 2, 3]
    columns = {
        "id": range(5),
        "part": [0, 0, 1, 1, None],
        "grade": [1, 2, 2, 2, 3],
        "size": sizes,
    }
    training = TrainingSet.of(
        spark.createDataFrame(pa.table(columns)), "grade", "id", ["size"]
    )
    with training.by_fold(F.col("part")) as folds:
        assert [folds.without(fold).class_sizes for fold in (0, 1)] == [
            {2: 2},
            {1: 1, 2: 1},
        ]
        assert [folds.without(fold).n_infinite for fold in (0, 1)] == [0, 1]
        assert folds.whole.n_rows == folds.whole.for_mllib().count() == 5
