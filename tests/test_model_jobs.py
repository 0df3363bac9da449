"""End-to-end tests of the modelling jobs with full settings: saved artifacts and performance against a baseline."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadgrade import accidents
from roadgrade.learning import DecisionTree
from roadgrade.operators.metrics import evaluate
from roadgrade.operators.statistics import find_best_thresholds
from roadgrade.plans import serving, training
from roadgrade.plans.archive_sql import REFRESHED_CLEAN_REPORTS
from roadgrade.plans.cleaning_sql import CLEAN_REPORTS, DURATION
from roadgrade.plans.features import Experiment
from roadgrade.plans.features_sql import FEATURES
from roadgrade.plans.sampling_sql import STRATIFIED_FOLDS
from roadgrade.plans.serving_sql import SCORABLE_REPORTS
from roadgrade.sources.store import Table, VersionedPath, load_model, publish_model
from roadgrade.sources.tables import read_table
from tests.support import (
    assert_beats_majority_baseline,
    assert_matches_sql,
    assert_stratified,
    query,
    rows,
)

pytestmark = pytest.mark.slow

SEARCHES = {
    training.tune_decision_tree: accidents.TREE_SEARCH,
    training.tune_random_forest: accidents.FOREST_SEARCH,
}


@pytest.fixture(scope="module")
def clean(medium_dir):
    return query(
        f"SELECT *, {DURATION} AS duration_min FROM ({CLEAN_REPORTS})", medium_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def most_telling(spark, medium_dir):
    """The numeric or flag feature with the highest single-split Gini gain on the clean reports."""
    features = spark.createDataFrame(
        query(
            f"SELECT * EXCLUDE (accident_id, indicators) FROM ({FEATURES})", medium_dir
        )
    )
    return (
        find_best_thresholds(features, features.columns[1:], "severity", 10)
        .orderBy(F.desc("gini_gain"))
        .first()
        .feature
    )


def stored(spark, output_dir, name):
    return Table(spark, f"{output_dir}/{name}").read()


@pytest.mark.parametrize(
    "job",
    [
        training.train_logistic_regression,
        training.logistic_with_saved_scaler,
        training.train_bagged_trees,
        training.tune_decision_tree,
        training.tune_random_forest,
    ],
)
def test_trained_model_beats_baseline_and_is_saved_with_metrics(
    spark, medium_dir, clean, tmp_path, job
):
    predictions = job(spark, medium_dir, str(tmp_path)).toPandas()
    test = predictions[predictions.split == "test"]
    assert sorted(predictions.accident_id) == sorted(clean.accident_id)
    assert_stratified(predictions)
    assert_beats_majority_baseline(test)
    accuracy = (test.predicted == test.severity).mean()
    assert stored(spark, tmp_path, "metrics").first().accuracy == pytest.approx(
        accuracy
    )
    model = load_model(spark, f"{tmp_path}/model").classifier
    assert model.n_train == len(clean) - len(test)
    if search := SEARCHES.get(job):
        scores = spark.read.parquet(f"{tmp_path}/fold_scores/*/*").toPandas()
        best_params = search.candidates()[
            scores.groupby("grid_position").score.mean().round(12).idxmax() - 1
        ]
        for name, value in best_params.items():
            assert set(predictions[name]) == {model.settings[name]} == {value}
    scored = serving.score_with_saved_model(
        spark, medium_dir, model_path=f"{tmp_path}/model"
    )
    assert_beats_majority_baseline(scored.dropna().toPandas())


def test_penalty_tuning_saves_model_with_lowest_log_loss(spark, small_dir, tmp_path):
    results = training.tune_logistic_penalty(
        spark, small_dir, str(tmp_path), c_values=(0.1, 1e-4)
    )
    assert rows(results.where("is_best").select("metric", "c_value")) == [
        (metric, 0.1) for metric in ("log_loss", "macro_f1", "macro_precision")
    ]
    # With regularisation this strong the model predicts only the class priors, so its log loss is their entropy.
    priors = (
        query(CLEAN_REPORTS, small_dir)
        .to_pandas()
        .severity.value_counts(normalize=True)
    )
    underfit_loss = (
        results.where("metric = 'log_loss' AND NOT is_best").first().mean_score
    )
    assert underfit_loss == pytest.approx(-(priors * np.log(priors)).sum(), rel=0.01)
    assert (
        np.abs(
            np.array(load_model(spark, f"{tmp_path}/model").classifier.weights)[:, :-1]
        ).max()
        > 0.1
    )


def test_out_of_bag_predictions_have_no_leakage(spark, medium_dir, tmp_path):
    predictions = training.bagging_out_of_bag(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert 3.5 < predictions.n_trees_out.mean() < 3.9
    assert predictions.oob_predicted.isna().equals(predictions.n_trees_out == 0)
    oob_scored = predictions.dropna()
    oob_accuracy = (oob_scored.oob_predicted == oob_scored.severity).mean()
    assert oob_accuracy < (oob_scored.predicted == oob_scored.severity).mean()
    assert_beats_majority_baseline(
        oob_scored.assign(predicted=oob_scored.oob_predicted)
    )
    assert stored(spark, tmp_path, "metrics").first().accuracy == pytest.approx(
        oob_accuracy
    )


def test_holdout_labels_do_not_leak_into_training(spark, small_dir):
    original = Experiment.on_archive(spark, small_dir)
    relabelled = replace(
        original,
        rows=original.rows.withColumn(
            "severity", F.expr("if(split = 'test', 9, severity)")
        ),
    )
    assert rows(original.training().rows) == rows(relabelled.training().rows)
    assert not {"severity", "accident_id", "split"} & set(
        original.training().feature_names
    )


def test_class_weights_improve_minority_class_recall(spark, medium_dir, tmp_path):
    predictions = training.class_weighted_logistic(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    is_train = predictions.split == "train"
    assert predictions.class_weight.notna().equals(is_train)
    assert list(predictions.groupby("severity").class_weight.sum()) == pytest.approx(
        [is_train.sum() / 4] * 4
    )
    assert stored(spark, tmp_path, "metrics").first().balanced_accuracy >= 1 / 4 + 0.43
    assert (
        stored(spark, tmp_path, "class_metrics").where("class_recall > 0.5").count()
        == 4
    )


def test_severe_accident_probability_is_calibrated_and_meets_auc_threshold(
    spark, medium_dir
):
    scored = training.severe_accident_probability(spark, medium_dir).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert train.probability.mean() == pytest.approx(train.is_severe.mean(), abs=0.01)
    n_severe = test.is_severe.sum()
    auc = (test.probability.rank()[test.is_severe].mean() - (n_severe + 1) / 2) / (
        len(test) - n_severe
    )
    assert auc >= 0.75


def test_resumable_search_scores_all_candidates_and_does_not_refit(
    spark, small_dir, tmp_path, monkeypatch
):
    ranking = training.resume_grid_search(spark, small_dir, str(tmp_path))
    results = ranking.toPandas().sort_values(
        list(accidents.TREE_GRID), ignore_index=True
    )
    assert list(results.grid_position) == list(range(1, 151))
    assert set(results.n_folds) == {5}
    assert results.mean_score.max() >= 1 / 4 + 0.1
    assert list(results.index[results.is_best]) == [results.mean_score.idxmax()]
    unconstrained = results[results.min_samples_split <= 2 * results.min_samples_leaf]
    assert set(
        unconstrained.groupby(["max_depth", "min_samples_leaf"]).mean_score.nunique()
    ) == {1}

    monkeypatch.delattr(DecisionTree, "fit")
    assert rows(training.resume_grid_search(spark, small_dir, str(tmp_path))) == rows(
        ranking
    )


def test_tuning_uses_custom_label_grids_folds_scoring_scaler_and_options(
    spark, small_dir, tmp_path
):
    candidates = training.tune_with_caller_options(
        spark,
        small_dir,
        str(tmp_path),
        label="civil_twilight",
        grids={"decision_tree": {"max_depth": [1, 4]}, "logistic_regression": {}},
        options={
            "decision_tree": {"criterion": "entropy"},
            "logistic_regression": {"max_iter": 5},
        },
        folds=2,
        scoring="accuracy",
        scaler_table="scaler_ranges",
    )
    assert rows(candidates.select("settings", "n_folds", "is_best")) == [
        ('{"max_depth": 1}', 2, False),
        ('{"max_depth": 4}', 2, True),
        ("{}", 2, True),
    ]
    assert (
        candidates.where("model_name = 'decision_tree' AND is_best").first().test_score
        > 0.9
    )
    tree = load_model(spark, f"{tmp_path}/decision_tree/model").classifier
    logistic = load_model(spark, f"{tmp_path}/logistic_regression/model").classifier
    assert (tree.classes, tree.settings["criterion"]) == (["Day", "Night"], "entropy")
    assert not any(name.startswith("civil_twilight") for name in tree.feature_names)
    assert len(logistic.scaler.ranges) == len(query("FROM scaler_ranges", small_dir))


def test_saved_model_scores_feed_without_archive(spark, medium_dir, tmp_path):
    scored = serving.score_with_saved_model(spark, medium_dir, str(tmp_path))
    assert_matches_sql(scored.drop("predicted"), SCORABLE_REPORTS, medium_dir)
    assert scored.where("scorable = isnull(predicted)").isEmpty()
    assert_beats_majority_baseline(scored.dropna().toPandas())

    pq.write_table(
        query("FROM accident_feed", medium_dir), tmp_path / "accident_feed.parquet"
    )
    rescored = serving.score_with_saved_model(
        spark, str(tmp_path), model_path=f"{tmp_path}/severity_model"
    )
    assert rows(rescored) == rows(scored)


def test_saved_model_is_replaced_only_by_strictly_better_model(
    spark, small_dir, tmp_path
):
    baseline = serving.SeverityModel.fit(
        DecisionTree(max_depth=0), read_table(spark, small_dir, "accidents")
    )
    publish_model(spark, baseline, str(tmp_path))
    counts_sql = f"""
        SELECT count(*), ceil(count(*) FILTER (accident_id NOT IN (SELECT accident_id FROM accidents)) / 5)
        FROM ({REFRESHED_CLEAN_REPORTS})"""
    n_clean, n_held_out = (column[0].as_py() for column in query(counts_sql, small_dir))
    for expected_role in ("retrained", "current"):
        saved = serving.retrain_and_replace_model(
            spark, small_dir, str(tmp_path)
        ).where("is_saved")
        assert rows(saved.select("model_role", "n_train", "n_test")) == [
            (expected_role, n_clean - n_held_out, n_held_out)
        ]
        assert len(VersionedPath(spark, str(tmp_path)).versions()) == 2


def test_retraining_fits_current_model_on_archive_when_none_is_saved(
    spark, medium_dir, clean
):
    report = (
        serving.retrain_and_replace_model(spark, medium_dir)
        .toPandas()
        .set_index("model_role")
        .sort_index()
    )
    assert report.n_train["current"] == len(clean) < report.n_train["retrained"]
    assert list(report.index[report.is_saved]) == [report.weighted_precision.idxmax()]
    assert report.accuracy.min() > clean.severity.value_counts(normalize=True).max()


def test_model_trained_on_column_subset_scores_full_unlabelled_reports(
    spark, small_dir
):
    reports = read_table(spark, small_dir, "accidents")
    subset_df = reports.select(
        "accident_id",
        "severity",
        *accidents.REQUIRED_COLUMNS,
        "junction",
        "traffic_signal",
    )
    scored = serving.SeverityModel.fit(DecisionTree(max_depth=2), subset_df).transform(
        reports.drop("severity")
    )
    assert_beats_majority_baseline(
        scored.join(subset_df, "accident_id")
        .select("severity", "predicted")
        .dropna()
        .toPandas()
    )
