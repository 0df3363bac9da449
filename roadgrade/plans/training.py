"""Jobs that train and tune a severity classifier on the archive, by default with a stratified 20% holdout.

Each job publishes predictions for all cleaned reports, metrics on the holdout set, and a `model` directory with the
artifacts that `score_with_saved_model` needs to score raw reports.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade import accidents
from roadgrade.accidents import KEY, LABEL
from roadgrade.functions.values import is_finite
from roadgrade.functions.vectors import alias_with_feature_names
from roadgrade.learning import (
    Classifier,
    GridSearch,
    Learner,
    Logistic,
    SubspaceBagging,
    TrainingSet,
)
from roadgrade.learning.concurrency import map_concurrently
from roadgrade.learning.search import LOG_LOSS, Grid, score
from roadgrade.operators import metrics
from roadgrade.operators.metrics import PREDICTION_COLUMN
from roadgrade.operators.sampling import SPLIT_COLUMN, TEST, TRAIN
from roadgrade.operators.scaling import RangeScaler
from roadgrade.plans.features import NO_TEST_ROWS, USUAL_SPLIT, Experiment, SplitConfig
from roadgrade.plans.serving import SeverityModel
from roadgrade.sources.scratch import resolve_output_dir
from roadgrade.sources.store import Table, publish, publish_model
from roadgrade.sources.tables import read_table, create_small_df

log = logging.getLogger(__name__)

LEARNERS = {
    "logistic_regression": accidents.LOGISTIC,
    "decision_tree": accidents.TREE,
    "random_forest": accidents.FOREST,
    "bagged_trees": accidents.BAGGED_TREES,
}

# Coarse hyperparameter grids for an initial comparison of the four model types.
INITIAL_PARAM_GRIDS = {
    "logistic_regression": {"C": (0.1, 1.0)},
    "decision_tree": {"criterion": ("gini", "entropy"), "max_depth": (4, 8)},
    "random_forest": {"max_depth": (6, 8), "n_estimators": (20,)},
    "bagged_trees": {"max_depth": (6, 8)},
}


def publish_metrics(
    scored_df: DataFrame, output_path: str, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Publish overall and per-class metrics for `scored_df`, and return the overall metrics."""
    confusion_counts = metrics.compute_confusion_counts(scored_df, label, by)
    class_metrics = publish(
        metrics.class_metrics(confusion_counts, label, by),
        f"{output_path}/class_metrics",
    )
    overall_metrics = publish(
        metrics.summarize(class_metrics, by), f"{output_path}/metrics"
    )
    if not by and log.isEnabledFor(logging.INFO):
        log.info("held-out metrics: %s", overall_metrics.first().asDict())
    return overall_metrics


def train_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Fit multinomial logistic regression on min-max scaled features."""
    return _run(spark, data_dir, output_dir, split, accidents.LOGISTIC)


def train_bagged_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Fit ten trees, each on its own bootstrap sample of the training rows."""
    return _run(spark, data_dir, output_dir, split, accidents.BAGGED_TREES)


def tune_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Cross-validate 150 decision tree candidates, refit the best, and return its predictions and hyperparameters."""
    return _run(spark, data_dir, output_dir, split, accidents.TREE_SEARCH)


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_cap: int | None = None,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Cross-validate eight random forest candidates and refit the best. `row_cap` optionally limits training rows."""
    return _run(spark, data_dir, output_dir, split, accidents.FOREST_SEARCH, row_cap)


def logistic_with_saved_scaler(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Fit logistic regression on features scaled with caller-supplied ranges instead of fitted ones."""
    experiment = Experiment.on_archive(spark, data_dir, split=split)
    training_set = experiment.training()
    scaler = RangeScaler.from_table(
        read_table(spark, data_dir, "scaler_ranges"), training_set.feature_names
    )
    model = replace(accidents.LOGISTIC, scaler=scaler).fit(training_set)
    return _publish_results(model, experiment, resolve_output_dir(spark, output_dir))


def class_weighted_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Fit logistic regression with balanced class weights to improve recall on rare severities."""
    experiment = Experiment.on_archive(spark, data_dir, split=split)
    training_set = experiment.training()
    model = replace(accidents.LOGISTIC, class_weight="balanced").fit(training_set)
    predictions = _publish_results(
        model, experiment, resolve_output_dir(spark, output_dir)
    )
    return predictions.withColumn(
        "class_weight",
        F.when(F.col(SPLIT_COLUMN) == TRAIN, training_set.row_weight("balanced")),
    )


def severe_accident_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Fit binary logistic regression and return the probability that each accident is severe."""
    multiclass_experiment = Experiment.on_archive(spark, data_dir, split=split)
    binary_df = multiclass_experiment.rows.withColumn(
        "is_severe", accidents.is_severe()
    ).drop(LABEL)
    experiment = replace(multiclass_experiment, rows=binary_df, label="is_severe")
    model = accidents.LOGISTIC.fit(experiment.training())
    probability = F.coalesce(model.probability_of(F.lit(True)), F.lit(0.0)).alias(
        "probability"
    )
    return _publish_results(
        model, experiment, resolve_output_dir(spark, output_dir), probability
    ).drop(PREDICTION_COLUMN)


def resume_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fits_per_sitting: int = 15,
) -> DataFrame:
    """Run the decision tree grid search in resumable batches and publish each candidate's mean score.

    Each batch of up to `fits_per_sitting` fits resumes from the persisted training rows and scores alone, just like
    a restart with the same `output_dir` after a crash.
    """
    output_path = resolve_output_dir(spark, output_dir)
    training_table = Table(spark, f"{output_path}/training_rows")
    if not training_table.versions():
        training_table.replace(Experiment.on_archive(spark, data_dir).training().rows)
    search = replace(accidents.TREE_SEARCH, progress_path=f"{output_path}/fold_scores")
    for _ in range(0, search.fits_per_fold() * accidents.N_FOLDS, fits_per_sitting):
        scores = search.score_folds(
            TrainingSet.of(training_table.read(), LABEL, KEY), fits_per_sitting
        )

    grid_rows = (
        (*candidate.values(), position)
        for position, candidate in enumerate(search.candidates(), start=1)
    )
    grid_df = create_small_df(
        spark,
        grid_rows,
        ", ".join(f"{name} int" for name in (*sorted(search.grid), "grid_position")),
    )
    ranking = search.rank(scores).join(grid_df, "grid_position")
    return publish(
        ranking.select(*grid_df.columns, "n_folds", "mean_score", "is_best"),
        f"{output_path}/candidates",
    )


def tune_with_caller_options(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = LABEL,
    grids: Mapping[str, Grid] = INITIAL_PARAM_GRIDS,
    options: Mapping[str, Mapping[str, Any]] | None = None,
    folds: int = 3,
    scoring: str = "weighted_f1",
    scaler_table: str | None = None,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Tune the kinds of model named in `grids` to predict any `label` column, and list all candidates.

    `options` fixes further settings per kind. `scaler_table` names an input table of ranges for the logistic model.
    Each kind's winner is refitted and stored, and its row also has `test_score`, its `scoring` on the held-out rows.
    """
    output_path = resolve_output_dir(spark, output_dir)
    learners = {
        name: replace(LEARNERS[name], **(options or {}).get(name, {})) for name in grids
    }
    experiment = Experiment.on_archive(spark, data_dir, label, split)
    training_set = (
        experiment.training().with_folds(folds, accidents.MODEL_SEED).shared()
    )

    def tune_model(name: str) -> DataFrame:
        learner = learners[name]
        learner_path = f"{output_path}/{name}"
        if scaler_table and isinstance(learner, Logistic):
            ranges = read_table(spark, data_dir, scaler_table)
            learner = replace(
                learner,
                scaler=RangeScaler.from_table(ranges, training_set.feature_names),
            )
        search = GridSearch(
            learner,
            grids[name],
            TrainingSet.FOLD,
            scoring,
            progress_path=f"{learner_path}/fold_scores",
        )
        ranking = search.rank(search.score_folds(training_set))
        model = search.refit(training_set, ranking)
        _save_model(model, experiment, learner_path)
        publish_metrics(model.transform(experiment.test), learner_path, label)
        holdout_score = score(model, experiment.test, label, scoring)
        grid_rows = (
            (name, position, json.dumps(candidate))
            for position, candidate in enumerate(search.candidates(), start=1)
        )
        grid_df = create_small_df(
            spark, grid_rows, "model_name string, grid_position int, settings string"
        )
        test_score = (
            F.when(F.col("is_best"), holdout_score).cast("double").alias("test_score")
        )
        return grid_df.join(ranking, "grid_position").select(
            *grid_df.columns, "n_folds", "mean_score", "is_best", test_score
        )

    candidates = map_concurrently(
        spark, tune_model, grids, training_set.learners_at_once
    )
    return publish(
        reduce(DataFrame.unionByName, candidates), f"{output_path}/candidates"
    )


def tune_logistic_penalty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c_values: Sequence[float] = (0.1, 1, 10, 100),
) -> DataFrame:
    """Cross-validate regularization strength on log loss, macro F1 and macro precision, and save the best by log loss.

    Uses all cleaned reports in five unshuffled folds. A larger `c_value` means weaker regularization.
    """
    output_path = resolve_output_dir(spark, output_dir)
    experiment = Experiment.on_archive(spark, data_dir, split=NO_TEST_ROWS)
    training_set = experiment.training().with_folds(accidents.N_FOLDS).shared()
    learner = replace(accidents.LOGISTIC, tol=accidents.TIGHT_TOLERANCE)
    grid = {"C": sorted(map(float, c_values))}
    search = GridSearch(
        learner, grid, TrainingSet.FOLD, LOG_LOSS, also=("macro_f1", "macro_precision")
    )
    scores = replace(search, progress_path=f"{output_path}/fold_scores").score_folds(
        training_set
    )
    _save_model(
        search.refit(training_set, search.rank(scores)), experiment, output_path
    )

    def rank_by_metric(metric: str, score_column: str) -> DataFrame:
        ranking = replace(search, scoring=metric).rank(
            scores.withColumn("score", F.col(score_column))
        )
        c_value = F.element_at(F.lit(grid["C"]), F.col("grid_position"))
        return ranking.select(
            c_value.alias("c_value"),
            F.lit(metric).alias("metric"),
            "mean_score",
            "is_best",
        )

    rankings = [
        rank_by_metric(LOG_LOSS, "score"),
        *(rank_by_metric(name, name) for name in search.also),
    ]
    return publish(reduce(DataFrame.union, rankings), f"{output_path}/candidates")


def bagging_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_options: Mapping[str, Any] | None = None,
    n_trees: int = 10,
    row_share: float = 1.0,
    feature_share: float = 0.75,
) -> DataFrame:
    """Fit bagged trees on random feature subsets and compute out-of-bag predictions for each report.

    There is no holdout set. The published metrics are computed from `oob_predicted`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    experiment = Experiment.on_archive(spark, data_dir, split=NO_TEST_ROWS)
    tree = replace(accidents.TREE, **(tree_options or {}))
    learner = SubspaceBagging(
        tree, n_trees, row_share, feature_share, accidents.MODEL_SEED
    )
    model = learner.fit(experiment.training())
    _save_model(model, experiment, output_path)
    scored_df = learner.out_of_bag(model, model.transform(experiment.rows), KEY)
    predictions = publish(
        scored_df.select(KEY, LABEL, "n_trees_out", PREDICTION_COLUMN, "oob_predicted"),
        f"{output_path}/predictions",
    )
    publish_metrics(
        predictions.withColumn(PREDICTION_COLUMN, F.col("oob_predicted")), output_path
    )
    return predictions


def logistic_on_vectors(
    spark: SparkSession, data_dir: str, width: int = 64
) -> DataFrame:
    """Fit min-max scaling and logistic regression on labelled embeddings, and return each true label's probability."""
    all_finite = F.forall("embedding", lambda value: is_finite(value).eqNullSafe(True))
    is_valid = F.isnotnull("label") & (F.size("embedding") == width) & all_finite
    embedding = alias_with_feature_names(
        F.col("embedding"), "embedding", [f"position_{index}" for index in range(width)]
    )
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .where(is_valid)
        .select("vec_id", "label", embedding)
    )
    learner = replace(
        accidents.LOGISTIC, family="multinomial", tol=accidents.TIGHT_TOLERANCE
    )
    model = learner.fit(TrainingSet.of(vectors, "label", "vec_id"))
    label_probability = model.probability_of(F.col("label")).alias("label_probability")
    return model.transform(vectors).select(
        "vec_id", "label", PREDICTION_COLUMN, label_probability
    )


def _run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    split: SplitConfig,
    learner: Learner,
    row_cap: int | None = None,
) -> DataFrame:
    output_path = resolve_output_dir(spark, output_dir)
    experiment = Experiment.on_archive(spark, data_dir, split=split)
    training_set = experiment.training().capped(row_cap, split.seed)
    if not isinstance(learner, GridSearch):
        return _publish_results(learner.fit(training_set), experiment, output_path)
    model = replace(learner, progress_path=f"{output_path}/fold_scores").fit(
        training_set
    )
    return _publish_results(
        model,
        experiment,
        output_path,
        *(F.lit(model.settings[name]).alias(name) for name in learner.grid),
    )


def _save_model(model: Classifier, experiment: Experiment, output_path: str) -> None:
    severity_model = SeverityModel(experiment.fill_values, experiment.encoder, model)
    publish_model(experiment.rows.sparkSession, severity_model, f"{output_path}/model")


def _publish_results(
    model: Classifier, experiment: Experiment, output_path: str, *extra_columns: Column
) -> DataFrame:
    _save_model(model, experiment, output_path)
    scored_df = model.transform(experiment.rows).select(
        KEY, SPLIT_COLUMN, experiment.label, PREDICTION_COLUMN, *extra_columns
    )
    predictions = publish(scored_df, f"{output_path}/predictions")
    publish_metrics(
        predictions.where(F.col(SPLIT_COLUMN) == TEST), output_path, experiment.label
    )
    return predictions
