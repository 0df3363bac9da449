"""Evaluation jobs for logged predictions: model metrics per run and candidate rankings per grid search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrade.accidents import (
    CONTENDERS,
    KEY,
    LABEL,
    MODEL_SEED,
    N_FOLDS,
    SELECTION_METRIC,
    TREE_GRID,
)
from roadgrade.operators import comparison, metrics
from roadgrade.operators.metrics import METRICS, PREDICTION_COLUMN
from roadgrade.operators.ranking import get_latest_per_key
from roadgrade.sources.scratch import resolve_output_dir
from roadgrade.sources.store import publish
from roadgrade.sources.tables import read_table

MODEL_KEY = ("run_id", "model_name")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, as counts and as fractions of each true severity class."""
    counts = metrics.compute_confusion_counts(
        _read_valid_predictions(spark, data_dir), LABEL, MODEL_KEY
    )
    class_size = F.sum("n_rows").over(Window.partitionBy(*MODEL_KEY, LABEL))
    return counts.withColumn("share_of_class", F.col("n_rows") / class_size)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and severity, since weighted metrics mask rare-class performance."""
    return metrics.class_metrics(
        metrics.compute_confusion_counts(
            _read_valid_predictions(spark, data_dir), LABEL, MODEL_KEY
        ),
        LABEL,
        MODEL_KEY,
    )


def model_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all five metrics per run and model. Metrics are null for models with no valid predictions."""
    scores = metrics.evaluate(
        read_table(spark, data_dir, "holdout_predictions"), LABEL, MODEL_KEY
    )
    return publish(
        scores.select(*MODEL_KEY, "n_rows", *METRICS),
        f"{resolve_output_dir(spark, output_dir)}/model_metrics",
    )


def select_best_model(
    spark: SparkSession, data_dir: str, metric: str = SELECTION_METRIC
) -> DataFrame:
    """Return each run's best model by `metric`."""
    scores = metrics.evaluate(
        read_table(spark, data_dir, "holdout_predictions"), LABEL, MODEL_KEY
    )
    return comparison.select_best(scores, metric, list(CONTENDERS), ["run_id"])


def metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per state, along with the state's majority-class baseline accuracy."""
    # Pre-aggregate before the join to limit skew from reports that are logged many times.
    report_counts = metrics.compute_confusion_counts(
        _read_valid_predictions(spark, data_dir), LABEL, [KEY, *MODEL_KEY]
    )
    counts_with_state = report_counts.join(
        read_table(spark, data_dir, "accidents").select(KEY, "state"), KEY, "left"
    )
    group_columns = [*MODEL_KEY, "state"]
    confusion = counts_with_state.groupBy(*group_columns, LABEL, PREDICTION_COLUMN).agg(
        F.sum("n_rows").alias("n_rows")
    )
    scores = metrics.summarize(
        metrics.class_metrics(confusion, LABEL, group_columns), group_columns
    )
    return scores.select(
        *group_columns, "n_rows", "accuracy", "weighted_precision", "majority_share"
    )


def compare_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's models pairwise, using each model's latest valid prediction per report."""
    # Bitwise NOT reverses integer ordering, so ties resolve to the lowest predicted class, then the lowest label.
    order_by = ["scored_at", F.bitwise_not(PREDICTION_COLUMN), F.bitwise_not(LABEL)]
    latest_predictions = get_latest_per_key(
        _read_valid_predictions(spark, data_dir), [KEY, *MODEL_KEY], order_by
    )
    return comparison.paired_outcomes(latest_predictions, LABEL, KEY, ["run_id"])


def bootstrap_precision_interval(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's weighted precision, the model selection metric."""
    confusion = metrics.compute_confusion_counts(
        _read_valid_predictions(spark, data_dir), LABEL, MODEL_KEY
    )
    return comparison.precision_intervals(
        confusion, LABEL, MODEL_KEY, MODEL_SEED, confidence
    )


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced accuracy per grid search candidate and validation fold."""
    scores = metrics.evaluate(
        read_table(spark, data_dir, "fold_predictions"), LABEL, ["candidate_id", "fold"]
    )
    return scores.select(
        "candidate_id", "fold", "n_rows", "n_classes", "balanced_accuracy"
    )


def rank_grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each search's candidates by mean balanced accuracy and flag the best one for refitting."""
    scored = _compute_candidate_means(spark, data_dir).withColumnRenamed(
        "balanced_accuracy", "mean_score"
    )
    ranked = _rank_candidates(scored, "search_id").select(
        "candidate_id", "search_id", "n_folds", "mean_score", "score_rank"
    )
    return ranked.withColumn(
        "is_best", (F.col("score_rank") == 1) & F.isnotnull("mean_score")
    )


def best_candidate_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate for each grid search and metric."""
    id_columns = ["search_id", "candidate_id", "grid_position"]
    scores = _compute_candidate_means(spark, data_dir).unpivot(
        id_columns, list(METRICS), "metric", "mean_score"
    )
    ranked = _rank_candidates(
        scores.where(F.isnotnull("mean_score")), "search_id", "metric"
    )
    return ranked.where("score_rank = 1").select(
        "search_id", "metric", "candidate_id", "mean_score"
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, worst and best score per tree hyperparameter value, to guide the next grid search."""
    score_column = "balanced_accuracy"
    return (
        _compute_candidate_means(spark, data_dir)
        .unpivot(
            ["search_id", score_column], list(TREE_GRID), "param_name", "param_value"
        )
        .dropna(subset=[score_column, "param_value"])
        .groupBy("search_id", "param_name", "param_value")
        .agg(
            F.count("*").alias("n_candidates"),
            F.avg(score_column).alias("mean_score"),
            F.min(score_column).alias("worst_score"),
            F.max(score_column).alias("best_score"),
        )
    )


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions").where(
        metrics.has_label_and_prediction(LABEL)
    )


def _compute_candidate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate with `n_folds` and each metric's unweighted fold mean, null if any fold is unscored."""
    predictions = read_table(spark, data_dir, "fold_predictions")
    valid_predictions = predictions.where(
        metrics.has_label_and_prediction(LABEL) & F.col("fold").between(0, N_FOLDS - 1)
    )
    n_folds = F.count("*").cast("int")
    means = (
        metrics.evaluate(valid_predictions, LABEL, ["candidate_id", "fold"])
        .groupBy("candidate_id")
        .agg(
            n_folds.alias("n_folds"),
            *(F.when(n_folds == N_FOLDS, F.avg(name)).alias(name) for name in METRICS),
        )
    )
    return (
        read_table(spark, data_dir, "grid_candidates")
        .join(means, "candidate_id", "left")
        .fillna(0, ["n_folds"])
    )


def _rank_candidates(scores: DataFrame, *partition_columns: str) -> DataFrame:
    order_by = (
        metrics.order_by_score_desc(F.col("mean_score")),
        "grid_position",
        "candidate_id",
    )
    return scores.withColumn(
        "score_rank",
        F.row_number().over(Window.partitionBy(*partition_columns).orderBy(*order_by)),
    )
