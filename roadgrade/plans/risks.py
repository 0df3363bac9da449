"""Evaluate logged probabilities as risk scores, and measure how long severity labels take to stabilize for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrade.accidents import (
    KEY,
    LABEL,
    MESSAGE_ORDER,
    SEVERE_THRESHOLD,
    SEVERITY_LEVELS,
    is_severe,
)
from roadgrade.functions.times import minutes_between
from roadgrade.operators import decisions, probabilities
from roadgrade.operators.joins import lookup_join
from roadgrade.operators.ranking import with_row_number, with_running_totals
from roadgrade.plans.evaluation import MODEL_KEY
from roadgrade.sources.scratch import checkpoint
from roadgrade.sources.tables import read_table

RISK_DECIMALS = 9

# Cost matrix indexed by [actual][predicted] severity. Underprediction costs three times as much per level as overprediction.
GRADING_COSTS = ((0, 1, 2, 3), (3, 0, 1, 2), (6, 3, 0, 1), (9, 6, 3, 0))


def severity_calibration(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compare each model's predicted probabilities with observed frequencies, per severity and probability bin."""
    predictions = read_table(spark, data_dir, "holdout_probabilities")
    return probabilities.compute_calibration(
        predictions, LABEL, SEVERITY_LEVELS, MODEL_KEY, n_bins
    )


def probability_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log-loss, Brier score, macro-averaged ROC AUC and invalid row count."""
    return probabilities.evaluate(
        read_table(spark, data_dir, "holdout_probabilities"),
        LABEL,
        SEVERITY_LEVELS,
        MODEL_KEY,
    )


def severe_alert_thresholds(
    spark: SparkSession,
    data_dir: str,
    target_percents: Sequence[int] = (50, 80, 90, 95, 99),
) -> DataFrame:
    """Find each model's alert threshold per target recall of severe accidents, with precision and false alarm rate."""
    valid_predictions = read_table(spark, data_dir, "holdout_probabilities").where(
        probabilities.is_valid_prediction(LABEL, SEVERITY_LEVELS)
    )
    risk_score = sum(
        F.get("probabilities", index)
        for index, severity in enumerate(SEVERITY_LEVELS)
        if severity >= SEVERE_THRESHOLD
    )
    scores = valid_predictions.select(
        *MODEL_KEY,
        F.round(risk_score, RISK_DECIMALS).alias("score"),
        is_severe().alias("is_positive"),
    )
    return probabilities.compute_alert_thresholds(scores, target_percents, MODEL_KEY)


def cost_sensitive_decisions(
    spark: SparkSession, data_dir: str, costs: Sequence[Sequence[float]] = GRADING_COSTS
) -> DataFrame:
    """Compare each model's misclassification cost under the argmax and minimum-expected-cost decision rules."""
    predictions = read_table(spark, data_dir, "holdout_probabilities")
    return decisions.compute_decision_costs(
        predictions, LABEL, SEVERITY_LEVELS, costs, MODEL_KEY
    )


def recalibrate_probabilities(
    spark: SparkSession, data_dir: str, n_bins: int = 20
) -> DataFrame:
    """Compute each model's log-loss before and after monotonic calibration fitted on its previous run.

    Runs are ordered by `run_id`. Runs with no valid rows are skipped, and a model's first run has no output row.
    """
    predictions = read_table(spark, data_dir, "holdout_probabilities").where(
        F.isnotnull("run_id")
    )
    fitted = decisions.fit_calibration_curves(
        predictions, LABEL, SEVERITY_LEVELS, MODEL_KEY, n_bins
    )
    next_run = F.lead("run_id").over(Window.partitionBy("model_name").orderBy("run_id"))
    curves = fitted.select(
        next_run.alias("run_id"),
        "model_name",
        F.col("run_id").alias("fitted_on_run"),
        "curves",
    )
    return decisions.evaluate_calibration_curves(
        predictions, LABEL, SEVERITY_LEVELS, curves, MODEL_KEY
    )


def feed_grading_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay to each feed report's first severity label and last revision, by origin and final severity.

    An archived severity is treated as arriving with the report's first message. Percentiles are exact.
    """
    feed = read_table(spark, data_dir, "accident_feed")
    archive = read_table(spark, data_dir, "accidents")
    reports = checkpoint(_summarize_grading_history(feed, archive))
    group_cols = ["origin", "final_severity"]
    totals = reports.groupBy(*group_cols).agg(
        F.count("*").alias("n_reports"),
        F.count_if(F.col("wait") > 0).alias("n_waited"),
        F.count_if(F.col("n_revisions") > 0).alias("n_revised"),
        F.sum("n_revisions").alias("n_revisions"),
    )
    delays = reports.unpivot(
        group_cols, ["wait", "settling"], "delay", "minutes"
    ).dropna(subset=["minutes"])
    counts = delays.groupBy(*group_cols, "delay", "minutes").count()
    cumulative_counts = with_running_totals(
        counts, ["count"], "minutes", [*group_cols, "delay"]
    )

    def compute_mean(delay_type: str) -> Column:
        weight = F.when(F.col("delay") == delay_type, F.col("count"))
        return F.sum(weight * F.col("minutes")) / F.sum(weight)

    def compute_percentile(delay_type: str, percentile: int) -> Column:
        reaches_percentile = 100 * F.col("count_so_far") >= percentile * F.col(
            "count_total"
        )
        return F.min(
            F.when(
                (F.col("delay") == delay_type) & reaches_percentile, F.col("minutes")
            )
        )

    delay_stats = cumulative_counts.groupBy(*group_cols).agg(
        compute_mean("wait").alias("mean_wait_min"),
        compute_percentile("wait", 90).alias("p90_wait_min"),
        compute_percentile("wait", 99).alias("p99_wait_min"),
        compute_mean("settling").alias("mean_settling_min"),
        compute_percentile("settling", 99).alias("p99_settling_min"),
        compute_percentile("settling", 100).alias("max_settling_min"),
    )
    return lookup_join(totals, delay_stats, group_cols)


def _summarize_grading_history(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each feed report's `origin`, `final_severity`, `n_revisions`, and `wait` and `settling` in minutes."""
    first_sent = feed.groupBy(KEY).agg(F.min("sent_at").alias("sent_at"))
    archived_labels = checkpoint(
        lookup_join(archive.select(KEY, LABEL), first_sent, [KEY], "inner")
    )
    messages = (
        feed.select(KEY, *MESSAGE_ORDER, LABEL)
        .distinct()
        .unionByName(archived_labels, allowMissingColumns=True)
    )
    # Self-join on row number to avoid skew: `lag` would process a heavily revised report in a single task.
    labels = with_row_number(
        messages.dropna(subset=[LABEL]), [KEY, *MESSAGE_ORDER], "number"
    )
    previous_labels = labels.select(
        KEY, (F.col("number") + 1).alias("number"), F.col(LABEL).alias("earlier")
    )
    changes = labels.join(previous_labels, [KEY, "number"], "left").where(
        ~F.col(LABEL).eqNullSafe(F.col("earlier"))
    )
    histories = changes.groupBy(KEY).agg(
        F.max_by(LABEL, "number").alias("final_severity"),
        F.count("earlier").alias("n_revisions"),
        F.min("sent_at").alias("graded_at"),
        F.max("sent_at").alias("settled_at"),
    )
    origins = archived_labels.select(KEY, F.lit("archived").alias("origin"))
    reports = (
        first_sent.join(origins, KEY, "left")
        .join(histories, KEY, "left")
        .fillna({"origin": "new", "n_revisions": 0})
    )
    return reports.select(
        "origin",
        "final_severity",
        "n_revisions",
        minutes_between(F.col("sent_at"), F.col("graded_at")).alias("wait"),
        minutes_between(F.col("sent_at"), F.col("settled_at")).alias("settling"),
    )
