"""Streaming summary statistics. State holds counts per group and value, so it does not grow with the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.accidents import LABEL
from roadgrade.operators import metrics
from roadgrade.plans.cleaning import IMPUTER, standardize
from roadgrade.sources.scratch import resolve_output_dir
from roadgrade.sources.tables import stream_table
from roadgrade.streaming.runner import AVAILABLE_NOW, Pace, summarize_into


def stream_imputation_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the fill values per state and month as new reports arrive."""
    value_counts = IMPUTER.tally(
        standardize(stream_table(spark, data_dir, "accidents", pace.batch_bytes))
    )
    return summarize_into(
        value_counts,
        IMPUTER.summarize,
        f"{resolve_output_dir(spark, output_dir)}/live_fill_values",
        pace,
    )


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each model's daily metrics as predictions are logged. Late rows count toward their event date."""
    group_cols = ["run_id", "model_name", "scored_date"]
    predictions = stream_table(
        spark, data_dir, "holdout_predictions", pace.batch_bytes
    ).where(metrics.has_label_and_prediction(LABEL))
    confusion_counts = metrics.compute_confusion_counts(
        predictions.withColumn("scored_date", F.to_date("scored_at")), LABEL, group_cols
    )

    def compute_metrics(counts: DataFrame) -> DataFrame:
        summary = metrics.summarize(
            metrics.class_metrics(counts, LABEL, group_cols), group_cols
        )
        return summary.select(*group_cols, "n_rows", *metrics.WEIGHTED_METRICS)

    return summarize_into(
        confusion_counts,
        compute_metrics,
        f"{resolve_output_dir(spark, output_dir)}/daily_metrics",
        pace,
    )
