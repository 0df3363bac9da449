"""Classification metrics for any number of groups at once.

Only `compute_confusion_counts` scans the scored rows. Everything else works on its result, which has at most one row
per group and pair of classes. A row is *valid*, and included in the metrics, if its label and prediction are non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrade.functions.values import exact_sum, divide_or_zero

PREDICTION_COLUMN = "predicted"
WEIGHTED_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
METRICS = (*WEIGHTED_METRICS, "balanced_accuracy")
MACRO_METRICS = ("macro_precision", "macro_recall", "macro_f1")

# Scores that are equal to this many decimals are tied, so floating-point error never affects the ranking.
TIE_DECIMALS = 9


def compute_confusion_counts(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` per group, label and `predicted`. Invalid rows are kept so that their groups are not lost."""
    return df.groupBy(*by, label, PREDICTION_COLUMN).agg(F.count("*").alias("n_rows"))


def has_label_and_prediction(label: str) -> Column:
    """Return true for rows where both the label and the prediction are non-null."""
    return F.isnotnull(label) & F.isnotnull(PREDICTION_COLUMN)


def class_metrics(
    confusion: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 per `class_label` from confusion counts. Division by zero gives 0."""
    n_rows = F.when(has_label_and_prediction(label), F.col("n_rows")).otherwise(0)
    # Explode each confusion matrix cell into two rows: `_role` 0 for its true class and 1 for its predicted class.
    exploded = confusion.select(
        "*",
        F.posexplode(F.array(label, PREDICTION_COLUMN)).alias("_role", "class_label"),
    )
    is_true_class = F.col("_role") == 0

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n_rows).otherwise(0))

    counts = exploded.groupBy(*by, "class_label").agg(
        count_where(is_true_class).alias("n_true"),
        count_where(~is_true_class).alias("n_predicted"),
        count_where(is_true_class & (F.col(label) == F.col(PREDICTION_COLUMN))).alias(
            "n_correct"
        ),
    )
    return counts.withColumns(
        {
            "class_precision": divide_or_zero("n_correct", "n_predicted"),
            "class_recall": divide_or_zero("n_correct", "n_true"),
            "class_f1": divide_or_zero(
                2 * F.col("n_correct"), F.col("n_true") + F.col("n_predicted")
            ),
        }
    )


def aggregate_metric(name: str) -> Column:
    """Return one of `METRICS` or `MACRO_METRICS` as an aggregate over per-class metrics, null if no rows are valid."""

    def weighted_mean(column: str) -> Column:
        return F.try_divide(exact_sum(F.col("n_true") * F.col(column)), F.sum("n_true"))

    match name:
        case "accuracy" | "weighted_recall":
            return F.try_divide(F.sum("n_correct"), F.sum("n_true"))
        case "weighted_precision":
            return weighted_mean("class_precision")
        case "weighted_f1":
            return weighted_mean("class_f1")
        case "balanced_accuracy":
            return F.try_divide(
                exact_sum(F.col("class_recall")), F.count_if(F.col("n_true") > 0)
            )
        case "macro_precision" | "macro_recall" | "macro_f1":
            n_classes = F.count_if(F.col("n_true") + F.col("n_predicted") > 0)
            return F.try_divide(
                exact_sum(F.col(name.replace("macro", "class"))), n_classes
            )
    raise ValueError(
        f"unknown metric {name!r}; choose from {', '.join(METRICS + MACRO_METRICS)}"
    )


def summarize(class_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `class_metrics` to one row per group: `n_rows`, all `METRICS`, `n_classes` and `majority_share`."""
    return class_metrics.groupBy(*by).agg(
        F.coalesce(F.sum("n_true"), F.lit(0)).alias("n_rows"),
        *(aggregate_metric(name).alias(name) for name in METRICS),
        F.count_if(F.col("n_true") > 0).alias("n_classes"),
        F.try_divide(F.max("n_true"), F.sum("n_true")).alias("majority_share"),
    )


def evaluate(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `summarize` metrics from scored rows, which have a label and a `predicted` column."""
    return summarize(
        class_metrics(compute_confusion_counts(df, label, by), label, by), by
    )


def order_by_score_desc(score: Column) -> Column:
    """Return a sort expression that orders by rounded score, descending, with nulls last."""
    return F.round(score, TIE_DECIMALS).desc_nulls_last()
