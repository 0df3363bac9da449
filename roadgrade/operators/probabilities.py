"""Evaluation of predicted class probabilities for any number of groups at once.

Input rows have a label and a `probabilities` array in the order of `classes`. Ranks are computed from counts per
distinct probability, partitioned by range, so neither large groups nor frequent values cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrade.functions.values import exact_sum, index_in
from roadgrade.operators.joins import lookup_join
from roadgrade.operators.ranking import with_running_totals

PROBABILITIES_COLUMN = "probabilities"
MIN_PROBABILITY = 1e-15


def is_valid_prediction(label: str, classes: Sequence) -> Column:
    """Return true for rows whose label is in `classes` and that have a probability in [0, 1] for each class."""
    all_in_range = F.forall(PROBABILITIES_COLUMN, lambda value: value.between(0, 1))
    is_valid = (
        F.col(label).isin(list(classes))
        & (F.size(PROBABILITIES_COLUMN) == len(classes))
        & all_in_range
    )
    return is_valid.eqNullSafe(True)


def negative_log_likelihood(label: str, classes: Sequence) -> Column:
    """Return the negative log of the true class's probability, which is clipped below at `MIN_PROBABILITY`."""
    return -F.log(
        F.greatest(
            F.get(PROBABILITIES_COLUMN, index_in(classes, F.col(label))),
            F.lit(MIN_PROBABILITY),
        )
    )


def probability_bin(probability: Column, n_bins: Column) -> Column:
    """Return the zero-based index of the equal-width bin containing a probability. The last bin includes 1."""
    return F.least(F.floor(probability * n_bins), n_bins - 1).cast("int")


def mean(value: Column) -> Column:
    """Return a mean aggregate whose result does not depend on row order."""
    return F.try_divide(exact_sum(value), F.count(value))


def evaluate(
    df: DataFrame, label: str, classes: Sequence, by: Sequence[str]
) -> DataFrame:
    """Compute `n_rows`, `log_loss`, `brier_score` and `macro_auc` over each group's valid rows, plus `n_unusable`."""
    is_valid = is_valid_prediction(label, classes)
    outcomes = ((F.col(label) == value).cast("double") for value in classes)
    squared_error = sum(
        (F.get(PROBABILITIES_COLUMN, index) - outcome) ** 2
        for index, outcome in enumerate(outcomes)
    )
    losses = df.groupBy(*by).agg(
        F.count_if(is_valid).alias("n_rows"),
        F.count_if(~is_valid).alias("n_unusable"),
        mean(F.when(is_valid, negative_log_likelihood(label, classes))).alias(
            "log_loss"
        ),
        mean(F.when(is_valid, squared_error)).alias("brier_score"),
    )
    class_aucs = compute_roc_auc(
        _explode_classes(df, label, classes, by), [*by, "class_label"]
    )
    return lookup_join(
        losses, class_aucs.groupBy(*by).agg(mean(F.col("area")).alias("macro_auc")), by
    )


def compute_roc_auc(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact ROC AUC, as `area`, from `score` and `is_positive`. Tied pairs count as 0.5."""
    curve = _cumulative_counts_by_score(df, by)
    negatives_below = (
        F.col("negatives_total") - F.col("negatives_so_far") + F.col("negatives") / 2
    )
    auc_contribution = F.try_divide("positives", "positives_total") * F.try_divide(
        negatives_below, "negatives_total"
    )
    return curve.groupBy(*by).agg(exact_sum(auc_contribution).alias("area"))


def compute_calibration(
    df: DataFrame, label: str, classes: Sequence, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed frequency per group, `class_label` and equal-width `bin_no`.

    `calibration_error` is the expected calibration error (ECE): the mean absolute difference between the two over
    a class's bins, weighted by row count.
    """
    bin_no = probability_bin(F.col("score"), F.lit(n_bins)).alias("bin_no")
    bins = _explode_classes(df, label, classes, by).groupBy(*by, "class_label", bin_no)
    bin_stats = bins.agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_positive").alias("n_observed"),
        mean(F.col("score")).alias("mean_probability"),
        (F.count_if("is_positive") / F.count("*")).alias("observed_share"),
    )
    class_window = Window.partitionBy(*by, "class_label")
    weighted_error = F.sum(
        F.expr("n_rows * abs(mean_probability - observed_share)")
    ).over(class_window)
    return bin_stats.withColumn(
        "calibration_error", weighted_error / F.sum("n_rows").over(class_window)
    )


def compute_alert_thresholds(
    df: DataFrame, target_percents: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Find the highest `score` threshold per group that reaches each `target_percent` recall of `is_positive` rows."""
    if not all(0 < percent <= 100 for percent in target_percents):
        raise ValueError("targets must be above 0 and at most 100 percent")
    targets = _cumulative_counts_by_score(df, by).withColumn(
        "target_percent", F.explode(F.lit(list(target_percents)))
    )
    required_tp_x100 = F.col("target_percent") * F.col("positives_total")
    tp_x100 = 100 * F.col("positives_so_far")
    return targets.where(
        (tp_x100 - 100 * F.col("positives") < required_tp_x100)
        & (required_tp_x100 <= tp_x100)
    ).selectExpr(
        *by,
        "target_percent",
        "score AS threshold",
        "positives_so_far + negatives_so_far AS n_alerts",
        "positives_so_far AS n_caught",
        "positives_so_far / (positives_so_far + negatives_so_far) AS alert_precision",
        "positives_so_far / positives_total AS alert_recall",
        "try_divide(negatives_so_far, negatives_total) AS false_alarm_rate",
    )


def _explode_classes(
    df: DataFrame, label: str, classes: Sequence, by: Sequence[str]
) -> DataFrame:
    class_scores = F.arrays_zip(
        F.lit(list(classes)).alias("class_label"),
        F.col(PROBABILITIES_COLUMN).alias("score"),
    )
    exploded = df.where(is_valid_prediction(label, classes)).select(
        *by, label, F.inline(class_scores)
    )
    return exploded.withColumn("is_positive", F.col(label) == F.col("class_label"))


def _cumulative_counts_by_score(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` at each `score`, with running totals in descending score order."""
    counts = df.groupBy(*by, "score").agg(
        F.count_if("is_positive").alias("positives"),
        F.count_if(~F.col("is_positive")).alias("negatives"),
    )
    return with_running_totals(
        counts.withColumn("_falling", -F.col("score")),
        ["positives", "negatives"],
        "_falling",
        by,
    )
