"""Probability calibration and cost-sensitive classification.

Input rows follow the schema described in `probabilities`. Only valid predictions are included, and they are
aggregated on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrade.functions.values import index_in
from roadgrade.operators.joins import lookup_join
from roadgrade.operators.metrics import TIE_DECIMALS
from roadgrade.operators.probabilities import (
    PROBABILITIES_COLUMN,
    probability_bin,
    compute_calibration,
    is_valid_prediction,
    mean,
    negative_log_likelihood,
)


def compute_decision_costs(
    df: DataFrame,
    label: str,
    classes: Sequence,
    costs: Sequence[Sequence[float]],
    by: Sequence[str],
) -> DataFrame:
    """Compute the mean cost per group of predicting the most probable class and the class of minimum expected cost.

    `costs` is a matrix with a row per true class and a column per decision, both in the order of `classes`. Ties go
    to the earlier class. `n_changed` counts the rows where the two decisions differ.
    """
    if len(costs) != len(classes) or any(len(row) != len(classes) for row in costs):
        raise ValueError(
            f"costs must have {len(classes)} rows of {len(classes)} numbers"
        )

    def expected_cost(decision_costs: Sequence[float]) -> Column:
        return F.round(
            sum(
                F.get(PROBABILITIES_COLUMN, index) * cost
                for index, cost in enumerate(decision_costs)
            ),
            TIE_DECIMALS,
        )

    expected_costs = F.array(*map(expected_cost, zip(*costs)))
    decisions = df.where(is_valid_prediction(label, classes)).select(
        *by,
        F.get(
            F.lit([list(map(float, row)) for row in costs]),
            index_in(classes, F.col(label)),
        ).alias("_costs"),
        (F.array_position(PROBABILITIES_COLUMN, F.array_max(PROBABILITIES_COLUMN)) - 1)
        .cast("int")
        .alias("_likeliest"),
        (F.array_position(expected_costs, F.array_min(expected_costs)) - 1)
        .cast("int")
        .alias("_cheapest"),
    )
    return decisions.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("_likeliest") != F.col("_cheapest")).alias("n_changed"),
        mean(F.get("_costs", "_likeliest")).alias("cost_of_likeliest"),
        mean(F.get("_costs", "_cheapest")).alias("cost_of_cheapest"),
    )


def fit_calibration_curves(
    df: DataFrame, label: str, classes: Sequence, by: Sequence[str], n_bins: int
) -> DataFrame:
    """Fit `curves` per group, giving each class's calibrated probability in each of `n_bins` equal-width bins.

    Each curve is an isotonic regression of the observed frequencies. Every bin gets one pseudo-observation at its
    midpoint, so empty bins have a value and none is exactly 0 or 1. The UDF receives only a group's per-bin counts.
    """
    class_indices = {value: index for index, value in enumerate(classes)}

    def fit_group(group_key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        sizes = np.ones((len(class_indices), n_bins))
        observed = sizes * (np.arange(n_bins) + 0.5) / n_bins
        cell_indices = (
            bins["class_label"].map(class_indices).to_numpy(),
            bins["bin_no"].to_numpy(),
        )
        sizes[cell_indices] += bins["n_rows"].to_numpy()
        observed[cell_indices] += bins["n_observed"].to_numpy()
        return pd.DataFrame([(*group_key, list(map(rising_shares, observed, sizes)))])

    schema = f"{df.select(*by).schema.toDDL()}, curves array<array<double>>"
    return (
        compute_calibration(df, label, classes, by, n_bins)
        .drop("calibration_error")
        .groupBy(*by)
        .applyInPandas(fit_group, schema)
    )


def evaluate_calibration_curves(
    df: DataFrame, label: str, classes: Sequence, curves: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute log loss for each group in `curves`, for both the original and the calibrated, renormalized probabilities."""

    def calibrate(probability: Column, curve: Column) -> Column:
        return F.get(curve, probability_bin(probability, F.size(curve)))

    valid_rows = df.where(is_valid_prediction(label, classes)).select(
        *by, label, PROBABILITIES_COLUMN
    )
    calibrated = lookup_join(valid_rows, curves, by, "inner").withColumn(
        "_corrected", F.zip_with(PROBABILITIES_COLUMN, "curves", calibrate)
    )
    total = sum(F.get("_corrected", index) for index in range(len(classes)))
    return calibrated.groupBy(*curves.drop("curves").columns).agg(
        F.count("*").alias("n_rows"),
        mean(negative_log_likelihood(label, classes)).alias("log_loss"),
        mean(
            -F.log(F.get("_corrected", index_in(classes, F.col(label))) / total)
        ).alias("corrected_log_loss"),
    )


def rising_shares(observed: Sequence[float], sizes: Sequence[float]) -> list[float]:
    """Return the non-decreasing isotonic regression of `observed / sizes`, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for positives, size in zip(observed, sizes):
        width = 1
        while pools and pools[-1][0] * size > positives * pools[-1][1]:
            prev_positives, prev_size, prev_width = pools.pop()
            positives, size, width = (
                positives + prev_positives,
                size + prev_size,
                width + prev_width,
            )
        pools.append((positives, size, width))
    return [
        float(positives / size)
        for positives, size, width in pools
        for _ in range(width)
    ]
