"""Exact column statistics. Rows are pre-aggregated to counts per value, so frequent values do not cause skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from roadgrade.functions.values import is_finite, nan_as_null, quoted
from roadgrade.operators.joins import lookup_join
from roadgrade.operators.ranking import with_running_totals
from roadgrade.sources.scratch import checkpoint
from roadgrade.sources.tables import create_small_df

# Longer strings are compared by their 64-character SHA-256 digest.
MAX_COMPARED_LENGTH = 63

# Limiting columns per scan keeps each task's counts in memory and its generated code small enough to JIT-compile.
COLUMNS_PER_SCAN = 8

# Maximum number of counters in Spark's frequent-items sketch.
MAX_SKETCH_COUNTERS = 10_000

GAIN_DECIMALS = 12
CORRELATION_EPSILON = 1e-12


def unpivot_finite_values(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `features` into one (`feature`, `value`) row per finite value, retaining `id_cols`."""
    numeric_df = df.select(*id_cols, *(F.col(name).cast("double") for name in features))
    return numeric_df.unpivot(list(id_cols), list(features), "feature", "value").where(
        is_finite("value")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return `n_missing`, `missing_share`, `n_distinct` and the mode's frequency `top_count` per `column_name`.

    Columns are scanned in batches, so materialize expensive inputs first.
    """

    def build_value_struct(position: int, name: str) -> Column:
        # Keep floats numeric to compare them by value and avoid the cost of string formatting.
        is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
        text, number = (
            (F.lit(None), nan_as_null(name)) if is_float else (F.col(name), F.lit(None))
        )
        text = text.cast("string")
        text_or_digest = F.when(
            F.octet_length(text) > MAX_COMPARED_LENGTH, F.sha2(text, 256)
        ).otherwise(text)
        return F.struct(
            F.lit(position).alias("position"),
            text_or_digest.alias("text"),
            number.cast("double").alias("number"),
        )

    value_structs = [
        build_value_struct(position, name) for position, name in enumerate(df.columns)
    ]
    n_scans = math.ceil(len(value_structs) / COLUMNS_PER_SCAN)
    scans = (
        df.select(F.inline(F.array(*value_structs[offset::n_scans])))
        for offset in range(n_scans)
    )
    value_counts = (
        reduce(DataFrame.union, scans).groupBy("position", "text", "number").count()
    )
    is_missing = F.isnull("text") & F.isnull("number")
    n_missing = F.sum(F.when(is_missing, F.col("count")).otherwise(0))
    profile_df = value_counts.groupBy(
        F.get(F.lit(df.columns), "position").alias("column_name")
    ).agg(
        n_missing.alias("n_missing"),
        (n_missing / F.sum("count")).alias("missing_share"),
        F.count_if(~is_missing).alias("n_distinct"),
        F.max(F.when(~is_missing, F.col("count"))).alias("top_count"),
    )
    return one_row_each(profile_df, "column_name", df.columns).fillna(
        0, ["n_missing", "n_distinct", "top_count"]
    )


def compute_medians(
    value_counts: DataFrame, value_col: str, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute each group's exact `median` from a frequency table with one row per group and value."""
    cumulative_df = with_running_totals(
        value_counts.select(*by, value_col, count_col).dropna(subset=[value_col]),
        [count_col],
        value_col,
        by,
    )
    running_count = F.col(f"{count_col}_so_far")
    total = F.col(f"{count_col}_total")
    # Select the value that spans the midpoint, or both adjacent values if it falls exactly between them.
    midpoint_df = cumulative_df.where(
        (2 * (running_count - F.col(count_col)) <= total) & (total <= 2 * running_count)
    )
    return midpoint_df.groupBy(*by).agg(F.avg(value_col).alias("median"))


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` of each pair `feature_a` < `feature_b`. Columns must have no missing values.

    The correlation is null if either column is constant or contains an infinite value.
    """
    numeric_df = checkpoint(
        df.select(*(F.col(name).cast("double") for name in columns))
    )
    bounds = numeric_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in columns)
    ).first()
    # Rescaling does not change the coefficients but prevents MLlib from treating a small variance as zero.
    scaled_cols = {
        name: (F.col(name) - low) / (high - low)
        for name, (low, high) in zip(columns, bounds)
        if low != high and math.isfinite(high - low)
    }
    coefficients = {}
    if len(scaled_cols) > 1:
        vectors = numeric_df.select(
            array_to_vector(F.array(*scaled_cols.values())).alias("vector")
        )
        matrix = Correlation.corr(vectors, "vector").first()[0].toArray().copy()
        matrix[abs(matrix) < CORRELATION_EPSILON] = 0.0
        coefficients = {
            (a, b): value
            for a, row in zip(scaled_cols, matrix)
            for b, value in zip(scaled_cols, row)
        }
    pairs = (
        (*pair, coefficients.get(pair)) for pair in combinations(sorted(columns), 2)
    )
    return create_small_df(
        df.sparkSession, pairs, "feature_a string, feature_b string, correlation double"
    )


def find_best_thresholds(
    df: DataFrame, features: Sequence[str], label: str, min_rows: int
) -> DataFrame:
    """Find the `threshold` per `feature` that maximizes `gini_gain` with at least `min_rows` rows on each side.

    Every finite value is a candidate, with `n_left` rows at or below it and `n_right` above. Ties go to the lowest.
    """
    values_df = unpivot_finite_values(df.where(F.isnotnull(label)), features, [label])
    value_counts = values_df.groupBy("feature", label, "value").agg(
        F.count("*").alias("n")
    )
    # Gini purity is based on a sum of squared class counts. Tracking each value's delta to that sum on either side
    # keeps the cost independent of the number of classes. Decimals represent the squares exactly.
    grouped_counts = with_running_totals(
        value_counts, ["n"], "value", ["feature", label]
    ).groupBy("feature", "value")
    deltas = grouped_counts.agg(
        F.sum("n").alias("n"),
        F.expr("sum(cast(n AS decimal(18)) * (2 * n_so_far - n)) AS gained"),
        F.expr("sum(cast(n AS decimal(18)) * (2 * (n_total - n_so_far) + n)) AS lost"),
    )
    splits = with_running_totals(
        deltas, ["n", "gained", "lost"], "value", ["feature"]
    ).selectExpr(
        "feature",
        "value AS threshold",
        "n_so_far AS n_left",
        "n_total - n_so_far AS n_right",
        """(double(gained_so_far) / n_so_far + try_divide(double(lost_total - lost_so_far), n_total - n_so_far)
            - double(gained_total) / n_total) / n_total AS gini_gain""",
    )
    valid_splits = splits.where(F.least("n_left", "n_right") >= max(min_rows, 1))
    best_split = F.min_by(
        F.struct(*splits.columns[1:]),
        F.struct(-F.round("gini_gain", GAIN_DECIMALS), "threshold"),
    )
    thresholds_df = (
        valid_splits.groupBy("feature")
        .agg(best_split.alias("best"))
        .select("feature", "best.*")
    )
    return one_row_each(thresholds_df, "feature", features)


def compute_distribution_drift(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare the distribution of each `feature` between `old_df` and `new_df`.

    `n_old` and `n_new` count the finite values, and `n_outside` counts the new values outside the old range.
    `cdf_distance` is the exact Kolmogorov-Smirnov statistic, or null if either side is empty.
    """
    value_counts = (
        unpivot_finite_values(old_df, features)
        .withColumn("is_new", F.lit(False))
        .unionByName(
            unpivot_finite_values(new_df, features).withColumn("is_new", F.lit(True))
        )
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    is_out_of_range = F.expr(
        "old_total > 0 AND old = 0 AND old_so_far IN (0, old_total)"
    )
    cdf_diff = F.abs(
        F.try_divide("old_so_far", "old_total")
        - F.try_divide("new_so_far", "new_total")
    )
    drift_df = (
        with_running_totals(value_counts, ["old", "new"], "value", ["feature"])
        .groupBy("feature")
        .agg(
            F.sum("old").alias("n_old"),
            F.sum("new").alias("n_new"),
            F.sum(F.when(is_out_of_range, F.col("new"))).alias("n_outside"),
            F.max(cdf_diff).alias("cdf_distance"),
        )
    )
    return one_row_each(drift_df, "feature", features).fillna(
        0, ["n_old", "n_new", "n_outside"]
    )


def compute_group_mean_errors(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the leave-one-out RMSE of predicting each `feature`'s `n_values` finite values with a mean.

    `group_rmse` uses the group mean and `overall_rmse` the overall mean. Single-value groups and groups with a null
    key are excluded. Both metrics are derived from group counts, means and variances alone.
    """
    groups = unpivot_finite_values(df, features, by).groupBy("feature", *by)
    moments = groups.agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    overall_variance = "greatest(sum(n * (variance + mean * mean)) / sum(n) - pow(sum(n * mean) / sum(n), 2), 0)"
    return (
        moments.where("n > 1")
        .dropna(subset=[*by, "n"])
        .groupBy("feature")
        .agg(
            F.sum("n").alias("n_values"),
            F.expr("sqrt(sum(n * variance * pow(n / (n - 1), 2)) / sum(n))").alias(
                "group_rmse"
            ),
            F.expr(f"sqrt({overall_variance}) * sum(n) / (sum(n) - 1)").alias(
                "overall_rmse"
            ),
        )
    )


def find_frequent_groups(
    df: DataFrame, by: Sequence[str], inverse_support: int
) -> DataFrame:
    """Return the groups containing at least `1 / inverse_support` of the rows, with their exact `n_rows`.

    A frequent-items sketch of `inverse_support` counters finds all candidates, and only those are counted and shuffled.
    """
    n_rows = df.count()
    key_sql = f"xxhash64({', '.join(map(quoted, by))})"
    if n_rows and inverse_support < MAX_SKETCH_COUNTERS:
        candidates = (
            df.selectExpr(f"{key_sql} AS key")
            .stat.freqItems(["key"], 1 / (inverse_support + 1))
            .first()[0]
        )
        df = df.where(F.expr(key_sql).isin(candidates))
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") * inverse_support >= n_rows)
    )


def one_row_each(df: DataFrame, key_col: str, keys: Sequence[str]) -> DataFrame:
    """Left-join `keys` to `df`, adding a row of nulls for each key missing from `key_col`."""
    return create_small_df(df.sparkSession, zip(keys), f"{key_col} string").join(
        df, key_col, "left"
    )
