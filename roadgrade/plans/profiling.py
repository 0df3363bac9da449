"""Data profiling before modelling: missing values, cardinality, outliers, correlation, predictive power and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.accidents import (
    ONE_HOT_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    MESSAGE_ORDER,
    WEATHER_NUMERIC_COLUMNS,
)
from roadgrade.operators import sketches, statistics
from roadgrade.operators.cleaning import columns_except
from roadgrade.operators.encoding import compute_level_drift
from roadgrade.plans.archive import get_latest_messages
from roadgrade.plans.cleaning import (
    WEATHER_GROUP,
    clean_reports,
    standardize,
    unify_wind,
)
from roadgrade.plans.features import prepare_model_columns
from roadgrade.sources.tables import read_table

TEXT_COLUMNS = (
    "description",
    "street",
    "side",
    "city",
    "county",
    "zipcode",
    "timezone",
    "airport_code",
    "wind_direction",
    "weather_condition",
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality in every raw column, to decide which columns to drop or impute."""
    return statistics.profile_columns(read_table(spark, data_dir, "accidents"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and severity in the cleaned reports."""
    features = prepare_model_columns(
        clean_reports(read_table(spark, data_dir, "accidents").drop(KEY))
    )
    return statistics.compute_correlations(
        features, columns_except(features, *ONE_HOT_COLUMNS)
    )


def best_split_per_feature(
    spark: SparkSession, data_dir: str, min_rows: int = 10
) -> DataFrame:
    """Find the split threshold that best separates the severity classes for each numeric feature."""
    return statistics.find_best_thresholds(
        read_table(spark, data_dir, "accidents"), NUMERIC_COLUMNS, LABEL, min_rows
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift between the archive and the latest version of each report in the feed."""
    feed = read_table(spark, data_dir, "accident_feed").select(
        KEY, *MESSAGE_ORDER, *NUMERIC_COLUMNS
    )
    return statistics.compute_distribution_drift(
        read_table(spark, data_dir, "accidents"),
        get_latest_messages(feed),
        NUMERIC_COLUMNS,
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category shares in the archive and the feed's latest reports. `n_old` is 0 for an unseen category."""
    feed = read_table(spark, data_dir, "accident_feed").select(
        KEY, *MESSAGE_ORDER, *ONE_HOT_COLUMNS
    )
    archive = read_table(spark, data_dir, "accidents")
    return compute_level_drift(
        unify_wind(archive), unify_wind(get_latest_messages(feed)), ONE_HOT_COLUMNS
    )


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of imputing weather readings with the state-month mean and with the overall mean."""
    reports = standardize(read_table(spark, data_dir, "accidents"))
    return statistics.compute_group_mean_errors(
        reports, WEATHER_NUMERIC_COLUMNS, WEATHER_GROUP
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text column's cardinality per state, to decide which columns can be one-hot encoded."""
    reports = read_table(spark, data_dir, "accidents").where(F.isnotnull("state"))
    return sketches.estimate_distinct_counts(reports, TEXT_COLUMNS, ["state"])


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate every percentile of each numeric feature, to reveal outliers that would distort min-max scaling."""
    return sketches.build_percentile_table(
        read_table(spark, data_dir, "accidents"), NUMERIC_COLUMNS, rank_error
    )
