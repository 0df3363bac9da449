"""Accident counts and severity by location, time and conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrade.accidents import (
    DROPPED_COLUMNS,
    KEY,
    LABEL,
    ROAD_FLAG_COLUMNS,
    is_severe,
)
from roadgrade.operators import statistics
from roadgrade.operators.cleaning import is_complete, nans_to_nulls, recode_by_table
from roadgrade.operators.joins import lookup_join, lookup_join_small
from roadgrade.operators.regions import label_regions
from roadgrade.operators.sketches import estimate_quantiles
from roadgrade.plans.cleaning import clean_reports, with_calendar, with_duration
from roadgrade.sources.scratch import checkpoint
from roadgrade.sources.tables import read_table

DURATION_RANK_ERROR = 0.005


def state_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned reports by state and severity: count, share of the state, and mean duration and distance."""
    summary = (
        with_duration(_read_deduplicated_accidents(spark, data_dir))
        .groupBy("state", LABEL)
        .agg(
            F.count("*").alias("n_accidents"),
            F.avg("duration_min").alias("mean_duration_min"),
            F.avg("distance_mi").alias("mean_distance_mi"),
        )
    )
    share = _share_within_group("state").alias("share_of_state")
    return summary.select(
        "state", LABEL, "n_accidents", share, "mean_duration_min", "mean_distance_mi"
    )


def weather_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each severity's share by weather and twilight, and its `lift` over its share of all cleaned reports."""
    aliases = read_table(spark, data_dir, "weather_aliases").select(
        "spelling", "replacement"
    )
    recoded = recode_by_table(
        _read_deduplicated_accidents(spark, data_dir),
        "weather_condition",
        aliases,
        "weather_group",
    )
    group_cols = ("weather_group", "civil_twilight")
    counts = checkpoint(
        recoded.groupBy(*group_cols, LABEL).agg(
            F.count("*").alias("n_accidents"),
            F.avg("visibility_mi").alias("mean_visibility_mi"),
        )
    )
    class_counts = counts.groupBy(LABEL).agg(F.sum("n_accidents").alias("n_accidents"))
    joined = lookup_join_small(
        counts,
        class_counts.select(LABEL, _share_within_group().alias("overall_share")),
        [LABEL],
    )
    share = _share_within_group(*group_cols)
    lift = (share / F.col("overall_share")).alias("lift")
    return joined.select(
        *group_cols,
        LABEL,
        "n_accidents",
        share.alias("severity_share"),
        lift,
        "mean_visibility_mi",
    )


def road_feature_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of severe accidents with and without each road feature nearby, and the risk ratio."""
    labelled = read_table(spark, data_dir, "accidents").where(F.isnotnull(LABEL))
    # Flag combinations have low cardinality, so pre-aggregate before the unpivot multiplies the rows.
    combination_counts = labelled.groupBy(*ROAD_FLAG_COLUMNS).agg(
        F.count("*").alias("n"), F.count_if(is_severe()).alias("n_severe")
    )
    flag_counts = combination_counts.unpivot(
        ["n", "n_severe"], list(ROAD_FLAG_COLUMNS), "flag", "is_near"
    )

    def sum_counts(count_col: str, is_near: bool) -> Column:
        return F.sum(F.when(F.col("is_near") == is_near, F.col(count_col)))

    share_with, share_without = (
        F.try_divide(sum_counts("n_severe", is_near), sum_counts("n", is_near))
        for is_near in (True, False)
    )
    risks = flag_counts.groupBy("flag").agg(
        sum_counts("n", True).alias("n_with"),
        sum_counts("n", False).alias("n_without"),
        share_with.alias("severe_share_with"),
        share_without.alias("severe_share_without"),
        F.try_divide(share_with, share_without).alias("risk_ratio"),
    )
    return statistics.one_row_each(risks, "flag", ROAD_FLAG_COLUMNS).fillna(
        0, ["n_with", "n_without"]
    )


def top_cities_per_state(
    spark: SparkSession, data_dir: str, n_cities: int = 10
) -> DataFrame:
    """Return each state's top cities by deduplicated accident count, with their share of severe accidents."""
    reports = read_table(spark, data_dir, "accidents").where(
        is_complete(["state", "city"])
    )
    deduplicated = nans_to_nulls(reports.drop(KEY, *DROPPED_COLUMNS)).distinct()
    severe_share = F.avg(is_severe().cast("int")).alias("severe_share")
    city_stats = checkpoint(
        deduplicated.groupBy("state", "city").agg(
            F.count("*").alias("n_accidents"), severe_share
        )
    )
    # Spark applies the rank limit within each task before it shuffles by state.
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("n_accidents"), "city")
    )
    top_cities = city_stats.withColumn("city_rank", rank).where(
        F.col("city_rank") <= n_cities
    )
    state_totals = city_stats.groupBy("state").agg(
        F.sum("n_accidents").alias("n_in_state")
    )
    share = (F.col("n_accidents") / F.col("n_in_state")).alias("share_of_state")
    return top_cities.join(state_totals, "state").select(
        "state", "city", "city_rank", "n_accidents", share, "severe_share"
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report count, severe share and exact median duration for all 168 start hours of the week."""
    group_cols = ["start_weekday", "start_hour"]
    counts = checkpoint(
        _read_reports_with_duration(spark, data_dir)
        .groupBy(*group_cols, "duration_min")
        .agg(
            F.count("*").alias("n"),
            F.count(LABEL).alias("n_graded"),
            F.count_if(is_severe()).alias("n_severe"),
        )
    )
    hourly_stats = counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_reports"),
        F.try_divide(F.sum("n_severe"), F.sum("n_graded")).alias("severe_share"),
    )
    medians = statistics.compute_medians(counts, "duration_min", "n", group_cols)
    all_hours = spark.range(7 * 24).selectExpr(
        "int(id div 24) AS start_weekday", "int(id % 24) AS start_hour"
    )
    profile = all_hours.join(hourly_stats, group_cols, "left").join(
        medians, group_cols, "left"
    )
    return profile.fillna(0, ["n_reports"]).withColumnRenamed(
        "median", "median_duration_min"
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly report counts per state, with the year-over-year ratio and a rolling 12-month total."""
    monthly_counts = (
        _read_reports_with_duration(spark, data_dir)
        .where(is_complete(["state", "start_time"]))
        .groupBy("state", "start_year", "start_month")
        .agg(F.count("*").alias("n_reports"), F.count_if(is_severe()).alias("n_severe"))
    )
    month_window = Window.partitionBy("state").orderBy(
        F.col("start_year") * 12 + F.col("start_month")
    )
    prior_year_count = F.coalesce(
        F.sum("n_reports").over(month_window.rangeBetween(-12, -12)), F.lit(0)
    )
    return monthly_counts.withColumns(
        {
            "n_year_before": prior_year_count,
            "growth_ratio": F.try_divide("n_reports", prior_year_count),
            "n_last_12_months": F.sum("n_reports").over(
                month_window.rangeBetween(-11, 0)
            ),
        }
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Find grid cells whose report count exceeds the mean of non-empty cells, and group adjacent ones into regions."""

    def to_cell_index(axis: str) -> Column:
        return (
            F.floor(F.col(f"start_{axis}") * cells_per_degree)
            .cast("int")
            .alias(f"cell_{axis}")
        )

    has_valid_coords = F.col("start_lat").between(-90, 90) & F.col("start_lng").between(
        -180, 180
    )
    reports = read_table(spark, data_dir, "accidents").where(has_valid_coords)
    cells = checkpoint(
        reports.groupBy(to_cell_index("lat"), to_cell_index("lng")).agg(
            F.count("*").alias("n_reports")
        )
    )
    dense_cells = (
        lookup_join(cells, cells.agg(F.avg("n_reports").alias("mean")), [])
        .where("n_reports > mean")
        .drop("mean")
    )

    labelled_cells = label_regions(dense_cells, "cell_lat", "cell_lng").select(
        *dense_cells.columns,
        F.col("region.cell_lat").alias("region_lat"),
        F.col("region.cell_lng").alias("region_lng"),
    )
    region_cols = ["region_lat", "region_lng"]
    region_sizes = labelled_cells.groupBy(*region_cols).agg(
        F.count("*").alias("region_cells"), F.sum("n_reports").alias("region_reports")
    )
    return lookup_join(labelled_cells, region_sizes, region_cols)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of accident duration per city and severity."""
    group_cols = ["state", "city", LABEL]
    percentiles = (50, 90, 99)
    estimates = estimate_quantiles(
        "duration_min",
        [percentile / 100 for percentile in percentiles],
        DURATION_RANK_ERROR,
    )
    return (
        _read_reports_with_duration(spark, data_dir)
        .where(is_complete(group_cols))
        .groupBy(*group_cols)
        .agg(
            F.count("duration_min").alias("n_reports"),
            *(
                estimates[index].alias(f"p{percentile}_min")
                for index, percentile in enumerate(percentiles)
            ),
        )
        .where("n_reports > 0")
    )


def approx_busiest_streets(
    spark: SparkSession, data_dir: str, one_in: int = 2000
) -> DataFrame:
    """Find streets that account for at least `1 / one_in` of the reports with a state, city and street.

    A sketch selects the candidates and a second pass counts them, so the counts are exact.
    """
    street_cols = ["state", "city", "street"]
    reports = read_table(spark, data_dir, "accidents").where(is_complete(street_cols))
    return statistics.find_frequent_groups(
        reports, street_cols, one_in
    ).withColumnRenamed("n_rows", "approx_reports")


def _read_deduplicated_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the reports, dropping the key first to avoid sorting duplicates for their minimum key."""
    return clean_reports(read_table(spark, data_dir, "accidents").drop(KEY))


def _read_reports_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_duration(with_calendar(read_table(spark, data_dir, "accidents")))


def _share_within_group(*group: str) -> Column:
    """Return each row's share of its group's accidents. Expects groups aggregated to one row per severity."""
    return F.col("n_accidents") / F.sum("n_accidents").over(Window.partitionBy(*group))
