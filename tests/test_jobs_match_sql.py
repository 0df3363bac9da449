"""Check that every job expressible in SQL returns the same result as its reference query."""

import pytest

from roadgrade.plans import (
    archive,
    archive_sql,
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    insights,
    insights_sql,
    profiling,
    profiling_sql,
    risks,
    risks_sql,
    sampling,
    sampling_sql,
)
from roadgrade.streaming import feed, feed_sql, monitors, monitors_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    cleaning.clean_accidents: cleaning_sql.CLEAN_REPORTS,
    cleaning.cleaning_outcomes: cleaning_sql.CLEANING_OUTCOMES,
    cleaning.cleaning_losses: cleaning_sql.CLEANING_LOSSES,
    cleaning.imputation_statistics: cleaning_sql.FILL_VALUES,
    cleaning.normalize_wind: cleaning_sql.NORMALIZED_WIND,
    cleaning.recode_weather_condition: cleaning_sql.RECODED_WEATHER,
    cleaning.parse_report_times: cleaning_sql.PARSED_TIMES,
    cleaning.impute_group_mean: cleaning_sql.MEAN_IMPUTED_READINGS,
    cleaning.impute_group_mode: cleaning_sql.MODE_IMPUTED_CATEGORIES,
    cleaning.deduplicate_reports: cleaning_sql.DISTINCT_REPORTS,
    archive.upsert_accident_feed: archive_sql.MERGED_ARCHIVE,
    archive.refresh_clean_table: archive_sql.REFRESHED_CLEAN_REPORTS,
    sampling.assign_folds: sampling_sql.STRATIFIED_FOLDS,
    features.engineer_features: features_sql.FEATURES,
    features.category_levels: features_sql.CATEGORY_LEVELS,
    features.one_hot_new_reports: features_sql.ENCODED_MESSAGES,
    features.minmax_scale: features_sql.SCALED_BY_ARCHIVE,
    features.apply_saved_scaler: features_sql.SCALED_BY_SAVED_RANGES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.per_class_metrics: evaluation_sql.CLASS_METRICS,
    evaluation.model_metrics_report: evaluation_sql.MODEL_METRICS,
    evaluation.select_best_model: evaluation_sql.BEST_MODELS,
    evaluation.metrics_by_state: evaluation_sql.STATE_METRICS,
    evaluation.compare_model_pairs: evaluation_sql.MODEL_PAIRS,
    evaluation.fold_scores: evaluation_sql.FOLD_SCORES,
    evaluation.rank_grid_candidates: evaluation_sql.CANDIDATE_RANKING,
    evaluation.best_candidate_by_metric: evaluation_sql.BEST_CANDIDATES_BY_METRIC,
    evaluation.hyperparameter_effects: evaluation_sql.PARAMETER_EFFECTS,
    risks.severity_calibration: risks_sql.CALIBRATION_BINS,
    risks.probability_metrics_report: risks_sql.PROBABILITY_METRICS,
    risks.severe_alert_thresholds: risks_sql.ALERT_THRESHOLDS,
    risks.feed_grading_delay: risks_sql.GRADING_DELAYS,
    insights.state_severity_summary: insights_sql.STATE_SEVERITIES,
    insights.weather_severity: insights_sql.WEATHER_SEVERITIES,
    insights.road_feature_severity: insights_sql.ROAD_FEATURE_RISKS,
    insights.top_cities_per_state: insights_sql.TOP_CITIES,
    insights.hour_weekday_profile: insights_sql.HOUR_OF_WEEK_STATS,
    insights.monthly_trend: insights_sql.MONTHLY_TREND,
    insights.hotspot_regions: insights_sql.HOTSPOT_REGIONS,
    insights.approx_busiest_streets: insights_sql.BUSIEST_STREETS,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.feature_correlations: profiling_sql.FEATURE_CORRELATIONS,
    profiling.best_split_per_feature: profiling_sql.BEST_THRESHOLDS,
    profiling.feature_drift: profiling_sql.FEATURE_DRIFT,
    profiling.category_drift: profiling_sql.CATEGORY_DRIFT,
    profiling.imputation_error: profiling_sql.IMPUTATION_ERRORS,
    feed.stream_clean_reports: feed_sql.CLEAN_MESSAGES,
    feed.stream_deduplicate_reports: feed_sql.DISTINCT_CONTENTS,
    feed.stream_latest_reports: feed_sql.LATEST_REPORTS,
    feed.stream_daily_counts: feed_sql.DAILY_COUNTS,
    monitors.stream_imputation_statistics: monitors_sql.LIVE_FILL_VALUES,
    monitors.stream_model_metrics: monitors_sql.DAILY_METRICS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, many_partitions, job):
    assert_matches_sql(job(spark, awkward_dir), REFERENCE_SQL_BY_JOB[job], awkward_dir)


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), REFERENCE_SQL_BY_JOB[job], empty_dir)
