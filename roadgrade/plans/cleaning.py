"""Cleaning jobs for raw reports: the full pipeline, its individual steps, and per-report audit results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade import accidents
from roadgrade.accidents import KEY, LABEL, TIME_COLUMNS
from roadgrade.errors import require_columns
from roadgrade.functions.times import extract_calendar_parts, minutes_between
from roadgrade.operators import cleaning
from roadgrade.operators.imputation import GroupImputer
from roadgrade.operators.joins import lookup_join
from roadgrade.sources.scratch import checkpoint, resolve_output_dir
from roadgrade.sources.store import publish
from roadgrade.sources.tables import read_table

# Imputation assumes that weather is similar within a state and calendar month, regardless of year.
WEATHER_GROUP = ("state", "start_month")
IMPUTER = GroupImputer(
    WEATHER_GROUP,
    accidents.WEATHER_NUMERIC_COLUMNS,
    accidents.WEATHER_CATEGORICAL_COLUMNS,
    "n_reports",
)


def unify_wind(reports: DataFrame) -> DataFrame:
    """Convert NaN to null, normalize wind direction spellings, and fill null speeds with zero when the wind is calm."""
    normalized = cleaning.recode(
        cleaning.nans_to_nulls(reports), "wind_direction", accidents.WIND_DIRECTION_MAP
    )
    if "wind_speed_mph" not in reports.columns:
        return normalized
    return cleaning.fill_nulls_where(
        normalized, "wind_speed_mph", 0.0, F.col("wind_direction") == "CALM"
    )


def with_calendar(reports: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the start and end timestamps and add calendar columns derived from `start_time`."""
    return cleaning.parse_times(reports, TIME_COLUMNS, strict).withColumns(
        extract_calendar_parts(F.col("start_time"), "start")
    )


def with_duration(reports: DataFrame) -> DataFrame:
    """Add `duration_min`. The timestamps must already be parsed."""
    return reports.withColumn(
        "duration_min", minutes_between(*map(F.col, TIME_COLUMNS))
    )


def standardize(reports: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps. This transformation is idempotent."""
    require_columns(reports, accidents.REQUIRED_COLUMNS)
    return with_calendar(unify_wind(reports.drop(*accidents.DROPPED_COLUMNS)))


def learn_fill_values(reports: DataFrame) -> DataFrame:
    """Compute weather means and modes per state and month, including duplicate and incomplete reports."""
    return IMPUTER.restricted_to(reports).fit(standardize(reports))


def impute_weather(
    reports: DataFrame, fill_values: DataFrame | None = None
) -> DataFrame:
    """Standardize reports and impute missing weather from `fill_values`, computed from `reports` by default."""
    imputer = IMPUTER if fill_values is None else IMPUTER.restricted_to(fill_values)
    return imputer.restricted_to(reports).fill(standardize(reports), fill_values)


def clean_reports(
    reports: DataFrame,
    fill_values: DataFrame | None = None,
    dropping: Sequence[str] = (),
) -> DataFrame:
    """Impute missing weather, drop reports that are still incomplete, and deduplicate, keeping the smallest key.

    Only the timestamp, state and wind direction columns are required; rules for absent columns are skipped. Unknown
    columns are never imputed but are used in the completeness check and deduplication. Columns in `dropping` are also
    used in both, but are excluded from the output.
    """
    complete = _impute_and_drop_incomplete(reports, fill_values)
    key = KEY if KEY in reports.columns else None
    return with_calendar(
        cleaning.merge_copies(
            complete, key, dropping=cleaning.existing_columns(complete, dropping)
        )
    )


def clean_stored_reports(reports: DataFrame) -> DataFrame:
    """Variant of `clean_reports` for keyed input that is cheap to rescan. Only potential duplicates are shuffled."""
    return with_calendar(
        cleaning.merge_sparse_duplicates(_impute_and_drop_incomplete(reports), KEY)
    )


def clean_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the archive as a complete table without repeats, and set aside the reports with unreadable times."""
    output_path = resolve_output_dir(spark, output_dir)
    reports = read_table(spark, data_dir, "accidents")
    cleaned = clean_reports(reports)
    publish(
        reports.where(cleaning.has_invalid_time(reports, TIME_COLUMNS)),
        f"{output_path}/quarantined_reports",
    )
    return publish(cleaned, f"{output_path}/clean_reports")


def cleaning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each report as kept, incomplete or duplicate, with its missing columns and the surviving report's key."""
    reports = checkpoint(
        _read_with_quality_columns(spark, data_dir).select(
            KEY, "state", "missing_columns", "content"
        )
    )
    content_groups = reports.groupBy("content").agg(
        F.min(KEY).alias("survivor"), F.count("*").alias("n")
    )
    joined = lookup_join(
        reports,
        content_groups.where("content IS NOT NULL AND n > 1").drop("n"),
        ["content"],
    )
    kept_as = F.when(F.isnotnull("content"), F.coalesce("survivor", KEY))
    outcome = (
        F.when(kept_as.isNull(), "incomplete")
        .when(kept_as == F.col(KEY), "kept")
        .otherwise("duplicate")
    )
    return joined.select(
        KEY,
        "state",
        outcome.alias("outcome"),
        "missing_columns",
        kept_as.alias("kept_as"),
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and dropped reports per state and severity, to check whether cleaning biases the training data."""
    groups = _read_with_quality_columns(spark, data_dir).groupBy("state", LABEL)
    n_reports = F.count("*")
    n_complete = F.count("content")
    n_kept = F.count_distinct("content")
    return groups.agg(
        n_reports.alias("n_reports"),
        (n_reports - n_complete).alias("n_incomplete"),
        (n_complete - n_kept).alias("n_duplicate"),
        n_kept.alias("n_kept"),
        (n_kept / n_reports).alias("kept_share"),
    )


def imputation_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archive's fill values per state and month, so that new reports can be imputed consistently."""
    fill_values = learn_fill_values(read_table(spark, data_dir, "accidents"))
    return publish(fill_values, f"{resolve_output_dir(spark, output_dir)}/fill_values")


def normalize_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's normalized wind direction and its speed, with null speeds set to zero in calm wind."""
    return unify_wind(
        read_table(spark, data_dir, "accidents").select(
            KEY, "wind_direction", "wind_speed_mph"
        )
    )


def recode_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's original and recoded weather condition, using the manually maintained alias table."""
    reports = read_table(spark, data_dir, "accidents").select(KEY, "weather_condition")
    aliases = read_table(spark, data_dir, "weather_aliases").select(
        "spelling", "replacement"
    )
    return cleaning.recode_by_table(reports, "weather_condition", aliases, "recoded")


def parse_report_times(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse timestamps and derive calendar columns and duration. Flag unparseable values, or raise if `strict`."""
    reports = read_table(spark, data_dir, "accidents").select(KEY, *TIME_COLUMNS)
    flagged = reports.withColumn(
        "has_bad_time", cleaning.has_invalid_time(reports, TIME_COLUMNS)
    )
    parsed = with_duration(with_calendar(flagged, strict))
    return parsed.select(
        KEY, *TIME_COLUMNS, *accidents.CALENDAR_COLUMNS, "duration_min", "has_bad_time"
    )


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric weather columns with the mean per state and month, and count each report's imputed values."""
    return _read_imputed_reports(
        spark,
        data_dir,
        GroupImputer(WEATHER_GROUP, means=accidents.WEATHER_NUMERIC_COLUMNS),
    )


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the categorical wind, weather and light columns with the mode per state and month."""
    return _read_imputed_reports(
        spark,
        data_dir,
        GroupImputer(WEATHER_GROUP, modes=accidents.WEATHER_CATEGORICAL_COLUMNS),
    )


def deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw reports that were filed under multiple keys, and count the copies of each."""
    reports = read_table(spark, data_dir, "accidents").drop(*accidents.DROPPED_COLUMNS)
    return cleaning.merge_copies(
        cleaning.nans_to_nulls(reports), KEY, count_as="n_copies"
    )


def _impute_and_drop_incomplete(
    reports: DataFrame, fill_values: DataFrame | None = None
) -> DataFrame:
    # Drop the calendar columns to reduce shuffle size; they can be recomputed from the start time.
    imputed = impute_weather(reports, fill_values).drop(*accidents.CALENDAR_COLUMNS)
    return cleaning.drop_incomplete(imputed, ignoring=[KEY])


def _read_with_quality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and impute reports, adding `missing_columns` and a `content` hash that is null for incomplete rows."""
    imputed = impute_weather(read_table(spark, data_dir, "accidents"))
    dedup_columns = cleaning.columns_except(imputed, KEY, *accidents.CALENDAR_COLUMNS)
    content_hash = F.when(
        cleaning.is_complete(dedup_columns),
        cleaning.content_digest(imputed, dedup_columns),
    )
    return imputed.withColumns(
        {
            "missing_columns": cleaning.missing_columns(dedup_columns),
            "content": content_hash,
        }
    )


def _read_imputed_reports(
    spark: SparkSession, data_dir: str, imputer: GroupImputer
) -> DataFrame:
    reports = with_calendar(read_table(spark, data_dir, "accidents")).select(
        KEY, *WEATHER_GROUP, *imputer.columns
    )
    return imputer.fill(reports, count_as="n_filled").drop(*WEATHER_GROUP)
