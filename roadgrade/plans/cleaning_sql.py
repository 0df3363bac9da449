"""DuckDB reference queries for the cleaning jobs. Tests compare each job's output against these queries."""

from __future__ import annotations

from collections.abc import Iterable

from roadgrade.accidents import (
    DROPPED_COLUMNS,
    REPORT_COLUMNS,
    WEATHER_CATEGORICAL_COLUMNS,
    WEATHER_NUMERIC_COLUMNS,
)

NUMERIC_COLUMNS = (
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "distance_mi",
    *WEATHER_NUMERIC_COLUMNS,
)
WEATHER_COLUMNS = (*WEATHER_NUMERIC_COLUMNS, *WEATHER_CATEGORICAL_COLUMNS)
DEDUP_COLUMNS = tuple(
    name for name in REPORT_COLUMNS[1:] if name not in DROPPED_COLUMNS
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in a SQL template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


PARSE_TIME = r"""
    CASE WHEN @ LIKE '0000%' THEN NULL
         WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?')
         THEN try_cast(left(@, 26) AS TIMESTAMP)
         WHEN regexp_full_match(@, '\d{8}T([01]\d|2[0-3])[0-5]\d[0-5]\d') THEN try_strptime(@, '%Y%m%dT%H%M%S')
    END"""

CALENDAR = """
    year(start_time)::INT AS start_year, month(start_time)::INT AS start_month, day(start_time)::INT AS start_day,
    hour(start_time)::INT AS start_hour, (isodow(start_time) - 1)::INT AS start_weekday"""

DURATION = "(epoch_us(end_time) - epoch_us(start_time)) / 6e7"

NAN_TO_NULL = expand_template("if(isnan(@), NULL, @) AS @", NUMERIC_COLUMNS)


def build_parse_times_sql(source: str) -> str:
    """Build a subquery that parses the timestamps in `source` and adds calendar columns."""
    parse_exprs = expand_template(f"{PARSE_TIME} AS @", ("start_time", "end_time"))
    return (
        f"(SELECT *, {CALENDAR} FROM (SELECT * REPLACE ({parse_exprs}) FROM {source}))"
    )


def build_normalize_wind_sql(source: str) -> str:
    """Build a subquery that normalizes the wind columns in `source` and converts NaN to null."""
    return f"""(
    SELECT * REPLACE (coalesce(wind_speed_mph, if(wind_direction = 'CALM', 0, NULL)) AS wind_speed_mph)
    FROM (
        SELECT * REPLACE (
            {NAN_TO_NULL},
            CASE WHEN wind_direction = 'Calm' THEN 'CALM'
                 WHEN wind_direction = 'Variable' THEN 'VAR'
                 WHEN wind_direction IN ('North', 'East', 'South', 'West') THEN left(wind_direction, 1)
                 WHEN wind_direction IN ('NNE', 'ENE', 'ESE', 'SSE', 'SSW', 'WSW', 'WNW', 'NNW')
                 THEN right(wind_direction, 2)
                 ELSE wind_direction
            END AS wind_direction)
        FROM {source}))"""


def build_standardize_sql(source: str) -> str:
    """Build a subquery that applies the row-level cleaning steps to `source`."""
    return f"(SELECT * EXCLUDE ({expand_template('@', DROPPED_COLUMNS)}) FROM {build_parse_times_sql(build_normalize_wind_sql(source))})"


def fill_values(source: str) -> str:
    """Build a subquery for weather means and modes per state and month. `source` must already have `start_month`."""
    mode_template = """(
        SELECT @ FROM grouped AS other
        WHERE (other.state, other.start_month) = (means.state, means.start_month) AND @ IS NOT NULL
        GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1) AS @"""
    return f"""(
    WITH grouped AS MATERIALIZED (FROM {source} WHERE state IS NOT NULL AND start_month IS NOT NULL)
    SELECT *, {expand_template(mode_template, WEATHER_CATEGORICAL_COLUMNS)}
    FROM (
        SELECT state, start_month, count(*) AS n_reports, {expand_template("avg(@) FILTER (NOT isnan(@)) AS @", WEATHER_NUMERIC_COLUMNS)}
        FROM grouped GROUP BY state, start_month) AS means)"""


def build_impute_weather_sql(source: str, archive: str) -> str:
    """Build a subquery that standardizes `source` and imputes missing weather with fill values from `archive`."""
    return f"""(
    SELECT report.* REPLACE ({expand_template("coalesce(report.@, fill.@) AS @", WEATHER_COLUMNS)})
    FROM {build_standardize_sql(source)} AS report
    LEFT JOIN {fill_values(build_standardize_sql(archive))} AS fill
        ON report.state = fill.state AND report.start_month = fill.start_month)"""


def build_clean_sql(source: str) -> str:
    """Build a query that imputes missing weather in `source`, drops incomplete rows and deduplicates."""
    return f"""
    SELECT min(accident_id) AS accident_id, * EXCLUDE (accident_id) FROM {build_impute_weather_sql(source, source)}
    WHERE {expand_template("@ IS NOT NULL", DEDUP_COLUMNS, " AND ")} GROUP BY ALL"""


def build_impute_columns_sql(columns: Iterable[str]) -> str:
    """Build a query that imputes `columns` in the raw reports by state and month."""
    return f"""
    SELECT accident_id, {expand_template("coalesce(report.@, fill.@) AS @", columns)},
           {expand_template("(report.@ IS NULL AND fill.@ IS NOT NULL)::INT", columns, " + ")} AS n_filled
    FROM (SELECT * REPLACE ({NAN_TO_NULL}) FROM {build_parse_times_sql("accidents")}) AS report
    LEFT JOIN {fill_values(build_parse_times_sql("accidents"))} AS fill USING (state, start_month)"""


CLEAN_REPORTS = build_clean_sql("accidents")

FILL_VALUES = f"SELECT * FROM {fill_values(build_standardize_sql('accidents'))}"

MEAN_IMPUTED_READINGS = build_impute_columns_sql(WEATHER_NUMERIC_COLUMNS)

MODE_IMPUTED_CATEGORIES = build_impute_columns_sql(WEATHER_CATEGORICAL_COLUMNS)

NORMALIZED_WIND = f"SELECT accident_id, wind_direction, wind_speed_mph FROM {build_normalize_wind_sql('accidents')}"

RECODED_WEATHER = """
    SELECT accident_id, weather_condition, coalesce(replacement, weather_condition) AS recoded
    FROM accidents LEFT JOIN weather_aliases ON spelling = weather_condition"""

PARSED_TIMES = f"""
    SELECT accident_id, start_time, end_time, start_year, start_month, start_day, start_hour, start_weekday,
           {DURATION} AS duration_min,
           (start_text IS NOT NULL AND start_time IS NULL) OR (end_text IS NOT NULL AND end_time IS NULL)
               AS has_bad_time
    FROM {build_parse_times_sql("(SELECT *, start_time AS start_text, end_time AS end_text FROM accidents)")}"""

DISTINCT_REPORTS = f"""
    SELECT min(accident_id) AS accident_id, {expand_template("@", DEDUP_COLUMNS)}, count(*) AS n_copies
    FROM (SELECT * REPLACE ({NAN_TO_NULL}) FROM accidents) GROUP BY ALL"""

CLEANING_OUTCOMES = f"""
    SELECT accident_id, state,
           CASE WHEN kept_as IS NULL THEN 'incomplete' WHEN kept_as = accident_id THEN 'kept' ELSE 'duplicate' END
               AS outcome,
           missing_columns, kept_as
    FROM (
        SELECT accident_id, state,
               list_sort(list_distinct([{expand_template("if(@ IS NULL, '@', NULL)", DEDUP_COLUMNS)}])) AS missing_columns,
               if(len(missing_columns) = 0, min(accident_id) OVER (PARTITION BY {expand_template("@", DEDUP_COLUMNS)}), NULL) AS kept_as
        FROM {build_impute_weather_sql("accidents", "accidents")})"""

CLEANING_LOSSES = f"""
    SELECT accidents.state, severity, count(*) AS n_reports,
           {expand_template("count(*) FILTER (outcome = '@') AS n_@", ("incomplete", "duplicate", "kept"))},
           n_kept / n_reports AS kept_share
    FROM accidents JOIN ({CLEANING_OUTCOMES}) USING (accident_id) GROUP BY accidents.state, severity"""
