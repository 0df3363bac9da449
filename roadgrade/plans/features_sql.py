"""DuckDB reference queries for the feature jobs. Tests compare each job's output against these queries."""

from roadgrade.accidents import (
    CALENDAR_COLUMNS,
    ONE_HOT_COLUMNS,
    NUMERIC_COLUMNS,
    ROAD_FLAG_COLUMNS,
)
from roadgrade.plans.cleaning_sql import (
    CLEAN_REPORTS,
    DURATION,
    expand_template,
    build_normalize_wind_sql,
)

LEVELS = "coalesce(list_sort(list_distinct(list(@))), []) AS @_levels"
INDICATORS = "[(level IS NOT DISTINCT FROM @)::INT FOR level IN @_levels[2:]]"

FEATURES = f"""
    WITH clean AS MATERIALIZED ({CLEAN_REPORTS})
    SELECT accident_id, severity, {expand_template("@", NUMERIC_COLUMNS)}, {expand_template("@::INT AS @", ROAD_FLAG_COLUMNS)}, {expand_template("@", CALENDAR_COLUMNS)},
           {DURATION} AS duration_min, {expand_template(INDICATORS, ONE_HOT_COLUMNS, " || ")} AS indicators
    FROM (SELECT *, {expand_template(f"(SELECT {LEVELS} FROM clean) AS @_levels", ONE_HOT_COLUMNS)} FROM clean)"""

CATEGORY_LEVELS = f"""
    SELECT column_name, level_value,
           (row_number() OVER (PARTITION BY column_name ORDER BY level_value) - 1)::INT AS level_index,
           if(level_index > 0, column_name || '_' || level_value, NULL) AS indicator_name, n_reports
    FROM (
        SELECT column_name, level_value, count(*) AS n_reports
        FROM {build_normalize_wind_sql("accidents")} UNPIVOT (level_value FOR column_name IN ({expand_template("@", ONE_HOT_COLUMNS)}))
        GROUP BY ALL)"""

ENCODED_MESSAGES = f"""
    WITH archive AS MATERIALIZED {build_normalize_wind_sql("accidents")}
    SELECT DISTINCT message_id, accident_id, {expand_template(f"{INDICATORS} AS @_indicators", ONE_HOT_COLUMNS)},
           {expand_template("(@ IS NOT NULL AND NOT list_contains(@_levels, @))::INT", ONE_HOT_COLUMNS, " + ")} AS n_unseen
    FROM (
        SELECT *, {expand_template(f"(SELECT {LEVELS} FROM archive) AS @_levels", ONE_HOT_COLUMNS)}
        FROM {build_normalize_wind_sql("accident_feed")})"""

_ARCHIVE_SCALING_TEMPLATE = """nullif(
    (@ - (SELECT min(@) FROM accidents WHERE NOT isnan(@)))
    / (SELECT if(max(@) = min(@), 1, max(@) - min(@)) FROM accidents WHERE NOT isnan(@)), 'NaN'::DOUBLE) AS @"""

SCALED_BY_ARCHIVE = f"""
    SELECT origin, row_key, {expand_template(_ARCHIVE_SCALING_TEMPLATE, NUMERIC_COLUMNS)}
    FROM (
        SELECT 'archive' AS origin, accident_id AS row_key, {expand_template("@", NUMERIC_COLUMNS)} FROM accidents
        UNION
        SELECT 'feed', message_id::VARCHAR, {expand_template("@", NUMERIC_COLUMNS)} FROM accident_feed)"""

_SAVED_RANGE_SCALING_TEMPLATE = """nullif(
    (@::DOUBLE - coalesce((SELECT data_min FROM usable WHERE feature = '@'), 0))
    / coalesce((SELECT data_max - data_min FROM usable WHERE feature = '@' AND data_max != data_min), 1),
    'NaN'::DOUBLE) AS @"""

SCALED_BY_SAVED_RANGES = f"""
    WITH usable AS (FROM scaler_ranges WHERE NOT isnan(data_min) AND NOT isnan(data_max))
    SELECT accident_id, {expand_template(_SAVED_RANGE_SCALING_TEMPLATE, (*NUMERIC_COLUMNS, *ROAD_FLAG_COLUMNS))} FROM accidents"""
