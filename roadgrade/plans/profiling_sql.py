"""DuckDB reference queries for the profiling jobs. Tests compare job output against these queries."""

from roadgrade.accidents import (
    CALENDAR_COLUMNS,
    ONE_HOT_COLUMNS,
    NUMERIC_COLUMNS,
    REPORT_COLUMNS,
    ROAD_FLAG_COLUMNS,
    WEATHER_NUMERIC_COLUMNS,
)
from roadgrade.plans.archive_sql import LATEST_MESSAGES
from roadgrade.plans.cleaning_sql import (
    expand_template,
    build_standardize_sql,
    build_normalize_wind_sql,
)
from roadgrade.plans.features_sql import FEATURES

_ALL_MEASURES = f"(SELECT unnest({list(NUMERIC_COLUMNS)}) AS feature)"
_FINITE_VALUES = f"UNPIVOT (x FOR feature IN ({expand_template('@', NUMERIC_COLUMNS)})) WHERE isfinite(x)"
_NUMERIC_FEATURES = (
    "severity",
    *NUMERIC_COLUMNS,
    *ROAD_FLAG_COLUMNS,
    *CALENDAR_COLUMNS,
    "duration_min",
)

_COLUMN_PROFILE_TEMPLATE = """
    SELECT '@' AS column_name, coalesce(sum(n) FILTER (missing), 0)::BIGINT AS n_missing,
           n_missing / sum(n) AS missing_share, count(*) FILTER (NOT missing) AS n_distinct,
           coalesce(max(n) FILTER (NOT missing), 0) AS top_count
    FROM (
        SELECT @ IS NULL OR (typeof(@) = 'DOUBLE' AND isnan(try_cast(@ AS DOUBLE))) AS missing, count(*) AS n
        FROM accidents GROUP BY @)"""

COLUMN_PROFILE = expand_template(
    _COLUMN_PROFILE_TEMPLATE, REPORT_COLUMNS, " UNION ALL "
)

FEATURE_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED (
        SELECT accident_id, feature, x
        FROM (SELECT accident_id, {expand_template("@::DOUBLE AS @", _NUMERIC_FEATURES)} FROM ({FEATURES}))
        UNPIVOT (x FOR feature IN ({expand_template("@", _NUMERIC_FEATURES)}))),
    names AS (SELECT unnest({list(_NUMERIC_FEATURES)}) AS name)
    SELECT feature_a, feature_b, CASE WHEN is_defined THEN if(abs(pearson) < 1e-12, 0, pearson) END AS correlation
    FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names AS a JOIN names AS b ON a.name < b.name)
    LEFT JOIN (
        SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) FILTER (isfinite(a.x + b.x)) AS pearson,
               min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND bool_and(isfinite(a.x + b.x)) AS is_defined
        FROM cells AS a JOIN cells AS b USING (accident_id) GROUP BY ALL) USING (feature_a, feature_b)"""

BEST_THRESHOLDS = f"""
    WITH graded AS (SELECT feature, x, severity FROM accidents {_FINITE_VALUES} AND severity IS NOT NULL),
    per_class AS (
        SELECT feature, x, sum(coalesce(n, 0)) OVER (PARTITION BY feature, severity ORDER BY x) AS below,
               sum(n) OVER (PARTITION BY feature, severity) AS total
        FROM (SELECT DISTINCT feature, x FROM graded)
        JOIN (SELECT DISTINCT feature, severity FROM graded) USING (feature)
        LEFT JOIN (SELECT *, count(*) AS n FROM graded GROUP BY ALL) USING (feature, x, severity)),
    splits AS (
        SELECT feature, x AS threshold, sum(below)::BIGINT AS n_left, sum(total - below)::BIGINT AS n_right,
               1 - sum(total ** 2) / sum(total) ** 2
               - n_left / sum(total) * (1 - sum(below ** 2) / n_left ** 2)
               - n_right / sum(total) * (1 - sum((total - below) ** 2) / n_right ** 2) AS gini_gain
        FROM per_class GROUP BY feature, x HAVING n_left >= 10 AND n_right >= 10)
    SELECT * FROM {_ALL_MEASURES}
    LEFT JOIN (SELECT DISTINCT ON (feature) * FROM splits ORDER BY round(gini_gain, 12) DESC, threshold)
    USING (feature)"""

FEATURE_DRIFT = f"""
    WITH observed AS (
        SELECT feature, x, 1 AS is_old, 0 AS is_new FROM accidents {_FINITE_VALUES}
        UNION ALL
        SELECT feature, x, 0, 1 FROM ({LATEST_MESSAGES}) {_FINITE_VALUES}),
    compared AS (
        SELECT *,
               x NOT BETWEEN min(x) FILTER (is_old = 1) OVER whole AND max(x) FILTER (is_old = 1) OVER whole AS outside,
               sum(is_old) OVER up_to / nullif(sum(is_old) OVER whole, 0)
               - sum(is_new) OVER up_to / nullif(sum(is_new) OVER whole, 0) AS gap
        FROM observed WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
    SELECT feature, count(*) FILTER (is_old = 1) AS n_old, count(*) FILTER (is_new = 1) AS n_new,
           count(*) FILTER (outside) AS n_outside, max(abs(gap)) AS cdf_distance
    FROM {_ALL_MEASURES} LEFT JOIN compared USING (feature) GROUP BY feature"""

CATEGORY_DRIFT = f"""
    SELECT *, n_old / nullif(sum(n_old) OVER whole, 0) AS old_share,
           n_new / nullif(sum(n_new) OVER whole, 0) AS new_share
    FROM (
        SELECT column_name, level_value, count(*) - count(message_id) AS n_old, count(message_id) AS n_new
        FROM {build_normalize_wind_sql(f"(FROM accidents UNION ALL BY NAME ({LATEST_MESSAGES}))")}
        UNPIVOT (level_value FOR column_name IN ({expand_template("@", ONE_HOT_COLUMNS)})) GROUP BY ALL)
    WINDOW whole AS (PARTITION BY column_name)"""

IMPUTATION_ERRORS = f"""
    WITH recorded AS (
        SELECT feature, x, (sum(x) OVER peers - x) / (count(*) OVER peers - 1) AS group_guess
        FROM {build_standardize_sql("accidents")} UNPIVOT (x FOR feature IN ({expand_template("@", WEATHER_NUMERIC_COLUMNS)}))
        WHERE isfinite(x) AND state IS NOT NULL AND start_month IS NOT NULL
        WINDOW peers AS (PARTITION BY feature, state, start_month) QUALIFY count(*) OVER peers > 1),
    guessed AS (
        SELECT *, (sum(x) OVER whole - x) / (count(*) OVER whole - 1) AS overall_guess
        FROM recorded WINDOW whole AS (PARTITION BY feature))
    SELECT feature, count(*) AS n_values, sqrt(avg((x - group_guess) ** 2)) AS group_rmse,
           sqrt(avg((x - overall_guess) ** 2)) AS overall_rmse
    FROM guessed GROUP BY feature"""
