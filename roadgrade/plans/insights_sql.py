"""DuckDB reference queries for the accident insight jobs. Tests compare job output against these queries."""

from roadgrade.accidents import ROAD_FLAG_COLUMNS
from roadgrade.plans.cleaning_sql import (
    CLEAN_REPORTS,
    DISTINCT_REPORTS,
    DURATION,
    expand_template,
    build_parse_times_sql,
)

SEVERE_SHARE = "avg((severity >= 3)::INT)"

STATE_SEVERITIES = f"""
    SELECT state, severity, count(*) AS n_accidents,
           count(*) / sum(count(*)) OVER (PARTITION BY state) AS share_of_state,
           avg({DURATION}) AS mean_duration_min, avg(distance_mi) AS mean_distance_mi
    FROM ({CLEAN_REPORTS}) GROUP BY state, severity"""

WEATHER_SEVERITIES = f"""
    SELECT weather_group, civil_twilight, severity, n_accidents,
           n_accidents / sum(n_accidents) OVER (PARTITION BY weather_group, civil_twilight) AS severity_share,
           severity_share / (sum(n_accidents) OVER (PARTITION BY severity) / sum(n_accidents) OVER ()) AS lift,
           mean_visibility_mi
    FROM (
        SELECT coalesce(replacement, weather_condition) AS weather_group, civil_twilight, severity,
               count(*) AS n_accidents, avg(visibility_mi) AS mean_visibility_mi
        FROM ({CLEAN_REPORTS}) LEFT JOIN weather_aliases ON spelling = weather_condition GROUP BY ALL)"""

_ROAD_FEATURE_RISK_TEMPLATE = f"""
    SELECT '@' AS flag, count(*) FILTER (@) AS n_with, count(*) FILTER (NOT @) AS n_without,
           {SEVERE_SHARE} FILTER (@) AS severe_share_with, {SEVERE_SHARE} FILTER (NOT @) AS severe_share_without,
           severe_share_with / nullif(severe_share_without, 0) AS risk_ratio
    FROM accidents WHERE severity IS NOT NULL"""

ROAD_FEATURE_RISKS = expand_template(
    _ROAD_FEATURE_RISK_TEMPLATE, ROAD_FLAG_COLUMNS, " UNION ALL "
)

TOP_CITIES = f"""
    SELECT state, city, (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city))::INT AS city_rank,
           count(*) AS n_accidents, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share_of_state,
           {SEVERE_SHARE} AS severe_share
    FROM ({DISTINCT_REPORTS}) WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY state, city QUALIFY city_rank <= 10"""

HOUR_OF_WEEK_STATS = f"""
    SELECT start_weekday, start_hour, count(accident_id) AS n_reports, {SEVERE_SHARE} AS severe_share,
           median({DURATION}) AS median_duration_min
    FROM (SELECT (range // 24)::INT AS start_weekday, (range % 24)::INT AS start_hour FROM range(168))
    LEFT JOIN {build_parse_times_sql("accidents")} USING (start_weekday, start_hour) GROUP BY ALL"""

MONTHLY_TREND = f"""
    WITH months AS (
        SELECT state, start_year, start_month, count(*) AS n_reports, count(*) FILTER (severity >= 3) AS n_severe,
               start_year * 12 + start_month AS serial
        FROM {build_parse_times_sql("accidents")} WHERE state IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)
    SELECT * EXCLUDE (n_last_12_months), n_reports / nullif(n_year_before, 0) AS growth_ratio, n_last_12_months
    FROM (
        SELECT this.* EXCLUDE (serial),
               sum(if(past.serial = this.serial - 12, past.n_reports, 0))::BIGINT AS n_year_before,
               sum(if(past.serial > this.serial - 12, past.n_reports, 0))::BIGINT AS n_last_12_months
        FROM months AS this
        JOIN months AS past ON this.state = past.state AND past.serial BETWEEN this.serial - 12 AND this.serial
        GROUP BY ALL)"""

HOTSPOT_REGIONS = """
    WITH RECURSIVE
    cells AS (
        SELECT floor(start_lat * 100)::INT AS cell_lat, floor(start_lng * 100)::INT AS cell_lng, count(*) AS n_reports
        FROM accidents WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180 GROUP BY ALL),
    dense AS (
        SELECT *, cell_lat * 100000 + cell_lng AS id FROM cells WHERE n_reports > (SELECT avg(n_reports) FROM cells)),
    touching AS (
        FROM (SELECT id, id + unnest([-100001, -100000, -99999, -1, 1, 99999, 100000, 100001]) AS other FROM dense)
        WHERE other IN (SELECT id FROM dense)),
    reached AS (
        SELECT id, id AS origin FROM dense WHERE id NOT IN (SELECT id FROM touching WHERE other < id)
        UNION
        SELECT other, origin FROM reached JOIN touching USING (id))
    SELECT dense.* EXCLUDE (id), corner.cell_lat AS region_lat, corner.cell_lng AS region_lng,
           count(*) OVER (PARTITION BY origin) AS region_cells,
           (sum(dense.n_reports) OVER (PARTITION BY origin))::BIGINT AS region_reports
    FROM dense JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
    JOIN dense AS corner ON corner.id = origin"""

BUSIEST_STREETS = """
    SELECT state, city, street, count(*) AS approx_reports
    FROM accidents WHERE state IS NOT NULL AND city IS NOT NULL AND street IS NOT NULL
    GROUP BY state, city, street QUALIFY count(*) * 2000 >= sum(count(*)) OVER ()"""
