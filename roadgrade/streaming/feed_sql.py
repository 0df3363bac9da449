"""DuckDB reference queries for the feed tables after all messages are processed. Tests compare job output to these."""

from roadgrade.plans.archive_sql import LATEST_MESSAGES
from roadgrade.plans.cleaning_sql import (
    DEDUP_COLUMNS,
    NAN_TO_NULL,
    expand_template,
    build_impute_weather_sql,
    build_parse_times_sql,
)

CLEAN_MESSAGES = f"""
    SELECT DISTINCT * EXCLUDE (sent_at) FROM {build_impute_weather_sql("accident_feed", "accidents")}
    WHERE {expand_template("@ IS NOT NULL", (name for name in DEDUP_COLUMNS if name != "severity"), " AND ")}"""

DISTINCT_CONTENTS = f"""
    SELECT first(message_id ORDER BY sent_at, message_id) AS message_id, min(sent_at) AS sent_at,
           first(accident_id ORDER BY sent_at, message_id) AS accident_id,
           count(DISTINCT message_id) AS n_messages, count(*) AS n_deliveries
    FROM (SELECT * REPLACE ({NAN_TO_NULL}) FROM accident_feed) GROUP BY {expand_template("@", DEDUP_COLUMNS)}"""

LATEST_REPORTS = f"""
    SELECT latest.* EXCLUDE (message_id, sent_at), message_id, sent_at, first_sent_at, n_versions
    FROM ({LATEST_MESSAGES}) AS latest
    JOIN (
        SELECT accident_id, min(sent_at) AS first_sent_at, count(DISTINCT message_id) AS n_versions
        FROM accident_feed GROUP BY accident_id) USING (accident_id)"""

DAILY_COUNTS = f"""
    SELECT state, start_time::DATE AS start_date, count(*) AS n_reports, count(*) FILTER (severity >= 3) AS n_severe,
           count(*) FILTER (severity IS NULL) AS n_ungraded
    FROM {build_parse_times_sql(f"({LATEST_MESSAGES})")} WHERE state IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL"""
