"""Which reports of the feed a saved model can grade, stated in DuckDB SQL. The tests compare the job with it."""

from roadgrade.accidents import (
    ONE_HOT_COLUMNS,
    NUMERIC_COLUMNS,
    ROAD_FLAG_COLUMNS,
    TIME_COLUMNS,
)
from roadgrade.plans.archive_sql import LATEST_MESSAGES
from roadgrade.plans.cleaning_sql import expand_template, build_impute_weather_sql

SCORABLE_REPORTS = f"""
    SELECT accident_id, message_id, severity,
           {expand_template("@ IS NOT NULL", (*TIME_COLUMNS, *NUMERIC_COLUMNS, *ROAD_FLAG_COLUMNS, *ONE_HOT_COLUMNS), " AND ")} AS scorable
    FROM {build_impute_weather_sql(f"({LATEST_MESSAGES})", "accidents")}"""
