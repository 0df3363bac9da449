"""DuckDB SQL reference queries for the archive jobs. The tests compare each job's output against these queries."""

from roadgrade.plans.cleaning_sql import build_clean_sql

LATEST_MESSAGES = """
    SELECT * FROM accident_feed
    QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY sent_at DESC, message_id DESC) = 1"""

MERGED_ARCHIVE = f"""
    SELECT * EXCLUDE (message_id, sent_at), message_id,
           if(accident_id IN (SELECT accident_id FROM accidents), 'updated', 'inserted') AS merge_action
    FROM ({LATEST_MESSAGES})
    UNION ALL
    SELECT *, NULL, 'kept' FROM accidents WHERE accident_id NOT IN (SELECT accident_id FROM accident_feed)"""

REFRESHED_CLEAN_REPORTS = build_clean_sql(
    f"(SELECT * EXCLUDE (message_id, merge_action) FROM ({MERGED_ARCHIVE}))"
)
