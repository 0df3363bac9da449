"""DuckDB reference queries for the risk jobs. Tests compare job output against these queries."""

HAS_VALID_PROBABILITIES = """coalesce(
    severity BETWEEN 1 AND 4 AND len(probabilities) = 4 AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 4,
    false)"""

CLASS_ROWS = f"""(
    SELECT run_id, model_name, k::INT AS class_label, probabilities[k] AS p, severity = k AS is_observed
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS k FROM holdout_probabilities WHERE {HAS_VALID_PROBABILITIES}))"""

CALIBRATION_BINS = f"""
    SELECT *,
           sum(n_rows * abs(mean_probability - observed_share)) OVER class / sum(n_rows) OVER class AS calibration_error
    FROM (
        SELECT run_id, model_name, class_label, least(floor(p * 10), 9)::INT AS bin_no, count(*) AS n_rows,
               count(*) FILTER (is_observed) AS n_observed, avg(p) AS mean_probability,
               avg(is_observed::INT) AS observed_share
        FROM {CLASS_ROWS} GROUP BY ALL)
    WINDOW class AS (PARTITION BY run_id, model_name, class_label)"""

# One-vs-rest ROC AUC is computed from the mean rank of each class's positive rows (Mann-Whitney U).
PROBABILITY_METRICS = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER class + count(*) OVER class) / 2 AS mid_rank FROM {CLASS_ROWS}
        WINDOW class AS (PARTITION BY run_id, model_name, class_label ORDER BY p)),
    areas AS (
        SELECT run_id, model_name,
               (avg(mid_rank) FILTER (is_observed) - (count(*) FILTER (is_observed) + 1) / 2)
                   / nullif(count(*) FILTER (NOT is_observed), 0) AS area
        FROM ranked GROUP BY run_id, model_name, class_label),
    losses AS (
        SELECT run_id, model_name, count(*) FILTER (usable) AS n_rows, count(*) FILTER (NOT usable) AS n_unusable,
               avg(-ln(greatest(probabilities[severity], 1e-15))) FILTER (usable) AS log_loss,
               avg(list_sum([pow(probabilities[k] - (severity = k)::INT, 2) FOR k IN [1, 2, 3, 4]])) FILTER (usable)
                   AS brier_score
        FROM (SELECT *, {HAS_VALID_PROBABILITIES} AS usable FROM holdout_probabilities) GROUP BY run_id, model_name)
    FROM losses LEFT JOIN (SELECT run_id, model_name, avg(area) AS macro_auc FROM areas GROUP BY ALL)
    USING (run_id, model_name)"""

ALERT_THRESHOLDS = f"""
    WITH risks AS (
        SELECT run_id, model_name, round(probabilities[3] + probabilities[4], 9) AS threshold, severity >= 3 AS severe
        FROM holdout_probabilities WHERE {HAS_VALID_PROBABILITIES}),
    curve AS (
        SELECT *, count(*) OVER alerted AS n_alerts, count(*) FILTER (severe) OVER alerted AS n_caught,
               count(*) FILTER (severe) OVER model AS n_severe, count(*) FILTER (NOT severe) OVER model AS n_other
        FROM risks
        WINDOW model AS (PARTITION BY run_id, model_name), alerted AS (model ORDER BY threshold DESC))
    SELECT run_id, model_name, target_percent, threshold, n_alerts, n_caught, n_caught / n_alerts AS alert_precision,
           n_caught / n_severe AS alert_recall, (n_alerts - n_caught) / nullif(n_other, 0) AS false_alarm_rate
    FROM (SELECT *, unnest([50, 80, 90, 95, 99]) AS target_percent FROM curve)
    WHERE n_severe > 0 AND 100 * n_caught >= target_percent * n_severe
    QUALIFY row_number() OVER (PARTITION BY run_id, model_name, target_percent ORDER BY threshold DESC) = 1"""

GRADING_DELAYS = """
    WITH reports AS (
        SELECT accident_id, first_sent, severity, if(accidents.accident_id IS NULL, 'new', 'archived') AS origin
        FROM (SELECT accident_id, min(sent_at) AS first_sent FROM accident_feed GROUP BY ALL)
        LEFT JOIN accidents USING (accident_id)),
    grades AS (
        SELECT *, severity != lag(severity) OVER report AS is_revision, row_number() OVER report AS place
        FROM (
            SELECT accident_id, sent_at, message_id, severity FROM accident_feed
            UNION SELECT accident_id, first_sent, NULL, severity FROM reports)
        WHERE severity IS NOT NULL
        WINDOW report AS (PARTITION BY accident_id ORDER BY sent_at, message_id NULLS FIRST)),
    delays AS (
        SELECT origin, arg_max(grades.severity, place) AS final_severity, count(*) FILTER (is_revision) AS revisions,
               (epoch_us(min(sent_at)) - epoch_us(first_sent)) / 6e7 AS wait,
               (epoch_us(coalesce(max(sent_at) FILTER (is_revision), min(sent_at))) - epoch_us(first_sent)) / 6e7
                   AS settling
        FROM reports LEFT JOIN grades USING (accident_id) GROUP BY accident_id, origin, first_sent)
    SELECT origin, final_severity, count(*) AS n_reports, count(*) FILTER (wait > 0) AS n_waited,
           count(*) FILTER (revisions > 0) AS n_revised, sum(revisions)::BIGINT AS n_revisions,
           avg(wait) AS mean_wait_min, quantile_disc(wait, 0.9) AS p90_wait_min,
           quantile_disc(wait, 0.99) AS p99_wait_min, avg(settling) AS mean_settling_min,
           quantile_disc(settling, 0.99) AS p99_settling_min, max(settling) AS max_settling_min
    FROM delays GROUP BY ALL"""
