"""DuckDB reference queries for the summaries after all rows are processed. Tests compare job output to these."""

from roadgrade.plans.cleaning_sql import fill_values, build_standardize_sql
from roadgrade.plans.evaluation_sql import scores

LIVE_FILL_VALUES = f"SELECT * FROM {fill_values(build_standardize_sql('accidents'))}"

_PREDICTIONS_WITH_DATE = (
    "(SELECT *, scored_at::DATE AS scored_date FROM holdout_predictions)"
)

DAILY_METRICS = f"""
    SELECT run_id, model_name, scored_date, n_rows, accuracy, weighted_precision, weighted_recall, weighted_f1
    FROM {scores(_PREDICTIONS_WITH_DATE, "run_id, model_name, scored_date")}"""
