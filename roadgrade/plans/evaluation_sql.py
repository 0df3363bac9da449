"""DuckDB reference queries for the evaluation jobs. Tests compare each job's output against these queries."""

IS_VALID_PREDICTION = "severity IS NOT NULL AND predicted IS NOT NULL"


def scores(source: str, group_by: str) -> str:
    """Build a subquery that computes all metrics as row-level averages for each group with valid predictions."""
    return f"""(
    SELECT {group_by}, count(*) AS n_rows, count(DISTINCT severity) AS n_classes,
           avg(hit) AS accuracy,
           avg(hit * n_true / n_predicted) AS weighted_precision,
           avg(hit) AS weighted_recall,
           avg(hit * n_true * 2 / (n_true + n_predicted)) AS weighted_f1,
           sum(hit / n_true) / count(DISTINCT severity) AS balanced_accuracy,
           max(n_true) / count(*) AS majority_share
    FROM (
        SELECT *, (severity = predicted)::INT AS hit,
               count(*) OVER (PARTITION BY {group_by}, severity) AS n_true,
               count(*) OVER (PARTITION BY {group_by}, predicted) AS n_predicted
        FROM {source} WHERE {IS_VALID_PREDICTION})
    GROUP BY {group_by})"""


CONFUSION_MATRIX = f"""
    SELECT run_id, model_name, severity, predicted, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY run_id, model_name, severity) AS share_of_class
    FROM holdout_predictions WHERE {IS_VALID_PREDICTION} GROUP BY run_id, model_name, severity, predicted"""

CLASS_METRICS = f"""
    SELECT *, n_correct / greatest(n_predicted, 1) AS class_precision, n_correct / greatest(n_true, 1) AS class_recall,
           2 * n_correct / (n_true + n_predicted) AS class_f1
    FROM (
        SELECT run_id, model_name, class_label,
               count(*) FILTER (severity = class_label) AS n_true,
               count(*) FILTER (predicted = class_label) AS n_predicted,
               count(*) FILTER (severity = predicted) AS n_correct
        FROM (
            SELECT *, unnest(list_distinct([severity, predicted])) AS class_label
            FROM holdout_predictions WHERE {IS_VALID_PREDICTION})
        GROUP BY ALL)"""

MODEL_METRICS = f"""
    SELECT run_id, model_name, coalesce(n_rows, 0) AS n_rows,
           accuracy, weighted_precision, weighted_recall, weighted_f1, balanced_accuracy
    FROM (SELECT DISTINCT run_id, model_name FROM holdout_predictions)
    LEFT JOIN {scores("holdout_predictions", "run_id, model_name")} USING (run_id, model_name)"""

BEST_MODELS = f"""
    SELECT run_id, model_name, score AS weighted_precision, count(*) OVER (PARTITION BY run_id) AS n_models
    FROM (SELECT *, coalesce(weighted_precision, 0) AS score FROM ({MODEL_METRICS}))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id
        ORDER BY round(score, 9) DESC,
                 list_position(['logistic_regression', 'decision_tree', 'random_forest', 'bagged_trees'], model_name),
                 model_name)"""

_PREDICTIONS_WITH_STATE = "(SELECT logged.*, state FROM holdout_predictions AS logged LEFT JOIN accidents USING (accident_id))"

STATE_METRICS = f"""
    SELECT run_id, model_name, state, n_rows, accuracy, weighted_precision, majority_share
    FROM {scores(_PREDICTIONS_WITH_STATE, "run_id, model_name, state")}"""

MODEL_PAIRS = f"""
    WITH last_words AS (
        SELECT *, severity = predicted AS hit FROM holdout_predictions WHERE {IS_VALID_PREDICTION}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY run_id, model_name, accident_id ORDER BY scored_at DESC, predicted, severity))
    SELECT run_id, a.model_name AS model_a, b.model_name AS model_b,
           count(*) FILTER (a.hit AND b.hit) AS n_both_right, count(*) FILTER (a.hit AND NOT b.hit) AS n_only_a,
           count(*) FILTER (b.hit AND NOT a.hit) AS n_only_b, count(*) FILTER (NOT (a.hit OR b.hit)) AS n_both_wrong,
           avg((a.predicted = b.predicted)::INT) AS agreement
    FROM last_words AS a JOIN last_words AS b USING (run_id, accident_id)
    WHERE a.model_name < b.model_name GROUP BY ALL"""

FOLD_SCORES = f"""
    SELECT candidate_id, fold, coalesce(n_rows, 0) AS n_rows, coalesce(n_classes, 0) AS n_classes, balanced_accuracy
    FROM (SELECT DISTINCT candidate_id, fold FROM fold_predictions)
    LEFT JOIN {scores("fold_predictions", "candidate_id, fold")} USING (candidate_id, fold)"""

_CANDIDATE_MEANS = f"""(
    SELECT candidate_id, metric, count(*)::INT AS n_folds, if(count(*) = 5, avg(score), NULL) AS mean_score
    FROM {scores("fold_predictions", "candidate_id, fold")}
    UNPIVOT (score FOR metric IN (accuracy, weighted_precision, weighted_recall, weighted_f1, balanced_accuracy))
    WHERE fold BETWEEN 0 AND 4 GROUP BY candidate_id, metric)"""

_ORDER_BY_SCORE = (
    "ORDER BY round(mean_score, 9) DESC NULLS LAST, grid_position, candidate_id"
)

CANDIDATE_RANKING = f"""
    SELECT candidate_id, search_id, coalesce(n_folds, 0) AS n_folds, mean_score,
           (row_number() OVER (PARTITION BY search_id {_ORDER_BY_SCORE}))::INT AS score_rank,
           score_rank = 1 AND mean_score IS NOT NULL AS is_best
    FROM grid_candidates LEFT JOIN (FROM {_CANDIDATE_MEANS} WHERE metric = 'balanced_accuracy') USING (candidate_id)"""

BEST_CANDIDATES_BY_METRIC = f"""
    SELECT search_id, metric, candidate_id, mean_score
    FROM grid_candidates JOIN {_CANDIDATE_MEANS} USING (candidate_id) WHERE n_folds = 5
    QUALIFY row_number() OVER (PARTITION BY search_id, metric {_ORDER_BY_SCORE}) = 1"""

PARAMETER_EFFECTS = f"""
    SELECT search_id, param_name, param_value, count(*) AS n_candidates,
           avg(score) AS mean_score, min(score) AS worst_score, max(score) AS best_score
    FROM (
        SELECT grid.*, mean_score AS score
        FROM grid_candidates AS grid JOIN ({CANDIDATE_RANKING}) USING (candidate_id))
    UNPIVOT (param_value FOR param_name IN (max_depth, min_samples_leaf, min_samples_split))
    WHERE score IS NOT NULL GROUP BY ALL"""
