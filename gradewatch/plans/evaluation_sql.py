"""Reference DuckDB SQL for the hold-out evaluation queries."""

from gradewatch.plans.common_sql import first_non_null, ratio_or_zero

_METRIC_COLUMNS = f"""{ratio_or_zero("tp", "tp + fp")} AS "precision", {ratio_or_zero("tp", "tp + fn")} AS recall,
             {ratio_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1"""


def quality(scores_table: str, group_keys: str) -> str:
    """Return SQL for per-group counts, classification metrics and ROC-AUC.

    ROC-AUC is computed from the rank sum of the positives, using average ranks for ties.
    """
    return f"""
    SELECT *, {_METRIC_COLUMNS},
           {ratio_or_zero("rank_sum - n_positive * (n_positive + 1) / 2", "n_positive * n_negative")} AS roc_auc
    FROM (
        SELECT {group_keys}, count(*) AS n_rows, sum(average_rank) FILTER (at_risk) AS rank_sum,
               count(*) FILTER (at_risk) AS n_positive, count(*) FILTER (NOT at_risk) AS n_negative,
               count(*) FILTER (NOT at_risk AND score <= 0.5) AS tn,
               count(*) FILTER (NOT at_risk AND score > 0.5) AS fp,
               count(*) FILTER (at_risk AND score <= 0.5) AS fn,
               count(*) FILTER (at_risk AND score > 0.5) AS tp
        FROM (
            SELECT *, scholarship_at_risk = 1 AS at_risk,
                   (rank() OVER by_score + count(*) OVER by_score) / 2 AS average_rank
            FROM {scores_table} WINDOW by_score AS (PARTITION BY {group_keys} ORDER BY score))
        GROUP BY {group_keys})"""


_CANDIDATE_METRICS = quality("holdout_scores", "trial_id, model_name")

CLASSIFICATION_METRICS = f"""
SELECT trial_id, model_name, tn, fp, fn, tp, [[tn, fp], [fn, tp]] AS confusion_matrix, "precision", recall, f1
FROM ({_CANDIDATE_METRICS})
"""

ROC_AUC = f"SELECT trial_id, model_name, n_positive, n_negative, roc_auc FROM ({_CANDIDATE_METRICS})"

BEST_MODELS = f"""
SELECT trial_id, model_name AS selected_model, roc_auc, n_rows AS n_test,
       count(*) OVER (PARTITION BY trial_id) AS n_candidates
FROM ({_CANDIDATE_METRICS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY trial_id
    ORDER BY round(roc_auc, 12) DESC,
             list_position(['logistic_regression', 'random_forest', 'gradient_boosting'], model_name))
"""

ROC_CURVE = f"""
SELECT trial_id, model_name, threshold, tp, fp,
       {ratio_or_zero("tp", "positives")} AS tpr, {ratio_or_zero("fp", "negatives")} AS fpr
FROM (
    SELECT DISTINCT trial_id, model_name, score AS threshold,
           (sum(scholarship_at_risk) OVER downwards)::BIGINT AS tp,
           (sum(1 - scholarship_at_risk) OVER downwards)::BIGINT AS fp,
           sum(scholarship_at_risk) OVER candidate AS positives,
           sum(1 - scholarship_at_risk) OVER candidate AS negatives
    FROM holdout_scores
    WINDOW candidate AS (PARTITION BY trial_id, model_name),
           downwards AS (PARTITION BY trial_id, model_name ORDER BY score DESC))
"""

THRESHOLD_SWEEP = f"""
SELECT *, {_METRIC_COLUMNS}
FROM (
    SELECT trial_id, model_name, threshold_pct, count(*) FILTER (score >= threshold_pct / 100) AS n_flagged,
           count(*) FILTER (score >= threshold_pct / 100 AND scholarship_at_risk = 1) AS tp,
           count(*) FILTER (score >= threshold_pct / 100 AND scholarship_at_risk = 0) AS fp,
           count(*) FILTER (score < threshold_pct / 100 AND scholarship_at_risk = 1) AS fn
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM holdout_scores)
    GROUP BY trial_id, model_name, threshold_pct)
"""

METRICS_BY_RUN = f"""
SELECT trial_id, model_name, run_id, n_rows, n_positive AS n_at_risk, "precision", recall, roc_auc
FROM ({quality("holdout_scores", "trial_id, model_name, run_id")})
"""

METRICS_BY_INCOME_BRACKET = f"""
WITH brackets AS (
    SELECT run_id, student_id, semester, {first_non_null("family_income_bracket")} AS bracket
    FROM academic_records GROUP BY ALL),
placed AS (
    SELECT *, coalesce(bracket, 'unknown') AS family_income_bracket
    FROM holdout_scores LEFT JOIN brackets USING (run_id, student_id, semester))
SELECT trial_id, model_name, family_income_bracket, n_rows, n_positive AS n_at_risk, "precision", recall, roc_auc
FROM ({quality("placed", "trial_id, model_name, family_income_bracket")})
"""
