"""DuckDB SQL equivalents of the model monitoring queries."""

from gradewatch.plans.common_sql import ratio_or_zero, round_sql
from gradewatch.plans.dashboard_sql import RUN_SEMESTER_VIEW
from gradewatch.plans.evaluation_sql import quality
from gradewatch.plans.features_sql import TRAINING_RECORDS
from gradewatch.plans.registry_sql import LATEST_ENTRY, SAVED_VERSIONS
from gradewatch.plans.scoring_sql import build_probabilities_sql
from gradewatch.plans.store_sql import IS_PENDING

_SCORES_OF_ALL_VERSIONS = f"""(
SELECT model_version, {IS_PENDING} AS pending, model_kind, scholarship_at_risk,
       {round_sql("risk_probability", 10)} AS score
FROM ({TRAINING_RECORDS})
JOIN ({build_probabilities_sql(f"({TRAINING_RECORDS})", "record_id", SAVED_VERSIONS)}) USING (record_id))
"""
QUALITY_BY_VERSION = f"""
SELECT model_version, pending, model_kind, model_version = (SELECT version FROM ({LATEST_ENTRY})) AS is_latest,
       n_rows, tn, fp, fn, tp, "precision", recall, f1, roc_auc,
       1 = row_number() OVER (PARTITION BY pending ORDER BY round(roc_auc, 6) DESC, model_version DESC) AS is_best
FROM ({quality(_SCORES_OF_ALL_VERSIONS, "model_version, pending, model_kind")})
"""

EARLY_WARNING_OUTCOMES = f"""
WITH semesters AS (SELECT * FROM ({RUN_SEMESTER_VIEW}) WHERE scholarship_at_risk IS NOT NULL),
flags AS (
    SELECT run_id, student_id, semester, max(risk_probability) >= 0.5 AS warned
    FROM academic_records JOIN ({build_probabilities_sql(f"({TRAINING_RECORDS})", "record_id")}) USING (record_id) GROUP BY ALL),
outcomes AS (SELECT run_id, student_id, semester - 1 AS semester, scholarship_at_risk = 1 AS falls FROM semesters)
SELECT *, {ratio_or_zero("n_caught", "n_warned")} AS "precision",
       {ratio_or_zero("n_caught", "n_next_at_risk")} AS recall
FROM (
    SELECT coalesce(department, 'unknown') AS department, scholarship_at_risk AS at_risk_now, count(*) AS n_pairs,
           count(*) FILTER (warned) AS n_warned, count(*) FILTER (falls) AS n_next_at_risk,
           count(*) FILTER (warned AND falls) AS n_caught
    FROM semesters JOIN flags USING (run_id, student_id, semester) JOIN outcomes USING (run_id, student_id, semester)
    GROUP BY 1, 2)
"""
