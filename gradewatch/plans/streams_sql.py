"""DuckDB SQL for the expected output of the streaming queries after all available input is processed."""

from gradewatch.plans.common_sql import HAS_COMPLETE_KEY
from gradewatch.plans.scoring_sql import LATEST_PROBABILITIES, REQUESTS
from gradewatch.plans.store_sql import IS_PENDING

LANDING_LEDGER = f"""
SELECT run_id, count(*) FILTER ({HAS_COMPLETE_KEY}) AS n_records, count(*) FILTER (NOT {HAS_COMPLETE_KEY}) AS n_set_aside,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM course_marks GROUP BY run_id
"""

NEW_RUNS = f"""
SELECT * FROM (
    SELECT run_id, count(*) AS n_records, min(record_id) AS first_record_id,
           run_id IN (SELECT run_id FROM data_runs) AS in_ledger
    FROM academic_records GROUP BY run_id)
WHERE NOT in_ledger OR {IS_PENDING}
"""

PREDICTIONS = f"""
SELECT request_id, requested_at, student_id, model_version, risk_probability, scholarship_at_risk_pred
FROM {REQUESTS} JOIN ({LATEST_PROBABILITIES}) USING (request_id)
"""
