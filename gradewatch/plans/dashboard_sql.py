"""Reference DuckDB SQL for the dashboard queries and other reports."""

from gradewatch.operators.correlation import RISK_SIGNALS
from gradewatch.plans.common_sql import (
    HAS_COMPLETE_KEY,
    clip_sql,
    first_non_null,
    render_for_each,
    present,
    round_sql,
)
from gradewatch.plans.registry_sql import MODEL_HISTORY, TOP_RISK_FACTORS
from gradewatch.plans.store_sql import IS_PENDING

_VIEW_COLUMNS = f"""
    count(*) AS n_records, max(scholarship_at_risk) AS scholarship_at_risk,
    {first_non_null(present("cgpa_this_semester"))} AS cgpa_this_semester,
    avg({present("attendance_rate")}) AS attendance_rate,
    {first_non_null("department")} AS department, {first_non_null("fee_payment_status")} AS fee_payment_status"""

STUDENT_SEMESTER_VIEW = f"""
SELECT student_id, semester, {_VIEW_COLUMNS} FROM academic_records WHERE {HAS_COMPLETE_KEY} GROUP BY ALL
"""

RUN_SEMESTER_VIEW = f"""
SELECT run_id, student_id, semester, {_VIEW_COLUMNS} FROM academic_records WHERE {HAS_COMPLETE_KEY} GROUP BY ALL
"""

MERGED_SEMESTER_VIEW = f"""
SELECT student_id, semester, {_VIEW_COLUMNS},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT *, {IS_PENDING} AS is_new FROM academic_records) WHERE {HAS_COMPLETE_KEY} GROUP BY student_id, semester
"""

KPI_SUMMARY = f"""
SELECT count(*) AS n_records, count(DISTINCT student_id) AS n_students,
       coalesce((SELECT 100 * avg(scholarship_at_risk) FROM ({STUDENT_SEMESTER_VIEW})), 0) AS at_risk_pct,
       coalesce((SELECT arg_max(roc_auc, timeline_no) FROM ({MODEL_HISTORY})), 0) AS latest_roc_auc
FROM academic_records
"""

RUN_SUMMARIES = f"""
WITH rates AS (SELECT run_id, 100 * avg(scholarship_at_risk) AS rate FROM ({RUN_SEMESTER_VIEW}) GROUP BY run_id)
SELECT run_id, count(*) AS n_records, count(DISTINCT student_id) AS n_students,
       count(DISTINCT semester) AS n_semesters, coalesce(max(rate), 0) AS at_risk_pct
FROM academic_records LEFT JOIN rates USING (run_id) GROUP BY run_id
"""

RISK_BY_DEPARTMENT = f"""
SELECT department, count(*) FILTER (scholarship_at_risk = 1) AS at_risk,
       count(*) FILTER (scholarship_at_risk = 0) AS not_at_risk, 100 * avg(scholarship_at_risk) AS at_risk_pct
FROM ({STUDENT_SEMESTER_VIEW}) WHERE department IS NOT NULL GROUP BY department
"""

CGPA_BY_SEMESTER = f"""
SELECT semester, count(*) AS n_students, avg(cgpa_this_semester) AS mean_cgpa,
       {round_sql("mean_cgpa", 6)} < 6 AS below_threshold
FROM ({STUDENT_SEMESTER_VIEW}) GROUP BY semester
"""

FEE_STATUS_RISK = f"""
SELECT department, fee_payment_status, count(*) AS n_student_semesters,
       100 * avg(scholarship_at_risk) AS risk_rate_pct
FROM ({STUDENT_SEMESTER_VIEW}) WHERE department IS NOT NULL AND fee_payment_status IS NOT NULL GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT record_id, unnest({list(RISK_SIGNALS)}) AS feature,
           unnest([{render_for_each(present("{name}"), RISK_SIGNALS)}]) AS amount
    FROM academic_records),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           CASE WHEN b.amount IS NOT NULL THEN a.amount END AS x,
           CASE WHEN a.amount IS NOT NULL THEN b.amount END AS y
    FROM cells AS a JOIN cells AS b USING (record_id))
SELECT feature_a, feature_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY feature_a, feature_b
"""

DASHBOARD_NUMBERS = f"""
SELECT 'kpi' AS panel, unnest(['n_records', 'n_students', 'at_risk_pct', 'latest_roc_auc']) AS item,
       '' AS detail, unnest([n_records, n_students, at_risk_pct, latest_roc_auc]) AS amount
FROM ({KPI_SUMMARY})
UNION ALL SELECT 'department', department, unnest(['at_risk', 'not_at_risk']), unnest([at_risk, not_at_risk])
FROM ({RISK_BY_DEPARTMENT})
UNION ALL SELECT 'cgpa', semester::VARCHAR, '', mean_cgpa FROM ({CGPA_BY_SEMESTER})
UNION ALL SELECT 'fee', department, fee_payment_status, risk_rate_pct FROM ({FEE_STATUS_RISK})
UNION ALL SELECT 'correlation', feature_a, feature_b, correlation FROM ({CORRELATION_MATRIX})
UNION ALL SELECT 'importance', feature, '', importance FROM ({TOP_RISK_FACTORS})
UNION ALL SELECT 'history', version_label, entry_no::VARCHAR, roc_auc FROM ({MODEL_HISTORY})
"""

COURSE_FAILURE_RATES = """
SELECT course_id, count(*) AS n_records, count(DISTINCT student_id) AS n_students,
       count(grade_category) AS n_graded, count(*) FILTER (grade_category IN ('E', 'NC')) AS n_failed,
       100 * n_failed / nullif(n_graded, 0) AS fail_pct, avg(grade_point) AS mean_grade_point
FROM academic_records WHERE course_id IS NOT NULL GROUP BY course_id
"""

CARRIED_GPA = f"""
WITH semesters AS (SELECT run_id, student_id, semester, cgpa_this_semester AS cgpa FROM ({RUN_SEMESTER_VIEW}))
SELECT later.*, {clip_sql("earlier.cgpa", 4, 10)} AS carried_gpa,
       {round_sql("later.cgpa - carried_gpa", 3, "round_even")} AS cgpa_change
FROM semesters AS later ASOF LEFT JOIN semesters AS earlier
    ON later.run_id = earlier.run_id AND later.student_id = earlier.student_id
    AND later.semester > earlier.semester
"""

RISK_TRANSITIONS = f"""
WITH labelled AS (SELECT * FROM ({RUN_SEMESTER_VIEW}) WHERE scholarship_at_risk IS NOT NULL)
SELECT *, 100 * n_pairs / sum(n_pairs) OVER (PARTITION BY semester, at_risk) AS share_pct
FROM (
    SELECT earlier.semester, earlier.scholarship_at_risk AS at_risk,
           later.scholarship_at_risk AS next_at_risk, count(*) AS n_pairs
    FROM labelled AS earlier JOIN labelled AS later USING (run_id, student_id)
    WHERE later.semester = earlier.semester::BIGINT + 1 GROUP BY ALL)
"""

STUDENT_STANDINGS = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (scholarship_at_risk = 1) OVER from_the_end AS risky_since,
           max(semester) OVER from_the_end - semester + 1 AS semesters_since
    FROM ({RUN_SEMESTER_VIEW}) WINDOW from_the_end AS (PARTITION BY run_id, student_id ORDER BY semester DESC))
SELECT run_id, student_id, count(*) AS n_semesters, max(risky_since) AS n_at_risk, max(semester) AS last_semester,
       first(cgpa_this_semester ORDER BY semester DESC) AS last_cgpa,
       min(semester) FILTER (scholarship_at_risk = 1) AS first_risk_semester,
       count(*) FILTER (risky_since = semesters_since) AS risk_streak
FROM counted GROUP BY run_id, student_id
"""
