"""DuckDB SQL equivalents of the record store and ledger queries."""

from gradewatch.plans.common_sql import (
    HAS_COMPLETE_KEY,
    render_for_each,
    present,
    round_sql,
)
from gradewatch.plans.marks_sql import (
    LABELLED_COURSE_ROWS,
    SEMESTER_RISK_LABELS,
    build_semester_results_sql,
)
from gradewatch.schema import ACADEMIC_RECORDS, LABEL, NUMERIC_FEATURES

BASELINE_SUMMARY = f"""
WITH sizes AS (
    SELECT run_id, count(*) FILTER ({HAS_COMPLETE_KEY}) AS n_records, count(*) FILTER (NOT {HAS_COMPLETE_KEY}) AS n_set_aside,
           count(DISTINCT student_id) FILTER ({HAS_COMPLETE_KEY}) AS n_students,
           count(DISTINCT semester) FILTER ({HAS_COMPLETE_KEY}) AS n_semesters
    FROM course_marks GROUP BY run_id),
rates AS (SELECT run_id, 100 * avg(scholarship_at_risk) AS rate FROM ({SEMESTER_RISK_LABELS}) GROUP BY run_id)
SELECT sizes.*, coalesce(rate, 0) AS at_risk_pct FROM sizes LEFT JOIN rates USING (run_id)
"""

STORE_AFTER_APPEND = f"""
WITH store AS (
    SELECT run_id, scholarship_at_risk, false AS appended FROM academic_records
    UNION ALL SELECT run_id, scholarship_at_risk, true FROM ({LABELLED_COURSE_ROWS})),
ledger AS (
    SELECT run_id, count(*) FILTER ({HAS_COMPLETE_KEY}) AS n_records FROM course_marks GROUP BY run_id
    UNION ALL SELECT run_id, n_records FROM data_runs ANTI JOIN course_marks USING (run_id))
SELECT run_id, count(appended) AS stored_rows, count(*) FILTER (appended) AS appended_rows,
       count(*) FILTER (scholarship_at_risk = 1) AS at_risk_rows, max(n_records) AS ledger_records
FROM store FULL JOIN ledger USING (run_id) GROUP BY run_id
"""

LEDGER_AFTER_UPSERT = """
SELECT run_id, max(recorded_at) AS created_at, count(*) AS n_records,
       CASE WHEN run_id IN (SELECT run_id FROM data_runs) THEN 'replaced' ELSE 'inserted' END AS action
FROM course_marks GROUP BY run_id
UNION ALL SELECT run_id, created_at, n_records, 'kept' FROM data_runs ANTI JOIN course_marks USING (run_id)
"""

PENDING_RUNS = """
WITH ordered AS (SELECT *, row_number() OVER (ORDER BY created_at, run_id) AS place FROM data_runs),
marked AS (
    SELECT models_dir, coalesce(place, 0) AS trained_up_to
    FROM train_markers
    LEFT JOIN ordered ON run_id = nullif(trim(marker_text, ' ' || chr(9) || chr(10) || chr(13)), ''))
SELECT models_dir, run_id, created_at, place - trained_up_to AS pending_no
FROM marked JOIN ordered ON place > trained_up_to
"""
IS_PENDING = (
    f"run_id IN (SELECT run_id FROM ({PENDING_RUNS}) WHERE models_dir = 'models')"
)

PENDING_RECORD_COUNTS = f"""
SELECT models_dir, count(DISTINCT run_id) AS n_pending_runs, count(record_id) AS new_records,
       count(run_id) > 0 AS retrain_due, arg_max(run_id, pending_no) AS next_marker
FROM train_markers LEFT JOIN ({PENDING_RUNS}) USING (models_dir) LEFT JOIN academic_records USING (run_id)
GROUP BY models_dir
"""

_TRAINED_AND_PENDING_MEANS = f"""
    SELECT '{{name}}' AS feature,
           count(amount) FILTER (NOT pending) AS n_trained, count(amount) FILTER (pending) AS n_pending,
           avg(amount) FILTER (NOT pending) AS trained_mean, avg(amount) FILTER (pending) AS pending_mean
    FROM (SELECT pending, {present("{name}")} AS amount FROM listed)"""
PENDING_FEATURE_MEANS = f"""
WITH listed AS (SELECT *, {IS_PENDING} AS pending FROM academic_records SEMI JOIN data_runs USING (run_id))
SELECT *, pending_mean - trained_mean AS mean_shift
FROM ({render_for_each(_TRAINED_AND_PENDING_MEANS, (*NUMERIC_FEATURES, LABEL), " UNION ALL ")})
"""

LEDGER_RECONCILIATION = """
SELECT run_id, max(n_records) AS ledger_records, count(record_id) AS stored_rows,
       CASE WHEN ledger_records IS NULL THEN 'unlisted' WHEN stored_rows = ledger_records THEN 'match'
            WHEN stored_rows > ledger_records THEN 'more_stored' ELSE 'fewer_stored' END AS status
FROM academic_records FULL JOIN data_runs USING (run_id) GROUP BY run_id
"""

DUPLICATE_COURSE_ROWS = f"""
SELECT run_id, student_id, semester, course_id, count(*) AS n_rows,
       count(DISTINCT struct_pack({", ".join(ACADEMIC_RECORDS.names[1:])})) AS n_variants,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM academic_records WHERE {HAS_COMPLETE_KEY} AND course_id IS NOT NULL
GROUP BY run_id, student_id, semester, course_id HAVING count(*) > 1
"""

STUDENT_ID_COLLISIONS = f"""
WITH run_labels AS (
    SELECT student_id, semester, run_id, max(scholarship_at_risk) AS at_risk
    FROM academic_records WHERE {HAS_COMPLETE_KEY} GROUP BY ALL),
meetings AS (
    SELECT student_id, count(DISTINCT semester) AS shared,
           count(DISTINCT semester) FILTER (one.at_risk <> other.at_risk) AS conflicting
    FROM run_labels AS one JOIN run_labels AS other USING (student_id, semester)
    WHERE one.run_id < other.run_id GROUP BY student_id)
SELECT student_id, count(DISTINCT run_id) AS n_runs, count(*) AS n_records,
       count(DISTINCT department) AS n_departments, coalesce(max(shared), 0) AS n_shared_semesters,
       coalesce(max(conflicting), 0) AS n_conflicting_semesters
FROM academic_records LEFT JOIN meetings USING (student_id)
WHERE student_id IS NOT NULL GROUP BY student_id HAVING n_runs > 1
"""


def _build_imputed_labels_sql(
    grade_point: int, attendance: int, grade: str, low_grade_credits: int
) -> str:
    """Build SQL that labels each semester after imputing missing values; credits default to 2 or 4 by grade point."""
    imputed_sql = f"""(
    SELECT * REPLACE (
        coalesce(grade_point, {grade_point}) AS grade_point, coalesce(grade_category, '{grade}') AS grade_category,
        coalesce({present("attendance_rate")}, {attendance}) AS attendance_rate,
        coalesce(credit_value, if(coalesce(grade_point, {grade_point}) < 6, {low_grade_credits}, 6 - {low_grade_credits}))
            AS credit_value)
    FROM academic_records)"""
    return f"(SELECT run_id, student_id, semester, scholarship_at_risk AS at_risk FROM ({build_semester_results_sql(imputed_sql)}))"


STALE_LABELS = f"""
WITH stored AS (
    SELECT run_id, student_id, semester, list(scholarship_at_risk) AS labels,
           bool_or(grade_point IS NOT NULL AND credit_value IS NOT NULL) AS has_cgpa
    FROM academic_records GROUP BY ALL)
SELECT run_id, student_id, semester, n_courses, total_credits, if(has_cgpa, cgpa, NULL) AS cgpa, mean_attendance,
       failed_courses, if(best.at_risk = worst.at_risk, best.at_risk, NULL) AS scholarship_at_risk,
       list_max(labels) AS stored_label,
       CASE WHEN stored_label IS NULL THEN 'unlabelled' WHEN best.at_risk = worst.at_risk THEN 'stale'
            ELSE 'unverifiable' END AS reason
FROM ({build_semester_results_sql("academic_records")}) AS given
JOIN stored USING (run_id, student_id, semester)
JOIN {_build_imputed_labels_sql(10, 100, "A+", 2)} AS best USING (run_id, student_id, semester)
JOIN {_build_imputed_labels_sql(0, 35, "NC", 4)} AS worst USING (run_id, student_id, semester)
WHERE stored_label IS NULL
   OR list_contains(labels, 1 - if(best.at_risk = worst.at_risk, best.at_risk, given.scholarship_at_risk))
"""

_STORED_CGPA = round_sql("cgpa", 3, "round_even")
REPAIRED_RECORDS = f"""
WITH kept AS (
    SELECT * FROM academic_records AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM academic_records AS later
        WHERE later.run_id = own.run_id AND later.student_id = own.student_id AND later.semester = own.semester
          AND later.course_id = own.course_id AND later.record_id > own.record_id)),
gaps AS (
    SELECT * FROM kept
    WHERE course_id || grade_category IS NULL OR credit_value + grade_point + {present("attendance_rate")} IS NULL),
anew AS (SELECT * FROM ({build_semester_results_sql("kept")}) ANTI JOIN gaps USING (run_id, student_id, semester))
SELECT record_id, run_id, student_id, semester, course_id, n_courses IS NOT NULL AS recomputed,
       if(recomputed, {_STORED_CGPA}, cgpa_this_semester) AS cgpa_this_semester,
       if(recomputed, {round_sql(present(_STORED_CGPA + " - previous_sem_gpa"), 3, "round_even")}, cgpa_trend)
           AS cgpa_trend,
       if(recomputed, failed_courses::INT, failed_courses_this_semester) AS failed_courses_this_semester,
       if(recomputed, anew.scholarship_at_risk, kept.scholarship_at_risk) AS scholarship_at_risk
FROM kept LEFT JOIN anew USING (run_id, student_id, semester)
"""
