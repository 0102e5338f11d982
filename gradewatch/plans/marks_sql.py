"""Reference DuckDB SQL for the queries over incoming course marks."""

from gradewatch.operators.marks import MEASURE_RANGES, VALID_CATEGORIES, VALID_RANGES
from gradewatch.plans.common_sql import (
    HAS_COMPLETE_KEY,
    clip_sql,
    letter_grade,
    present,
    ratio_or_zero,
    round_sql,
)

_CHECKS = [
    (name, name, f"IN {valid_values}")
    for name, valid_values in VALID_CATEGORIES.items()
] + [
    (name, present(name), f"BETWEEN {low} AND {high}")
    for name, (low, high) in VALID_RANGES.items()
]
VALIDATION_REPORT = " UNION ALL ".join(f"""
    SELECT run_id, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({value}) AS n_missing,
           count(*) FILTER ({value} NOT {condition}) AS n_invalid
    FROM course_marks GROUP BY run_id""" for name, value, condition in _CHECKS)

_CLIPPED_MEASURES = ", ".join(
    f"{round_sql(clip_sql(present(name), *bounds), 3 if name == 'previous_sem_gpa' else 2, 'round_even')} AS {name}"
    for name, bounds in MEASURE_RANGES.items()
)
_N_CLIPPED = " + ".join(
    f"(({present(name)} NOT BETWEEN {low} AND {high}) IS TRUE)::INT"
    for name, (low, high) in MEASURE_RANGES.items()
)
CLIPPED_MARKS = f"""
SELECT run_id, student_id, semester, course_id, {_CLIPPED_MEASURES}, {_N_CLIPPED} AS n_clipped FROM course_marks
"""

HOSTEL_FLAGS = """
WITH words AS (
    SELECT run_id, student_id, semester, course_id, hostel_resident AS hostel_text,
           lower(trim(hostel_resident, ' ' || chr(9) || chr(10) || chr(13))) AS word
    FROM course_marks)
SELECT * EXCLUDE (word),
       CASE WHEN word IN ('1', 'true', 't', 'yes', 'y') THEN 1
            WHEN word IN ('0', 'false', 'f', 'no', 'n') OR word IS NULL THEN 0 END AS hostel_resident,
       hostel_resident IS NOT NULL AS readable
FROM words
"""

_SCORE = """0.38 * midterm_score + 0.22 * assignment_average + 0.12 * quiz_average + 0.18 * attendance_rate
            + 0.10 * prerequisite_grade - 5 * course_difficulty_index"""
_GRADED = f"""
SELECT *, {letter_grade("composite_score")} AS grade_category,
       CASE grade_category WHEN 'A+' THEN 10 WHEN 'A' THEN 9 WHEN 'B+' THEN 8 WHEN 'B' THEN 7 WHEN 'C+' THEN 6
                           WHEN 'C' THEN 5 WHEN 'D' THEN 4 WHEN 'E' THEN 2 ELSE 0 END AS grade_point
FROM (SELECT *, {round_sql(present(_SCORE), 6)} AS composite_score FROM course_marks)
"""
COURSE_GRADES = f"""
SELECT run_id, student_id, semester, course_id, composite_score, grade_category, grade_point FROM ({_GRADED})
"""

_LOW_ATTENDANCE = f"({round_sql('mean_attendance', 6)} < 65) IS TRUE"


def build_semester_results_sql(graded_table: str) -> str:
    """Return SQL for each student-semester's results and label, given the course rows in ``graded_table``."""
    return f"""
    SELECT *, (cgpa < 6 OR {_LOW_ATTENDANCE} OR failed_courses > 1)::INT AS scholarship_at_risk
    FROM (
        SELECT run_id, student_id, semester, count(*) AS n_courses,
               coalesce(sum(credit_value) FILTER (grade_point IS NOT NULL), 0)::BIGINT AS total_credits,
               {ratio_or_zero("sum(grade_point * credit_value::BIGINT)", "total_credits")} AS cgpa,
               avg({present("attendance_rate")}) AS mean_attendance,
               count(*) FILTER (grade_category IN ('E', 'NC')) AS failed_courses
        FROM {graded_table} WHERE {HAS_COMPLETE_KEY} GROUP BY run_id, student_id, semester)"""


SEMESTER_RISK_LABELS = build_semester_results_sql(f"({_GRADED})")

_STORED_CGPA = round_sql("cgpa", 3, "round_even")
LABELLED_COURSE_ROWS = f"""
SELECT run_id, student_id, semester, course_id, grade_category, grade_point,
       {_STORED_CGPA} AS cgpa_this_semester,
       {round_sql(present(_STORED_CGPA + " - previous_sem_gpa"), 3, "round_even")} AS cgpa_trend,
       failed_courses::INT AS failed_courses_this_semester, scholarship_at_risk
FROM ({_GRADED}) JOIN ({SEMESTER_RISK_LABELS}) USING (run_id, student_id, semester)
"""

RISK_REASON_COUNTS = f"""
SELECT *, 100 * n_student_semesters / sum(n_student_semesters) OVER (PARTITION BY run_id) AS share_pct
FROM (
    SELECT run_id, cgpa < 6 AS low_cgpa, {_LOW_ATTENDANCE} AS low_attendance,
           failed_courses > 1 AS many_failures, count(*) AS n_student_semesters
    FROM ({SEMESTER_RISK_LABELS}) GROUP BY ALL)
"""
