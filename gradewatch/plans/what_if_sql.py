"""DuckDB SQL equivalents of the what-if profile queries."""

from gradewatch.plans.common_sql import clip_sql, letter_grade, round_sql
from gradewatch.plans.scoring_sql import (
    build_contributions_sql,
    build_probabilities_sql,
)

_SCORE = """0.35 * midterm_score + 0.20 * assignment_average + 0.15 * quiz_average + 0.20 * attendance_rate
            + previous_sem_gpa + 0.8 * study_hours_per_week - 0.9 * extracurricular_load
            + 0.6 * mental_health_score"""


def _with_projected_features(profiles: str) -> str:
    return f"""(
    SELECT *, {letter_grade("composite_score")} AS grade_category,
           {clip_sql("previous_sem_gpa + (composite_score - 65) / 20", 0, 10)} AS cgpa_this_semester,
           cgpa_this_semester - previous_sem_gpa AS cgpa_trend
    FROM (SELECT *, {round_sql(_SCORE, 6)} AS composite_score FROM {profiles}))"""


_PROFILES = _with_projected_features("what_if_profiles")

PROJECTED_FEATURES = f"""
SELECT profile_id, composite_score, grade_category, cgpa_this_semester, cgpa_trend FROM {_PROFILES}
"""

PROFILE_PREDICTIONS = f"""
WITH factors AS (
    SELECT profile_id, list(feature ORDER BY contribution_rank) AS top_features,
           list(contribution ORDER BY contribution_rank) AS top_contributions
    FROM ({build_contributions_sql(_PROFILES, "profile_id")}) WHERE contribution_rank <= 8 GROUP BY profile_id)
SELECT profile_id, grade_category, cgpa_this_semester, risk_probability,
       CASE WHEN risk_probability >= 0.5 THEN 'AT RISK' ELSE 'SAFE' END AS verdict,
       greatest(risk_probability, 1 - risk_probability) AS verdict_probability, top_features, top_contributions
FROM {_PROFILES} JOIN ({build_probabilities_sql(_PROFILES, "profile_id")}) USING (profile_id) JOIN factors USING (profile_id)
"""

STUDY_HOURS_NEEDED = f"""
WITH flagged AS MATERIALIZED (
    SELECT profile_id, risk_probability FROM ({build_probabilities_sql(_PROFILES, "profile_id")})
    WHERE risk_probability >= 0.5),
attempts AS (
    SELECT * REPLACE (weekly::DOUBLE AS study_hours_per_week)
    FROM (SELECT *, unnest(range(3, 36))::INT AS weekly FROM what_if_profiles SEMI JOIN flagged USING (profile_id))
    WHERE weekly > study_hours_per_week),
safe AS (
    SELECT profile_id, min(weekly) AS hours_needed, arg_min(risk_probability, weekly) AS probability_then
    FROM ({build_probabilities_sql(_with_projected_features("attempts"), "profile_id, weekly")})
    WHERE risk_probability < 0.5 GROUP BY profile_id)
SELECT * FROM flagged LEFT JOIN safe USING (profile_id)
"""

SEMESTER_PROJECTION = f"""
WITH RECURSIVE semesters AS (
    SELECT *, 1 AS semesters_ahead FROM what_if_profiles
    UNION ALL
    SELECT * EXCLUDE (composite_score, grade_category, cgpa_this_semester, cgpa_trend)
             REPLACE ({clip_sql("cgpa_this_semester", 4, 10)} AS previous_sem_gpa,
                      semesters_ahead + 1 AS semesters_ahead)
    FROM {_with_projected_features("semesters")} WHERE semesters_ahead < 4)
SELECT profile_id, semesters_ahead, previous_sem_gpa, cgpa_this_semester AS projected_cgpa,
       {round_sql("cgpa_this_semester", 6)} < 6 AS below_threshold
FROM {_with_projected_features("semesters")}
"""
