"""DuckDB SQL equivalents of the CSV file queries."""

from gradewatch.operators.uploads import TEXT_COLUMNS, VALUE_COLUMNS
from gradewatch.plans.common_sql import render_for_each, present
from gradewatch.plans.registry_sql import LATEST_ENTRY
from gradewatch.plans.scoring_sql import build_probabilities_sql
from gradewatch.schema import DOUBLE, FEATURES, NUMERIC_FEATURES, SCORING_ROWS, TEXT

_SPLIT_LINES = """
SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       first(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS header
FROM (
    SELECT *, len(regexp_extract_all(line_text, '"')) % 2 = 0 AS balanced,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM upload_lines)
"""

COLUMN_CHECK = f"""
SELECT file_name, len(header)::INT AS n_columns, n_data_lines,
       [feature FOR feature IN {list(FEATURES)} IF NOT list_contains(header, feature)] AS missing_columns,
       [field FOR field IN header IF field NOT IN {FEATURES}] AS extra_columns,
       list_has_all(header, {list(FEATURES)}) AS accepted
FROM (SELECT file_name, header, count(*) FILTER (NOT is_header AND line_text <> '') AS n_data_lines
      FROM ({_SPLIT_LINES}) GROUP BY ALL)
"""

_FIELD = "fields[list_position(header, '{name}')]"
_TEXT = f"CASE WHEN {_FIELD} NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null') THEN {_FIELD} END AS {{name}}"
_IS_NUMBER = """({name} IS NULL OR regexp_full_match({name}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast({name} AS DOUBLE)) IS TRUE)"""
_RECORDS = f"""
WITH texts AS (
    SELECT *, {render_for_each(_TEXT, VALUE_COLUMNS)} FROM ({_SPLIT_LINES}) WHERE NOT is_header AND line_text <> ''),
flagged AS (
    SELECT * REPLACE (CASE hostel_resident WHEN 'True' THEN '1' WHEN 'False' THEN '0' ELSE hostel_resident END
                      AS hostel_resident)
    FROM texts),
checked AS (
    SELECT *, balanced AND len(fields) = len(header) AND {render_for_each(_IS_NUMBER, NUMERIC_FEATURES, " AND ")}
              AS readable
    FROM flagged)
SELECT file_name, line_no, header, readable,
       {render_for_each("CASE WHEN readable THEN {name} END AS {name}", TEXT_COLUMNS)},
       {render_for_each("CASE WHEN readable THEN try_cast({name} AS DOUBLE) END AS {name}", NUMERIC_FEATURES)}
FROM checked
"""

TYPED_LINES = f"SELECT * EXCLUDE (header) FROM ({_RECORDS})"

TRENDS_WITH_FALLBACK = f"""
SELECT file_name, line_no, NOT list_contains(header, 'cgpa_trend') AS derived,
       CASE WHEN NOT derived THEN cgpa_trend
            WHEN list_contains(header, 'previous_sem_gpa') THEN cgpa_this_semester - previous_sem_gpa
            ELSE cgpa_this_semester END AS cgpa_trend
FROM ({_RECORDS}) WHERE readable AND list_has_any(header, ['cgpa_trend', 'cgpa_this_semester'])
"""

SCORED_LINES = f"""
WITH judged AS MATERIALIZED (
    SELECT *, CASE WHEN NOT list_has_all(header, {list(FEATURES)}) THEN 'rejected_file'
                   WHEN readable THEN 'scored' ELSE 'bad_line' END AS status
    FROM ({_RECORDS})),
good AS (SELECT * FROM judged WHERE status = 'scored')
SELECT file_name, line_no, status, (SELECT version FROM ({LATEST_ENTRY})) AS model_version,
       risk_probability, scholarship_at_risk_pred
FROM judged LEFT JOIN ({build_probabilities_sql("good", "file_name, line_no")}) USING (file_name, line_no)
"""

_STRING_COLUMNS = [field.name for field in SCORING_ROWS if field.dataType == TEXT]
_DOUBLE_COLUMNS = [field.name for field in SCORING_ROWS if field.dataType == DOUBLE]
ROUND_TRIP_REQUESTS = f"""
SELECT * REPLACE ({render_for_each("nullif({name}, '') AS {name}", _STRING_COLUMNS)},
                  {render_for_each(present("{name}") + " AS {name}", _DOUBLE_COLUMNS)})
FROM scoring_rows
"""
