"""Reference DuckDB SQL for the training data preprocessing steps."""

from gradewatch.plans.common_sql import render_for_each, present
from gradewatch.schema import (
    ACADEMIC_RECORDS,
    CATEGORICAL_FEATURES,
    DOUBLE,
    FEATURES,
    NUMERIC_FEATURES,
)

_DOUBLE_COLUMNS = [
    name for name in NUMERIC_FEATURES if ACADEMIC_RECORDS[name].dataType == DOUBLE
]

TRAINING_RECORDS = f"""
SELECT * REPLACE ({render_for_each(present("{name}") + " AS {name}", _DOUBLE_COLUMNS)},
                  coalesce(hostel_resident, 0) AS hostel_resident,
                  coalesce(scholarship_at_risk, 0) AS scholarship_at_risk)
FROM (SELECT record_id, student_id, semester, run_id, {", ".join(FEATURES)}, scholarship_at_risk
      FROM academic_records)
"""


def unpivot_features(source_table: str, key: str) -> str:
    """Return SQL that unpivots to one row per ``key`` and feature, with the value in ``category`` or ``amount``."""
    categorical_exprs = [*CATEGORICAL_FEATURES, *["NULL"] * len(NUMERIC_FEATURES)]
    numeric_exprs = [
        *["NULL"] * len(CATEGORICAL_FEATURES),
        *map(present, NUMERIC_FEATURES),
    ]
    return f"""
    SELECT {key}, unnest({list(FEATURES)}) AS source_column,
           unnest([{", ".join(categorical_exprs)}]) AS category, unnest([{", ".join(numeric_exprs)}]) AS amount
    FROM {source_table}"""


_CATEGORICAL_FILL = """
    SELECT '{name}' AS feature, first({name} ORDER BY n DESC, {name}) AS fill_value,
           coalesce(max(n), 0) AS n_fill_value, count(*) AS n_categories,
           (SELECT count(*) - count({name}) FROM academic_records) AS n_missing
    FROM (SELECT {name}, count(*) AS n FROM academic_records WHERE {name} IS NOT NULL GROUP BY {name})"""
CATEGORICAL_FILLS = render_for_each(
    _CATEGORICAL_FILL, CATEGORICAL_FEATURES, " UNION ALL "
)

_NUMERIC_FILL = """
    SELECT '{name}' AS feature, median({name}::DOUBLE) AS fill_value, count({name}) AS n_present,
           count(*) - count({name}) AS n_missing
    FROM records"""
NUMERIC_FILLS = f"""
WITH records AS ({TRAINING_RECORDS}) {render_for_each(_NUMERIC_FILL, NUMERIC_FEATURES, " UNION ALL ")}
"""

_IMPUTE_MODE = "coalesce({name}, (SELECT fill_value FROM modes WHERE feature = '{name}')) AS {name}"
_IMPUTE_MEDIAN = "coalesce({name}, (SELECT fill_value FROM medians WHERE feature = '{name}')) AS {name}"
IMPUTED_RECORDS = f"""
WITH stored AS ({TRAINING_RECORDS}), modes AS ({CATEGORICAL_FILLS}), medians AS ({NUMERIC_FILLS}),
filled AS (
    SELECT record_id, {render_for_each(_IMPUTE_MODE, CATEGORICAL_FEATURES)}, {render_for_each(_IMPUTE_MEDIAN, NUMERIC_FEATURES)} FROM stored)
SELECT filled.*,
       {render_for_each("(stored.{name} IS NULL AND filled.{name} IS NOT NULL)::INT", FEATURES, " + ")} AS n_filled
FROM filled JOIN stored USING (record_id)
"""

VOCABULARY = f"""
SELECT (row_number() OVER (ORDER BY list_position({list(FEATURES)}, source_column), category) - 1)::INT
           AS input_no,
       CASE WHEN category IS NULL THEN 'num__' || source_column
            ELSE 'cat__' || source_column || '_' || category END AS feature,
       source_column, category
FROM (SELECT DISTINCT source_column, category FROM ({unpivot_features(f"({TRAINING_RECORDS})", "record_id")})
      WHERE category IS NOT NULL OR amount IS NOT NULL)
"""

FEATURE_VECTORS = f"""
WITH vectors AS (
    SELECT request_id,
           list(CASE WHEN slots.category IS NULL THEN coalesce(amount, medians.fill_value)
                     ELSE (coalesce(cells.category, modes.fill_value) = slots.category)::DOUBLE END
                ORDER BY input_no) AS features
    FROM ({unpivot_features("(SELECT DISTINCT * FROM scoring_rows)", "request_id")}) AS cells
    JOIN ({VOCABULARY}) AS slots USING (source_column)
    LEFT JOIN ({CATEGORICAL_FILLS}) AS modes ON modes.feature = source_column
    LEFT JOIN ({NUMERIC_FILLS}) AS medians ON medians.feature = source_column
    GROUP BY request_id)
SELECT request_id, coalesce(features, []) AS features FROM scoring_rows LEFT JOIN vectors USING (request_id)
"""

CLASS_WEIGHTS = f"""
SELECT record_id, scholarship_at_risk,
       count(*) OVER () / (count(DISTINCT scholarship_at_risk) OVER ()
                           * count(*) OVER (PARTITION BY scholarship_at_risk)) AS class_weight
FROM ({TRAINING_RECORDS})
"""
