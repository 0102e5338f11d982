"""DuckDB SQL equivalents of the scoring and explanation queries."""

from gradewatch.plans.common_sql import HAS_COMPLETE_KEY, first_non_null, round_sql
from gradewatch.plans.features_sql import unpivot_features
from gradewatch.plans.registry_sql import ENTRIES, LATEST_ENTRY, LATEST_MODEL


def build_probabilities_sql(
    relation: str, key: str, models_sql: str = LATEST_MODEL
) -> str:
    """Build SQL that scores each row of ``relation``, identified by ``key``, with each model in ``models_sql``."""
    return f"""
    WITH RECURSIVE models AS ({models_sql}),
    artifacts AS (SELECT * FROM model_artifacts SEMI JOIN models USING (model_path)),
    slots AS (
        SELECT model_path, generate_subscripts(features, 1) - 1 AS feature_no, unnest(features, recursive := true)
        FROM artifacts),
    forest AS (SELECT model_path, unnest(trees) AS tree FROM artifacts),
    levels AS (
        SELECT tree, tree[1] AS node, 0 AS depth FROM forest
        UNION ALL
        SELECT tree, unnest([tree[node.left_node + 1], tree[node.right_node + 1]]), depth + 1
        FROM levels WHERE node.feature_no >= 0),
    inputs AS (
        SELECT {key}, model_path, feature_no, weight,
               coalesce(amount, (feature = 'cat__' || source_column || '_' || category)::DOUBLE, fill_value) AS x
        FROM ({unpivot_features(relation, key)}) JOIN slots USING (source_column)),
    linear AS MATERIALIZED (
        SELECT {key}, model_path, sum(weight * x) AS weighted, list(x ORDER BY feature_no) AS xs
        FROM inputs GROUP BY ALL),
    walks AS (
        SELECT {key}, model_path, tree[list_reduce(
            range(1, (SELECT max(depth) + 2 FROM levels)),
            lambda n, step: CASE WHEN tree[n].feature_no = -1 THEN n
                                 WHEN xs[tree[n].feature_no + 1] <= tree[n].threshold THEN tree[n].left_node + 1
                                 ELSE tree[n].right_node + 1 END)].leaf_value AS leaf_value
        FROM linear JOIN forest USING (model_path)),
    leaves AS (
        SELECT {key}, model_path, sum(leaf_value) AS leaf_sum, avg(leaf_value) AS leaf_mean FROM walks GROUP BY ALL)
    SELECT {key}, model_kind, version AS model_version,
           CASE model_kind WHEN 'logistic_regression' THEN 1 / (1 + exp(-(intercept + weighted)))
                           WHEN 'gradient_boosting' THEN 1 / (1 + exp(-(intercept + leaf_sum)))
                           ELSE leaf_mean END AS risk_probability,
           (risk_probability >= 0.5)::INT AS scholarship_at_risk_pred
    FROM linear JOIN models USING (model_path) LEFT JOIN leaves USING ({key}, model_path)"""


def build_contributions_sql(relation: str, key: str) -> str:
    """Build SQL that ranks and scales the latest model's feature contributions for each row of ``relation``."""
    return f"""
    SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY abs(raw) DESC, feature)::INT AS contribution_rank,
           feature, raw / (max(abs(raw)) OVER (PARTITION BY {key}) + 0.000001) AS contribution
    FROM (
        SELECT {key}, cells.source_column AS feature,
               coalesce(importance * CASE WHEN category IS NULL THEN amount ELSE 1 END, 0) AS raw
        FROM ({unpivot_features(relation, key)}) AS cells
        LEFT JOIN (SELECT unnest(features, recursive := true) FROM ({LATEST_MODEL})) AS slots
            ON slots.feature = coalesce('cat__' || cells.source_column || '_' || category,
                                        'num__' || cells.source_column))"""


REQUESTS = "(SELECT DISTINCT * FROM scoring_rows)"
LATEST_PROBABILITIES = build_probabilities_sql(REQUESTS, "request_id")
_SAVED_MODELS = f"SELECT * FROM ({ENTRIES}) JOIN model_artifacts USING (model_path)"

LATEST_SCORES = f"""
SELECT request_id, student_id, semester, course_id, model_version, risk_probability, scholarship_at_risk_pred
FROM scoring_rows JOIN ({LATEST_PROBABILITIES}) USING (request_id)
"""

_LATEST_MODEL_PER_KIND = f"""
{_SAVED_MODELS} QUALIFY 1 = row_number() OVER (PARTITION BY model_kind ORDER BY version DESC, entry_no)
"""
SCORES_BY_MODEL_KIND = build_probabilities_sql(
    REQUESTS, "request_id", _LATEST_MODEL_PER_KIND
)

_PREVIOUS_MODEL = f"""
{_SAVED_MODELS} WHERE version < (SELECT version FROM ({LATEST_ENTRY})) ORDER BY version DESC, entry_no LIMIT 1
"""
PREDICTION_FLIPS = f"""
SELECT request_id, student_id, previous.model_version AS previous_version, latest.model_version AS latest_version,
       previous.risk_probability AS previous_probability, latest.risk_probability AS latest_probability,
       CASE WHEN latest.risk_probability >= 0.5 THEN 'newly_at_risk' ELSE 'no_longer_at_risk' END AS flip
FROM {REQUESTS}
JOIN ({LATEST_PROBABILITIES}) AS latest USING (request_id)
JOIN ({build_probabilities_sql(REQUESTS, "request_id", _PREVIOUS_MODEL)}) AS previous USING (request_id)
WHERE latest.scholarship_at_risk_pred <> previous.scholarship_at_risk_pred
"""

WATCHLIST = f"""
SELECT *, row_number() OVER (
    PARTITION BY department ORDER BY {round_sql("max_probability", 6)} DESC, student_id, semester) AS watch_rank
FROM (
    SELECT student_id, semester, {first_non_null("department", "request_id")} AS department,
           count(*) AS n_requests, count(*) FILTER (risk_probability >= 0.5) AS n_flagged,
           max(risk_probability) AS max_probability
    FROM {REQUESTS} JOIN ({LATEST_PROBABILITIES}) USING (request_id)
    WHERE {HAS_COMPLETE_KEY} GROUP BY student_id, semester HAVING n_flagged > 0)
"""

TOP_FEATURE_CONTRIBUTIONS = f"SELECT * FROM ({build_contributions_sql(REQUESTS, 'request_id')}) WHERE contribution_rank <= 8"

DEPARTMENT_FACTORS = f"""
SELECT department, feature, count(*) AS n_flagged, avg(contribution) AS mean_contribution,
       count(*) FILTER (contribution_rank <= 8) AS n_in_top_eight
FROM {REQUESTS}
JOIN ({LATEST_PROBABILITIES}) USING (request_id)
JOIN ({build_contributions_sql(REQUESTS, "request_id")}) USING (request_id)
WHERE department IS NOT NULL AND risk_probability >= 0.5 GROUP BY department, feature
"""
