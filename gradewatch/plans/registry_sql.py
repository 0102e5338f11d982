"""DuckDB SQL equivalents of the model registry queries."""

from gradewatch.plans.evaluation_sql import BEST_MODELS, CLASSIFICATION_METRICS

ENTRIES = """
SELECT entry_no, coalesce(version, 0) AS version, replace(model_path, chr(92), '/') AS model_path
FROM model_registry
"""
LATEST_ENTRY = f"SELECT * FROM ({ENTRIES}) ORDER BY version DESC, entry_no LIMIT 1"
LATEST_MODEL = f"SELECT * FROM ({LATEST_ENTRY}) JOIN model_artifacts USING (model_path)"
SAVED_VERSIONS = f"""
SELECT * FROM (SELECT DISTINCT ON (version) * FROM ({ENTRIES}) ORDER BY version, entry_no)
JOIN model_artifacts USING (model_path)
"""
_LAST_SAVED_VERSION = "(SELECT coalesce(max(regexp_extract(model_path, '[0-9]+$')::BIGINT), 0) FROM model_artifacts)"

MODEL_HISTORY = """
WITH versioned AS (SELECT * REPLACE (coalesce(version, 0) AS version) FROM model_registry)
SELECT entry_no, row_number() OVER (ORDER BY version, entry_no)::INT AS timeline_no,
       version, 'v' || version AS version_label,
       coalesce(replace(left(trained_at, 19), 'T', ' '), '') AS trained_at,
       coalesce(n_training_records, 0) AS n_records, coalesce(metrics.roc_auc, 0) AS roc_auc,
       coalesce(selected_model, model_name, 'unknown') AS selected_model,
       CASE WHEN version = max(version) OVER () THEN 'Latest' ELSE 'Previous' END AS status
FROM versioned
"""

PRODUCTION_STATUS = f"""
SELECT entry_no, version, model_path, model_kind IS NOT NULL AS artifact_found, model_kind, next_version
FROM (SELECT {_LAST_SAVED_VERSION} + 1 AS next_version)
LEFT JOIN ({LATEST_ENTRY}) ON true
LEFT JOIN model_artifacts USING (model_path)
"""

TOP_RISK_FACTORS = f"""
SELECT feature, importance, row_number() OVER (ORDER BY importance DESC, feature)::INT AS importance_rank
FROM (SELECT unnest(features, recursive := true) FROM ({LATEST_MODEL}))
QUALIFY importance_rank <= 12
"""

IMPORTANCES_BY_VERSION = f"""
WITH ranked AS (
    SELECT version AS model_version, feature, source_column, model_kind,
           version = (SELECT version FROM ({LATEST_ENTRY})) AS is_latest, importance,
           row_number() OVER (PARTITION BY version ORDER BY importance DESC, feature)::INT AS importance_rank
    FROM (SELECT version, model_kind, unnest(features, recursive := true) FROM ({SAVED_VERSIONS})))
SELECT *, (
    SELECT earlier.importance_rank FROM ranked AS earlier
    WHERE earlier.feature = own.feature
      AND earlier.model_version = (SELECT max(version) FROM ({SAVED_VERSIONS}) WHERE version < own.model_version)
) AS previous_rank
FROM ranked AS own
"""

REGISTRY_WITH_TRIAL_WINNERS = f"""
SELECT entry_no, version, NULL::VARCHAR AS trial_id, selected_model, unnest(metrics) FROM model_registry
UNION ALL
SELECT (SELECT coalesce(max(entry_no), 0) FROM model_registry) + row_number() OVER (ORDER BY best.trial_id),
       {_LAST_SAVED_VERSION} + row_number() OVER (ORDER BY best.trial_id),
       best.trial_id, selected_model, roc_auc, "precision", recall, f1, confusion_matrix
FROM ({BEST_MODELS}) AS best
JOIN ({CLASSIFICATION_METRICS}) AS quality ON quality.trial_id = best.trial_id AND model_name = selected_model
"""
