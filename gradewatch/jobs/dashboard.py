"""Rebuild all dashboard tables from a single snapshot of the record store."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.models.catalog import ModelCatalog
from gradewatch.operators import registry, reports
from gradewatch.operators.correlation import compute_correlation_matrix
from gradewatch.operators.labels import filter_complete_keys
from gradewatch.operators.views import aggregate_partials, finalize_partials
from gradewatch.schema import STUDENT_SEMESTER_KEY
from gradewatch.session import checkpoint, run_concurrently, union_all
from gradewatch.sources.publication import Publication, write_tables

log = logging.getLogger(__name__)

SEMESTER_VIEW = "student_semesters"


def refresh_dashboard(
    records_df: DataFrame, catalog: ModelCatalog, output: Publication
) -> dict[str, DataFrame]:
    """Replace the student-semester view and all panels together; return the published panels.

    The store is scanned once for the correlations and once for everything else. If there are no records or no model,
    the refresh still succeeds and the panels that depend on them are empty.
    """
    other_panels = {
        "correlation": compute_correlation_matrix(records_df),
        "importance": registry.get_top_risk_factors(
            catalog.registry, catalog.artifacts
        ),
        "history": registry.get_model_history(catalog.registry),
    }
    with output.replacement("dashboard") as staging_dir:
        semester_panels, *_ = run_concurrently(
            output.spark,
            [
                lambda: _write_view_and_panels(records_df, catalog, staging_dir),
                lambda: write_tables(other_panels, staging_dir),
                lambda: _warn_if_model_missing(catalog),
            ],
        )
    return {
        name: output.read(name, df.schema)
        for name, df in (semester_panels | other_panels).items()
    }


def _write_view_and_panels(
    records_df: DataFrame, catalog: ModelCatalog, output_dir: str
) -> dict[str, DataFrame]:
    # Rows with a null student or semester count towards the KPIs but are excluded from the view.
    aggregated_df = checkpoint(
        finalize_partials(aggregate_partials(records_df), STUDENT_SEMESTER_KEY)
    )
    if aggregated_df.isEmpty():
        log.warning("The record store is absent or empty, so its panels are empty")
    view_df = filter_complete_keys(aggregated_df)
    panels = {
        "kpi": reports.headline_figures(aggregated_df, catalog.registry),
        "department": reports.risk_by_department(view_df),
        "cgpa": reports.cgpa_by_semester(view_df),
        "fee": reports.fee_status_risk(view_df),
    }
    write_tables({SEMESTER_VIEW: view_df, **panels}, output_dir)
    return panels


def _warn_if_model_missing(catalog: ModelCatalog) -> None:
    status = registry.get_production_status(catalog.registry, catalog.artifacts).first()
    if status.entry_no is None:
        log.warning(
            "The model registry is absent or empty, so the model panels are empty"
        )
    elif not status.artifact_found:
        log.warning(
            "The artifact of model version %d is gone, so there are no risk factors",
            status.version,
        )


def unpivot_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Unpivot all panel metrics into rows of ``panel``, ``item``, ``detail`` and ``amount``."""

    def to_long_format(
        panel: str, df: DataFrame, item_column: str, detail: Column, amount_column: str
    ) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"),
            F.col(item_column).cast("string").alias("item"),
            detail.cast("string").alias("detail"),
            F.col(amount_column).cast("double").alias("amount"),
        )

    kpis_df = panels["kpi"].unpivot([], None, "figure", "value")
    counts_df = panels["department"].unpivot(
        "department", ["at_risk", "not_at_risk"], "verdict", "count"
    )
    empty_detail = F.lit("")
    panel_dfs = [
        to_long_format("kpi", kpis_df, "figure", empty_detail, "value"),
        to_long_format(
            "department", counts_df, "department", F.col("verdict"), "count"
        ),
        to_long_format("cgpa", panels["cgpa"], "semester", empty_detail, "mean_cgpa"),
        to_long_format(
            "fee",
            panels["fee"],
            "department",
            F.col("fee_payment_status"),
            "risk_rate_pct",
        ),
        to_long_format(
            "correlation",
            panels["correlation"],
            "feature_a",
            F.col("feature_b"),
            "correlation",
        ),
        to_long_format(
            "importance", panels["importance"], "feature", empty_detail, "importance"
        ),
        to_long_format(
            "history", panels["history"], "version_label", F.col("entry_no"), "roc_auc"
        ),
    ]
    return union_all(panel_dfs)
