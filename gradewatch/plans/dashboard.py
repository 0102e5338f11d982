"""Dashboard queries and other reports on the stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.jobs.dashboard import unpivot_panels, refresh_dashboard
from gradewatch.jobs.standings import publish_standings
from gradewatch.jobs.stored_view import StoredSemesterView
from gradewatch.operators import correlation, progression, reports
from gradewatch.operators.ledger import flag_pending_records
from gradewatch.operators.views import VIEW_SOURCE_COLUMNS, build_semester_view
from gradewatch.plans.workspace import Workspace
from gradewatch.schema import RUN_SEMESTER_KEY
from gradewatch.sources.tables import TableFolder


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("academic_records")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every dashboard table and return all metrics in long format."""
    workspace = Workspace(spark, data_dir)
    records = workspace.tables.read_or_empty("academic_records")
    return unpivot_panels(
        refresh_dashboard(records, workspace.tables.catalog(), workspace.export)
    )


def student_semester_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student and semester, aggregated across runs, for the dashboard charts."""
    return build_semester_view(_read_records(spark, data_dir))


def run_semester_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run, student and semester, so that reused ids do not merge different students."""
    return build_semester_view(_read_records(spark, data_dir), RUN_SEMESTER_KEY)


def semester_view_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the view for earlier runs, merge in the pending runs, and return each row with its merge action."""
    workspace = Workspace(spark, data_dir)
    earlier_records, pending_records = workspace.split_records(
        "run_id", *VIEW_SOURCE_COLUMNS
    )
    view = StoredSemesterView(spark, workspace.output.path)
    initial_merge = view.merge(earlier_records)
    view.merge(pending_records)
    return view.read(since_merge=initial_merge)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs: record count, student count, at-risk rate and the latest model's ROC-AUC."""
    tables = TableFolder(spark, data_dir)
    semesters = reports.semester_sizes(tables.read("academic_records"))
    return reports.headline_figures(semesters, tables.read("model_registry"))


def approx_student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student counts per run and overall; cheap enough to refresh after every batch."""
    return reports.estimate_student_counts(_read_records(spark, data_dir))


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, student and semester counts and the at-risk rate of every stored run."""
    return reports.run_summaries(_read_records(spark, data_dir))


def risk_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student-semesters at risk and not at risk in each department."""
    return reports.risk_by_department(student_semester_view(spark, data_dir))


def cgpa_by_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean CGPA per semester and compare it with the risk threshold."""
    return reports.cgpa_by_semester(student_semester_view(spark, data_dir))


def fee_status_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute at-risk rates by department and fee payment status."""
    return reports.fee_status_risk(student_semester_view(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric risk signals and the label."""
    return correlation.compute_correlation_matrix(_read_records(spark, data_dir))


def course_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate and mean grade points per course."""
    return reports.course_failure_rates(_read_records(spark, data_dir))


def previous_gpa_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry each student's CGPA forward to the next semester and compute the change from it."""
    return progression.carry_forward_gpa(_read_records(spark, data_dir))


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk status transitions between consecutive semesters, including unchanged statuses."""
    return progression.count_risk_transitions(_read_records(spark, data_dir))


def publish_student_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish student standings without the pending runs, republish with them, and read back the output."""
    workspace = Workspace(spark, data_dir)
    records = workspace.tables.read("academic_records")
    flagged = flag_pending_records(records, workspace.tables.flagged_ledger())
    publish_standings(
        flagged.filter(~F.col("is_pending").eqNullSafe(True)), workspace.export
    )
    return publish_standings(records, workspace.export)
