"""Column roles and the declared schema of every table that the library reads or writes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

LABEL = "scholarship_at_risk"
PROBABILITY = "risk_probability"
PREDICTION = "scholarship_at_risk_pred"

# Some runs restart their student numbering, so only keys that include run_id uniquely identify a student.
STUDENT_SEMESTER_KEY = ("student_id", "semester")
RUN_SEMESTER_KEY = ("run_id", *STUDENT_SEMESTER_KEY)
COURSE_ROW_KEY = (*RUN_SEMESTER_KEY, "course_id")

# Feature columns, in model input order.
CATEGORICAL_FEATURES = (
    "department",
    "scholarship_tier",
    "family_income_bracket",
    "fee_payment_status",
    "grade_category",
)
NUMERIC_FEATURES = (
    "year",
    "midterm_score",
    "attendance_rate",
    "assignment_average",
    "quiz_average",
    "study_hours_per_week",
    "extracurricular_load",
    "previous_sem_gpa",
    "counselling_sessions_attended",
    "library_usage_hours_per_week",
    "hostel_resident",
    "mental_health_score",
    "cgpa_this_semester",
    "cgpa_trend",
)
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Model kinds, in tie-break order for model selection.
LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
MODEL_KINDS = (LOGISTIC_REGRESSION, RANDOM_FOREST, GRADIENT_BOOSTING)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def make_unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def require_columns(df: DataFrame, required: tuple[str, ...]) -> None:
    """Fail fast with a ``MissingColumnsError`` that lists every required column missing from ``df``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"the input lacks these columns: {', '.join(missing)}"
        )


def struct_of(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


ACADEMIC_RECORDS = struct_of(
    record_id=LONG,
    student_id=TEXT,
    semester=INT,
    department=TEXT,
    year=INT,
    scholarship_tier=TEXT,
    family_income_bracket=TEXT,
    fee_payment_status=TEXT,
    hostel_resident=INT,
    counselling_sessions_attended=INT,
    mental_health_score=DOUBLE,
    library_usage_hours_per_week=DOUBLE,
    course_id=TEXT,
    credit_value=INT,
    midterm_score=DOUBLE,
    attendance_rate=DOUBLE,
    assignment_average=DOUBLE,
    quiz_average=DOUBLE,
    study_hours_per_week=DOUBLE,
    extracurricular_load=DOUBLE,
    previous_sem_gpa=DOUBLE,
    prerequisite_grade=DOUBLE,
    course_difficulty_index=DOUBLE,
    grade_category=TEXT,
    grade_point=INT,
    cgpa_this_semester=DOUBLE,
    cgpa_trend=DOUBLE,
    failed_courses_this_semester=INT,
    scholarship_at_risk=INT,
    run_id=TEXT,
)

# Columns added to each raw course row during ingestion.
DERIVED_COLUMNS = (
    "record_id",
    "grade_category",
    "grade_point",
    "cgpa_this_semester",
    "cgpa_trend",
    "failed_courses_this_semester",
    LABEL,
)


def _get_stored_types(
    *names: str, without: tuple[str, ...] = ()
) -> dict[str, DataType]:
    return {
        name: ACADEMIC_RECORDS[name].dataType for name in names if name not in without
    }


COURSE_MARKS = struct_of(
    **(
        _get_stored_types(*ACADEMIC_RECORDS.names, without=DERIVED_COLUMNS)
        | {"hostel_resident": TEXT}
    ),
    recorded_at=TIMESTAMP,
)
SCORING_ROWS = struct_of(
    request_id=LONG,
    requested_at=TIMESTAMP,
    **_get_stored_types(*STUDENT_SEMESTER_KEY, "course_id", *FEATURES),
    advisor_note=TEXT,
)
WHAT_IF_PROFILES = struct_of(
    profile_id=LONG,
    **(
        _get_stored_types(*FEATURES, without=DERIVED_COLUMNS)
        | {"hostel_resident": BOOLEAN}
    ),
)
DATA_RUNS = struct_of(run_id=TEXT, created_at=TIMESTAMP, n_records=LONG)
TRAIN_MARKERS = struct_of(models_dir=TEXT, marker_text=TEXT)
UPLOAD_LINES = struct_of(file_name=TEXT, line_no=LONG, line_text=TEXT)
HOLDOUT_SCORES = struct_of(
    trial_id=TEXT,
    model_name=TEXT,
    **_get_stored_types(*RUN_SEMESTER_KEY, LABEL),
    score=DOUBLE,
)

METRICS = struct_of(
    roc_auc=DOUBLE,
    precision=DOUBLE,
    recall=DOUBLE,
    f1=DOUBLE,
    confusion_matrix=ArrayType(ArrayType(LONG)),
)
# model_name is the legacy name for selected_model; trial_id is set for trial winners only.
MODEL_REGISTRY = struct_of(
    entry_no=LONG,
    version=LONG,
    model_path=TEXT,
    trained_at=TEXT,
    n_training_records=LONG,
    selection_metric=TEXT,
    selected_model=TEXT,
    model_name=TEXT,
    metrics=METRICS,
    trial_id=TEXT,
)

MODEL_INPUT = struct_of(
    feature=TEXT,
    source_column=TEXT,
    fill_value=DOUBLE,
    weight=DOUBLE,
    importance=DOUBLE,
)
TREE_NODE = struct_of(
    feature_no=INT, threshold=DOUBLE, left_node=INT, right_node=INT, leaf_value=DOUBLE
)
MODEL_ARTIFACTS = struct_of(
    model_path=TEXT,
    model_kind=TEXT,
    intercept=DOUBLE,
    features=ArrayType(MODEL_INPUT),
    trees=ArrayType(ArrayType(TREE_NODE)),
)
