"""Validation and cleaning of incoming course marks before they are graded and stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.grading import CARRIED_GPA_RANGE, GPA_DECIMALS
from gradewatch.functions.scalars import (
    clip,
    present,
    round_decimal,
    parse_boolean_flag,
)

# Allowed values for each categorical column.
VALID_CATEGORIES = {
    "department": ("CS", "ECE", "ME", "CE", "EE"),
    "scholarship_tier": ("Merit-100%", "Merit-75%", "Merit-50%", "Need-Based"),
    "family_income_bracket": ("low", "lower_mid", "mid", "upper_mid"),
    "fee_payment_status": ("on_time", "late", "defaulted"),
}

# Inclusive bounds for each student measure.
MEASURE_RANGES = {
    "midterm_score": (0, 100),
    "assignment_average": (0, 100),
    "quiz_average": (0, 100),
    "attendance_rate": (35, 100),
    "prerequisite_grade": (30, 98),
    "study_hours_per_week": (3, 35),
    "library_usage_hours_per_week": (0.5, 30),
    "extracurricular_load": (0, 10),
    "mental_health_score": (1, 10),
    "previous_sem_gpa": CARRIED_GPA_RANGE,
}
MEASURE_DECIMALS = 2

# Administrative fields are also range-checked, but clipping cannot correct their invalid values.
VALID_RANGES = MEASURE_RANGES | {
    "year": (1, 4),
    "credit_value": (2, 4),
    "counselling_sessions_attended": (0, 5),
    "course_difficulty_index": (0.25, 0.95),
}


def clip_and_round(marks: DataFrame) -> DataFrame:
    """Clip each measure to its range, round to storage precision, and count clipped values in ``n_clipped``.

    Missing measures become null rather than a range bound. Rounding is half-even.
    """
    clipped = {
        name: clip(present(name), low, high)
        for name, (low, high) in MEASURE_RANGES.items()
    }
    n_clipped = sum(
        F.when(_is_invalid(name), 1).otherwise(0) for name in MEASURE_RANGES
    )
    decimals = dict.fromkeys(MEASURE_RANGES, MEASURE_DECIMALS) | {
        "previous_sem_gpa": GPA_DECIMALS
    }
    return marks.withColumns({**clipped, "n_clipped": n_clipped}).withColumns(
        {
            name: round_decimal(F.col(name), digits, half_even=True)
            for name, digits in decimals.items()
        }
    )


def parse_hostel_flag(marks: DataFrame) -> DataFrame:
    """Parse ``hostel_resident`` as 0 or 1, keeping the raw value in ``hostel_text`` and flagging success in ``readable``."""
    raw_value = F.col("hostel_resident")
    parsed = marks.withColumns(
        {"hostel_text": raw_value, "hostel_resident": parse_boolean_flag(raw_value)}
    )
    return parsed.withColumn("readable", F.col("hostel_resident").isNotNull())


def build_validation_report(marks: DataFrame) -> DataFrame:
    """Count missing and invalid values per run and validated column in a single pass."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(
                F.isnull(name if name in VALID_CATEGORIES else present(name))
            ).alias("n_missing"),
            F.count_if(_is_invalid(name)).alias("n_invalid"),
        )
        for name in (*VALID_CATEGORIES, *VALID_RANGES)
    ]
    run_stats = marks.groupBy("run_id").agg(F.array(*column_stats).alias("findings"))
    return run_stats.select("run_id", F.inline("findings"))


def _is_invalid(name: str) -> Column:
    """Return true for a value outside the column's allowed categories or range, and null for a missing value."""
    if name in VALID_CATEGORIES:
        return ~F.col(name).isin(*VALID_CATEGORIES[name])
    return ~present(name).between(*VALID_RANGES[name])
