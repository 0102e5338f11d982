"""Synthetic test tables for a small college where a CGPA below 6 is the only risk factor. No models are included."""

import itertools
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gradewatch.operators.marks import MEASURE_RANGES, VALID_CATEGORIES
from gradewatch.schema import LABEL
from gradewatch.sources.tables import SCHEMAS

RUNS = ("run_a", "run_b", "run_c", "run_d")
N_STUDENTS = 160
COURSE_MARKS = (
    "midterm_score",
    "assignment_average",
    "quiz_average",
    "prerequisite_grade",
)


def write_synthetic_tables(output_dir):
    rng = random.Random(11)
    rows = [
        row
        for student_index in range(N_STUDENTS)
        for row in _generate_course_rows(student_index, rng)
    ]
    rows += _make_edge_case_rows(rows[0]) + _make_edge_case_rows(rows[-1])
    now = datetime(2026, 1, 1, tzinfo=UTC)
    tables = {
        "academic_records": [
            row | {"record_id": index} for index, row in enumerate(rows)
        ],
        "scoring_rows": [
            row | {"request_id": index, "requested_at": now}
            for index, row in enumerate(rows)
        ],
        "course_marks": [
            row | {"run_id": "run_new", "hostel_resident": "y", "recorded_at": now}
            for row in rows[-60:]
        ],
        "data_runs": [
            {"run_id": run_id, "created_at": now, "n_records": 0} for run_id in RUNS
        ],
        "train_markers": [{"models_dir": "models", "marker_text": "run_c\n"}],
    }
    for name, table_rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(table_rows, to_arrow_schema(SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )


def _generate_course_rows(student_index, rng):
    ability = rng.gauss(6.5, 1.3)
    cgpas = {semester: rng.gauss(ability, 0.3) for semester in (1, 2, 3)}
    for (semester, cgpa), course_id in itertools.product(cgpas.items(), ("C1", "C2")):
        yield {
            **{name: rng.choice(values) for name, values in VALID_CATEGORIES.items()},
            **{
                name: rng.uniform(low, high)
                for name, (low, high) in MEASURE_RANGES.items()
            },
            **{name: rng.gauss(10 * cgpa, 12) for name in COURSE_MARKS},
            "run_id": RUNS[student_index * len(RUNS) // N_STUDENTS],
            "student_id": f"S{student_index}",
            "semester": semester,
            "course_id": course_id,
            "credit_value": 3,
            "course_difficulty_index": 0.5,
            "cgpa_this_semester": cgpa,
            LABEL: int(cgpa < 6),
        }


def _make_edge_case_rows(row):
    return [
        row,
        {"run_id": row["run_id"]},
        row | dict.fromkeys(MEASURE_RANGES, float("nan")),
        row | {"department": "", "scholarship_tier": "📚 " * 200, LABEL: None},
        row | {"student_id": None, "semester": None, "midterm_score": -1000.0},
    ]
