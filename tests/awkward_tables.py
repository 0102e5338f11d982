"""Generate a copy of the input tables with injected edge cases. All corruption is synthetic and only for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from gradewatch.schema import FEATURES
from gradewatch.sources.tables import SCHEMAS

NON_NULL_COLUMNS = {"record_id", "run_id", "recorded_at", "request_id", "requested_at"}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "cs",
    "CS ",
    "it's",
    'a "b", c',
    "a\\b\\",
    "a\nb",
    "a\r\nb\r",
    "é",
    "～",
    "📚",
]
EDGE_CASE_NUMBERS = [float("nan"), -1.0, 0.0, 2.675, 0.125, 6.0005, 65.0, 987.654321]

HEADER = ",".join(FEATURES)
VALID_CSV_LINE = (
    "CS,Need-Based,low,late,B,2,61.5,70,66,58,9,4,6.2,1,5,True,5.5,5.9,-0.3"
)
EDGE_CASE_CSV_FIELDS = [
    "+6.15E1",
    ".5",
    "5.",
    '"61.5"',
    '"NA"',
    "null",
    "1e999",
    "inf",
    " 61",
    "6d",
    "0x1p3",
    "True",
]
EDGE_CASE_CSV_FILES = {
    "header only.csv": [HEADER],
    "empty header.csv": ["", "one field", "two,fields"],
    "dossier été/№ 1.csv": [
        f'"student_id",{HEADER},year',
        f'"S""1",{VALID_CSV_LINE},not a year',
        "",
        f",{VALID_CSV_LINE},",
    ],
    "numbers.csv": [
        HEADER,
        *(VALID_CSV_LINE.replace("61.5", field) for field in EDGE_CASE_CSV_FIELDS),
    ],
    "quotes.csv": [
        HEADER,
        f'"{VALID_CSV_LINE}',
        f'"C,S"{VALID_CSV_LINE[2:]}',
        f'""{VALID_CSV_LINE[2:]}',
        f"{VALID_CSV_LINE},",
        HEADER,
    ],
    "no previous.csv": ["cgpa_this_semester", "7.5", "NA"],
    "no cgpa.csv": ["student_id,previous_sem_gpa", "S1,7.5"],
}


def write_edge_case_tables(source_dir, target_dir):
    rng = random.Random(7)
    source_tables = {
        name: pq.read_table(source_dir / f"{name}.parquet") for name in SCHEMAS
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}

    tables["scoring_rows"] = list(
        {row["request_id"]: row for row in tables["scoring_rows"]}.values()
    )
    for name in ("academic_records", "course_marks", "scoring_rows"):
        _inject_key_skew(tables[name], ("run_id", "student_id", "semester"))
        _corrupt_values(tables[name], rng)
    _corrupt_records(tables["academic_records"])
    _corrupt_scores(tables["holdout_scores"], tables["academic_records"][0], rng)
    for name in ("course_marks", "scoring_rows", "holdout_scores"):
        tables[name] += rng.sample(tables[name], 30) + [tables[name][5]] * 100
    for profile, hours in zip(
        tables["what_if_profiles"],
        [-2.5, 0.0, 3.0, 34.0, 34.5, 35.0, 80.0] * 6,
        strict=False,
    ):
        profile["study_hours_per_week"] = hours
    tables["upload_lines"] += [
        {"file_name": file_name, "line_no": 7 * index - 3, "line_text": line}
        for file_name, lines in EDGE_CASE_CSV_FILES.items()
        for index, line in enumerate(lines)
    ]
    _promote_forest_to_production(tables["model_registry"], tables["model_artifacts"])

    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_tables[name].schema),
            target_dir / f"{name}.parquet",
        )


def _inject_key_skew(rows, key_columns):
    for row in rows[::3]:
        row.update({name: rows[0][name] for name in key_columns if name in row})


def _corrupt_values(rows, rng):
    edge_cases_by_type = {
        str: EDGE_CASE_STRINGS,
        float: EDGE_CASE_NUMBERS,
        int: [-3, 0, 1],
    }
    for row in rows[1:]:
        for name, value in row.items():
            if (
                name not in NON_NULL_COLUMNS
                and value is not None
                and rng.random() < 0.06
            ):
                replacements = (
                    [0, 1]
                    if name == "scholarship_at_risk"
                    else edge_cases_by_type[type(value)]
                )
                row[name] = rng.choice(replacements) if rng.random() < 0.5 else None


def _corrupt_records(records):
    for record in records:
        record["extracurricular_load"] = 0.1
        record["library_usage_hours_per_week"] = None
    max_id = max(record["record_id"] for record in records)
    records += [
        record | {"record_id": max_id + offset}
        for offset, record in enumerate(records[:60], start=1)
    ]


def _corrupt_scores(scores, hot_key_record, rng):
    for row in scores[::3]:
        row.update(
            {
                name: hot_key_record[name]
                for name in ("run_id", "student_id", "semester")
            }
        )
    for row in rng.sample(scores, len(scores) // 3):
        row["score"] = rng.choice(
            [0.0, 5e-324, 0.15, 0.35, 0.5, 0.5000000000000001, 1.0]
        )
        row[rng.choice(["student_id", "semester"])] = None


def _promote_forest_to_production(registry, artifacts):
    forest = next(
        artifact for artifact in artifacts if artifact["model_kind"] == "random_forest"
    )
    forest["trees"] = forest["trees"][:25]
    registry += [
        {
            "entry_no": 100,
            "version": 50,
            "model_path": forest["model_path"].replace("/", "\\"),
        },
        {"entry_no": 101, "version": 50, "model_path": "models/gone_v50"},
        {"entry_no": 102, "version": 49, "model_path": "models/gone_v49"},
    ]
