"""Tests for CSV import, export and uploads. The malformed and edge-case inputs are synthetic."""

import csv
import itertools

import pytest

from gradewatch.jobs.uploads import (
    QUARANTINE,
    REJECTED_FILES,
    SCORED_FILES,
    load_uploads,
    score_uploads,
)
from gradewatch.operators.uploads import (
    parse_file_headers,
    read_records,
    derive_missing_trend,
)
from gradewatch.schema import PREDICTION, PROBABILITY, UPLOAD_LINES
from gradewatch.sources.publication import Publication
from tests.awkward_tables import VALID_CSV_LINE, HEADER
from tests.helpers import create_df, collect_sorted_tuples


def create_upload_df(spark, **files):
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_df(spark, UPLOAD_LINES, rows)


def test_parses_only_finite_decimal_numbers(spark):
    valid_values = {
        "+6.15E1": 61.5,
        ".5": 0.5,
        "5.": 5.0,
        '"7"': 7.0,
        "N/A": None,
        '""': None,
    }
    invalid_values = [
        "1e999",
        "Infinity",
        " 61",
        "6d",
        "0x1p3",
        "True",
        "1,5",
        '"7',
        "NULL",
        "٣",
    ]
    lines_df = create_upload_df(spark, numbers=["year", *valid_values, *invalid_values])
    result = (
        read_records(lines_df, parse_file_headers(lines_df))
        .orderBy("line_no")
        .select("readable", "year")
        .collect()
    )
    assert result == [(True, number) for number in valid_values.values()] + [
        (False, None)
    ] * len(invalid_values)


def test_long_quoted_field_is_not_truncated(spark):
    lines_df = create_upload_df(
        spark, notes=["department,year", '"' + 'a "", ' * 200_000 + '",2']
    )
    assert collect_sorted_tuples(
        read_records(lines_df, parse_file_headers(lines_df)), "department", "year"
    ) == [('a ", ' * 200_000, 2.0)]


def test_derives_trend_only_for_files_missing_the_column(spark):
    lines_df = create_upload_df(
        spark,
        given=["cgpa_trend,cgpa_this_semester", "0.25,7", "NA,7"],
        derived=["cgpa_this_semester,previous_sem_gpa", "7.5,7", "7.5,", "damaged"],
        first_term=["cgpa_this_semester", "6.5"],
        neither=["year", "2"],
    )
    assert collect_sorted_tuples(
        derive_missing_trend(read_records(lines_df, parse_file_headers(lines_df)))
    ) == [
        ("derived", 2, True, 0.5),
        ("derived", 3, True, None),
        ("first_term", 2, True, 6.5),
        ("given", 2, False, 0.25),
        ("given", 3, False, None),
    ]


def test_quarantines_malformed_lines_with_raw_text(spark, tmp_path):
    output = Publication(spark, f"{tmp_path}/output")
    load_uploads(create_upload_df(spark, years=["year", "2", "two"]), output)
    assert collect_sorted_tuples(output.read(QUARANTINE)) == [("years", 3, "two")]
    assert collect_sorted_tuples(output.read("typed"), "line_no", "year") == [(2, 2.0)]


def test_scored_files_preserve_input_columns(spark, tiny, tmp_path, caplog):
    lines_df = create_upload_df(
        spark,
        plain=[HEADER, VALID_CSV_LINE, "cut,off"],
        annotated=[f"note,{HEADER}", f'"says ""hi"", twice",{VALID_CSV_LINE}'],
        lacking=[HEADER.replace("year", "Year"), VALID_CSV_LINE],
    )
    output = Publication(spark, f"{tmp_path}/output")
    latest_model = tiny.catalog().latest()
    with caplog.at_level("INFO", logger="gradewatch"):
        results_df = score_uploads(lines_df, latest_model, output)
    ((probability,),) = (
        results_df.filter("status = 'scored'").select(PROBABILITY).distinct().collect()
    )

    scored_dir = tmp_path / "output" / SCORED_FILES
    assert sorted(path.name for path in scored_dir.glob("file_name=*")) == [
        "file_name=annotated",
        "file_name=plain",
    ]
    (file,) = scored_dir.glob("file_name=annotated/part-*")
    (row,) = csv.DictReader(file.read_text().splitlines())
    assert list(row) == ["note", *HEADER.split(","), PROBABILITY, PREDICTION]
    assert (row["note"], float(row[PROBABILITY])) == ('says "hi", twice', probability)

    assert collect_sorted_tuples(output.read(QUARANTINE)) == [("plain", 3, "cut,off")]
    assert collect_sorted_tuples(output.read(REJECTED_FILES)) == [("lacking", ["year"])]
    assert f"model version {latest_model.version}" in caplog.text
    assert f"plain line 2: probability {probability:.4f}" in caplog.text
    assert "lack of the column year" in caplog.text


def test_splits_large_file_into_ordered_parts_with_headers(spark, tiny, tmp_path):
    csv_lines = [
        f"number,{HEADER}",
        *(f"{number},{VALID_CSV_LINE}" for number in range(1_000)),
    ]
    lines_df = create_upload_df(
        spark, **{"../été/" + "x" * 300: csv_lines}
    ).repartition(5)
    score_uploads(
        lines_df,
        tiny.catalog().latest(),
        Publication(spark, f"{tmp_path}/out"),
        max_file_rows=90,
    )
    parts = [
        file.read_text().splitlines()
        for file in sorted(tmp_path.glob(f"out/{SCORED_FILES}/*/part-*"))
    ]
    assert [part[0] for part in parts] == [
        f"{csv_lines[0]},{PROBABILITY},{PREDICTION}"
    ] * 12
    assert [line.rsplit(",", 2)[0] for part in parts for line in part[1:]] == csv_lines[
        1:
    ]


def test_rescoring_overwrites_score_columns_and_previous_output(spark, tiny, tmp_path):
    def score_file(file_name, *lines):
        score_uploads(
            create_upload_df(spark, **{file_name: lines}),
            tiny.catalog().latest(),
            Publication(spark, f"{tmp_path}/out"),
        )
        (file,) = tmp_path.glob(f"out/{SCORED_FILES}/**/part-*")
        return file.read_text().splitlines()

    first_output = score_file("first", f"note,{HEADER}", f'"a,""b""",{VALID_CSV_LINE}')
    assert score_file("again", *first_output) == first_output
    assert (
        score_file(
            "moved",
            f'"{PREDICTION}",note,{PROBABILITY},{HEADER}',
            f'7,"a,""b""","0,1",{VALID_CSV_LINE}',
        )
        == first_output
    )
