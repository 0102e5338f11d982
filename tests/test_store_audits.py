"""Tests for record store audits and repair, using small datasets with hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from gradewatch.jobs import repair as repair_job
from gradewatch.operators import audits, ledger
from gradewatch.schema import DATA_RUNS, LABEL, TRAIN_MARKERS
from gradewatch.sources.record_store import RecordStore
from tests.helpers import (
    NAN,
    Stop,
    force_large_table_plans,
    assert_same_rows,
    create_df,
    stop,
    create_records_df,
    collect_sorted_tuples,
)

# Grade category for each grade point value used in these tests.
GRADES_BY_POINTS = {
    None: None,
    0: "NC",
    2: "E",
    4: "D",
    5: "C",
    6: "C+",
    7: "B",
    8: "B+",
    10: "A+",
}
COURSE_COLUMNS = f"student_id course_id credit_value grade_point grade_category attendance_rate {LABEL}"


def make_course_row(
    student_id, course_id, credit_value, grade_point, label, attendance=80.0
):
    return (
        student_id,
        course_id,
        credit_value,
        grade_point,
        GRADES_BY_POINTS[grade_point],
        attendance,
        label,
    )


def create_ledger_df(spark, **row_counts):
    """Create a ledger DataFrame whose runs share one timestamp, so they are ordered by run ID."""
    created_at = datetime(2025, 1, 1, tzinfo=UTC)
    return create_df(
        spark,
        DATA_RUNS.toDDL(),
        [(run_id, created_at, row_count) for run_id, row_count in row_counts.items()],
    )


def test_label_is_stale_only_when_available_values_determine_it(spark):
    rows = [
        *(
            make_course_row("late row", "C1", 3, 7, 0),
            make_course_row("late row", "C2", 3, 4, 1),
        ),
        *(
            make_course_row("corrected", "C1", 3, 5, 1),
            make_course_row("corrected", "C1", 3, 7, 1),
        ),
        *(
            make_course_row("repeat", "C1", 2, 8, 0),
            make_course_row("repeat", "C2", 2, 4, 0),
            make_course_row("repeat", "C2", 2, 4, 0),
        ),
        *(
            make_course_row("no credits", "C1", None, 8, 0),
            make_course_row("no credits", "C2", None, 10, 0),
        ),
        *(
            make_course_row("no credits, open", "C1", None, 8, 0),
            make_course_row("no credits, open", "C2", None, 4, 0),
        ),
        *(
            make_course_row("one credit, open", "C1", 3, 5, 0),
            make_course_row("one credit, open", "C2", None, 7, 0),
        ),
        *(
            make_course_row("one credit, sure", "C1", 4, 2, 0),
            make_course_row("one credit, sure", "C2", None, 7, 0),
        ),
        make_course_row("no points", "C1", 3, None, 0),
        make_course_row("no points, absent", "C1", 3, None, 0, attendance=64.9),
        make_course_row("no attendance", "C1", 3, 8, 1, attendance=NAN),
        make_course_row("no label", "C1", 3, 8, None),
        make_course_row("on the limits", "C1", 3, 6, 0, attendance=65.0),
    ]
    audit_df = audits.find_stale_labels(create_records_df(spark, COURSE_COLUMNS, rows))
    assert collect_sorted_tuples(
        audit_df, "student_id", "cgpa", LABEL, "stored_label", "reason"
    ) == [
        ("corrected", 6.0, 0, 1, "stale"),
        ("late row", 5.5, 1, 1, "stale"),
        ("no attendance", 8.0, None, 1, "unverifiable"),
        ("no credits, open", None, None, 0, "unverifiable"),
        ("no label", 8.0, 0, None, "unlabelled"),
        ("no points", None, None, 0, "unverifiable"),
        ("no points, absent", None, 1, 0, "stale"),
        ("one credit, open", 5.0, None, 0, "unverifiable"),
        ("one credit, sure", 2.0, 1, 0, "stale"),
        ("repeat", 16 / 3, 1, 0, "stale"),
    ]


def test_repair_keeps_latest_records_and_relabels_complete_semesters(
    spark, tmp_path, monkeypatch
):
    rows = [
        *(
            make_course_row("whole", "C1", 3, 2, 1),
            make_course_row("whole", "C2", 4, 6, 1),
            make_course_row("whole", "C1", 3, 8, 1),
        ),
        *(
            make_course_row("gap", "C1", 3, 2, 0),
            make_course_row("gap", "C2", 3, 2, 0, attendance=NAN),
        ),
        *[
            make_course_row("no course", None, 3, 2, 0),
            make_course_row(None, "C1", 3, 2, 0),
        ]
        * 2,
    ]
    store = RecordStore(spark, str(tmp_path))
    store.import_tables(
        create_records_df(spark, COURSE_COLUMNS, rows, previous_sem_gpa=7.0),
        create_ledger_df(spark, r=99, gone=5),
    )
    original_timestamps = collect_sorted_tuples(store.ledger(), "run_id", "created_at")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(repair_job, "run_sizes", stop)
        repair_job.repair(store)

    for _ in range(2):
        repair_job.repair(store)
        assert collect_sorted_tuples(
            store.records(),
            "record_id",
            "grade_point",
            "cgpa_this_semester",
            "cgpa_trend",
            LABEL,
        ) == [
            (1, 6, 6.857, -0.143, 0),
            (2, 8, 6.857, -0.143, 0),
            *((record_id, 2, None, None, 0) for record_id in range(3, 9)),
        ]
        assert collect_sorted_tuples(
            store.superseded(), "record_id", "grade_point", "superseded_by"
        ) == [(0, 2, 2)]
        assert collect_sorted_tuples(store.ledger(), "run_id", "n_records") == [
            ("gone", 0),
            ("r", 8),
        ]
        assert (
            collect_sorted_tuples(store.ledger(), "run_id", "created_at")
            == original_timestamps
        )


def test_repair_shuffles_records_once(spark, capsys):
    with force_large_table_plans(spark):
        repair_job.repair_records(
            create_records_df(
                spark, COURSE_COLUMNS, [make_course_row("s", "C1", 3, 2, 1)] * 2
            )
        ).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_salted_repair_of_hot_keys_matches_unsalted_result(spark, capsys):
    rows = [
        make_course_row(student_id, f"C{n % 40}", 3, (2, 7, 8)[n % 3], 1)
        for student_id in ("huge", None)
        for n in range(60)
    ]
    rows += [
        make_course_row("small", "C1", 3, None, 0),
        make_course_row("small", "C1", 3, 4, 0),
        *[make_course_row("gap", None, 3, 2, 0)] * 60,
    ]
    records_df = create_records_df(spark, COURSE_COLUMNS, rows, previous_sem_gpa=7.0)
    salted_df = repair_job.repair_records(records_df, hot_key_rows=50)
    salted_df.explain()
    assert "salt" in capsys.readouterr().out
    assert_same_rows(salted_df, repair_job.repair_records(records_df))


def test_reconciles_ledger_with_stored_row_counts(spark):
    records_df = create_records_df(spark, "run_id", [("a",), ("b",), ("b",), ("A",)])
    assert collect_sorted_tuples(
        audits.reconcile_ledger(records_df, create_ledger_df(spark, a=1, b=1, c=2, d=0))
    ) == [
        ("A", None, 1, "unlisted"),
        ("a", 1, 1, "match"),
        ("b", 1, 2, "more_stored"),
        ("c", 2, 0, "fewer_stored"),
        ("d", 0, 0, "match"),
    ]


def test_duplicates_with_identical_missing_values_count_as_one_variant(spark):
    rows = [
        ("C1", NAN),
        ("C2", None),
        ("C1", NAN),
        ("C2", NAN),
        ("C2", None),
        ("C3", 1.0),
        (None, 1.0),
        (None, 1.0),
    ]
    assert collect_sorted_tuples(
        audits.find_duplicate_course_rows(
            create_records_df(spark, "course_id midterm_score", rows)
        )
    ) == [
        ("r", "s", 1, "C1", 2, 1, 0, 2),
        ("r", "s", 1, "C2", 3, 2, 1, 4),
    ]


def test_label_conflict_requires_different_labels_in_shared_semester(spark):
    rows = [
        *(("a", "s", 1, "CS", 0), ("a", "s", 1, "CS", 1), ("b", "s", 1, "ME", 0)),
        *(("a", "s", 2, None, 1), ("b", "s", 2, "ME", None)),
        *(("a", "t", None, None, 1), ("b", "t", None, None, 0)),
        *(("a", "alone", 1, "CS", 1), ("a", None, 1, "CS", 1), ("b", None, 1, "CS", 0)),
    ]
    records_df = create_records_df(
        spark, f"run_id student_id semester department {LABEL}", rows
    )
    assert collect_sorted_tuples(audits.find_student_id_collisions(records_df)) == [
        ("s", 2, 5, 2, 2, 1),
        ("t", 2, 2, 0, 0, 0),
    ]


def test_backlog_counts_stored_rows_and_is_due_even_when_pending_runs_are_empty(spark):
    records_df = create_records_df(
        spark, "run_id", [("a",), ("b",), ("b",), ("unlisted",)]
    )
    marker_texts = {
        "behind": " a\r\n",
        "nearly": "b",
        "current": "c",
        "wrong case": "A",
        "new": None,
    }
    markers_df = create_df(
        spark,
        TRAIN_MARKERS,
        [
            {"models_dir": models_dir, "marker_text": text}
            for models_dir, text in marker_texts.items()
        ],
    )
    assert collect_sorted_tuples(
        ledger.summarize_backlog_by_folder(
            records_df, create_ledger_df(spark, a=50, b=50, c=50), markers_df
        )
    ) == [
        ("behind", 2, 2, True, "c"),
        ("current", 0, 0, False, None),
        ("nearly", 1, 0, True, "c"),
        ("new", 3, 3, True, "c"),
        ("wrong case", 3, 3, True, "c"),
    ]


def test_feature_drift_ignores_missing_values_and_unlisted_runs(spark):
    rows = [
        ("a", 50.0, 1),
        ("a", 70.0, None),
        ("b", 45.0, None),
        ("b", NAN, None),
        ("unlisted", 0.0, 0),
    ]
    records_df = create_records_df(spark, "run_id midterm_score hostel_resident", rows)
    flagged_runs_df = ledger.flag_pending(create_ledger_df(spark, a=1, b=1), "a")
    drift_by_feature = {
        feature: stats
        for feature, *stats in ledger.compute_feature_drift(
            records_df, flagged_runs_df
        ).collect()
    }
    assert len(drift_by_feature) == 15
    assert drift_by_feature["midterm_score"] == [2, 1, 60.0, 45.0, -15.0]
    assert drift_by_feature["hostel_resident"] == [1, 0, 1.0, None, None]
    assert drift_by_feature["year"] == [0, 0, None, None, None]
