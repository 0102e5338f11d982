"""Tests for atomic journal commits."""

import pytest

from gradewatch.schema import INT, TEXT, struct_of
from gradewatch.sources import files
from gradewatch.sources import journal as journal_module
from gradewatch.sources.journal import Journal, Table
from tests.helpers import create_df, collect_sorted_tuples

SCHEMA = struct_of(name=TEXT, amount=INT)
EVENTS = Table("events", SCHEMA)
TOTALS = Table("totals", SCHEMA, key=("name",))


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path / "journal"))


@pytest.fixture
def rows(spark):
    return lambda **amounts: create_df(
        spark, SCHEMA, [{"name": k, "amount": v} for k, v in amounts.items()]
    )


def test_missing_table_reads_as_empty(journal):
    assert journal.last_commit() == 0
    assert journal.read(EVENTS).collect() == []


def test_appends_accumulate_until_table_is_overwritten(journal, rows):
    for name in "ab":
        with journal.commit(name) as commit:
            commit.append(EVENTS, rows(**{name: 1}))
    snapshot_df = journal.read(EVENTS)
    assert collect_sorted_tuples(journal.read_part(EVENTS, "b")) == [("b", 1)]

    journal.publish(events=rows(c=2))
    assert collect_sorted_tuples(journal.read(EVENTS)) == [("c", 2)]
    assert journal.read_part(EVENTS, "b") is None
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 1)]


def test_failed_commit_is_rolled_back(journal, rows, tmp_path):
    journal.publish(events=rows(a=1))
    with pytest.raises(KeyboardInterrupt), journal.commit("stopped") as commit:
        commit.replace(EVENTS, rows(b=2))
        raise KeyboardInterrupt
    assert collect_sorted_tuples(journal.read(EVENTS)) == [("a", 1)]
    assert not journal.has("stopped")
    assert len(list((tmp_path / "journal").iterdir())) == 1


def test_read_ignores_uncommitted_files(journal, rows):
    rows(a=1).write.parquet(f"{journal.path}/gradewatch-uncommitted-0/events.whole")
    assert journal.read(EVENTS).collect() == []


def test_later_commit_fails_on_concurrent_write(journal, rows):
    with pytest.raises(RuntimeError, match="another job"), journal.commit() as commit:
        commit.replace(EVENTS, rows(slow=1))
        journal.publish(events=rows(fast=1))
    assert collect_sorted_tuples(journal.read(EVENTS)) == [("fast", 1)]


def test_upserts_keep_latest_row_per_key_and_are_compacted(journal, rows, monkeypatch):
    monkeypatch.setattr(journal_module, "MAX_PARTS", 2)
    for updates_df in (rows(a=1, b=1, c=1), rows(b=2), rows(c=None, d=3), rows(a=4)):
        with journal.commit() as commit:
            commit.upsert(TOTALS, updates_df)
    assert collect_sorted_tuples(journal.read(TOTALS)) == [
        ("a", 4),
        ("b", 2),
        ("c", None),
        ("d", 3),
    ]
    assert collect_sorted_tuples(journal.read(TOTALS, keys=rows(a=0, z=0))) == [
        ("a", 4)
    ]
    assert len(journal.parts("totals")) == 2


def test_finds_parts_across_hundreds_of_commits(journal, tmp_path):
    parts_by_commit = {
        1: "events.added",
        99: "events.whole",
        100: "events.added",
        250: "events.added",
        301: "totals.whole",
    }
    for commit_number, part_name in parts_by_commit.items():
        (tmp_path / "journal" / f"{commit_number:08d}-token" / part_name).mkdir(
            parents=True
        )
    assert [int(part.split("/")[-2][:8]) for part in journal.parts("events")] == [
        99,
        100,
        250,
    ]


def test_new_batch_does_not_scan_old_commits(journal, tmp_path, monkeypatch):
    for commit_number in (1, 150, 301):
        (tmp_path / "journal" / f"{commit_number:08d}-token" / "events.added").mkdir(
            parents=True
        )
    original_find, listed_paths = files.find, []

    def spy_find(*args):
        paths = original_find(*args)
        listed_paths.extend(paths)
        return paths

    monkeypatch.setattr(files, "find", spy_find)
    assert journal.read_part(EVENTS, "unseen") is None
    assert [next(journal.newest_parts("events"))] == listed_paths


def test_publish_preserves_unrelated_files(journal, rows, tmp_path):
    unrelated_file = tmp_path / "journal" / "note.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    journal.publish(events=rows(a=1))
    journal.publish(events=rows(a=2))
    assert unrelated_file.read_text() == "keep"


def test_rejects_path_traversal_in_commit_token(journal):
    with pytest.raises(ValueError, match="only letters"), journal.commit(
        "../elsewhere"
    ):
        pass


def test_write_casts_only_when_schema_differs(spark, tmp_path, monkeypatch):
    df = spark.range(1).selectExpr("id", "array(array(struct(id))) AS trees")
    table = Table("nested", df.schema)
    journal = Journal(spark, str(tmp_path))
    original_to, cast_columns = type(df).to, []
    monkeypatch.setattr(
        type(df),
        "to",
        lambda self, schema: cast_columns.append(self.columns)
        or original_to(self, schema),
    )
    for batch_df in (df, df.select("trees", "id")):
        with journal.commit() as commit:
            commit.append(table, batch_df)
    assert cast_columns == [["trees", "id"]]
    assert journal.read(table).collect() == df.collect() * 2
