"""End-to-end tests for the command-line interface."""

import shutil

import pandas as pd
import pytest

from gradewatch.cli import main
from gradewatch.plans.directory import get_named_queries


def run(command, *arguments, **options):
    main(
        [
            command,
            *arguments,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_builds_reports_from_imported_tables(tiny, tmp_path):
    store_dir = tmp_path / "store"
    models_dir = tmp_path / "models"
    run("import", tables=tiny.path, store=store_dir, models=models_dir)
    run("dashboard", store=store_dir, models=models_dir, output=tmp_path / "panels")
    run(
        "what-if",
        input=f"{tiny.path}/what_if_profiles.parquet",
        models=models_dir,
        output=tmp_path / "what-if",
    )
    run("query", "kpi_summary", tables=tiny.path, output=tmp_path / "report")
    run("standings", store=store_dir, output=tmp_path / "standings")
    run("importances", models=models_dir, output=tmp_path / "model")

    kpi = pd.read_parquet(tmp_path / "panels/kpi")
    assert kpi.equals(pd.read_parquet(tmp_path / "report/kpi_summary"))
    assert (
        len(pd.read_parquet(tmp_path / "what-if/verdicts"))
        == tiny.read("what_if_profiles").count()
    )
    assert (
        pd.concat(
            map(pd.read_csv, tmp_path.glob("standings/*.csv"))
        ).student_id.nunique()
        == kpi.n_students[0]
    )
    assert pd.read_parquet(tmp_path / "model/importances").is_latest.sum() == len(
        tiny.catalog().latest().model.inputs
    )


def test_trains_model_with_custom_target(tiny, tmp_path):
    feature_args = ["--categorical", "department", "--numeric", "midterm_score", "year"]
    input_path = f"{tiny.path}/academic_records.parquet"
    run(
        "train-target",
        *feature_args,
        input=input_path,
        target="hostel_resident",
        seed=7,
        output=tmp_path / "model",
    )
    (description,) = (
        pd.read_json(file, lines=True)
        for file in tmp_path.glob("model/description/*.json")
    )
    assert description[["target", "seed", "test_share"]].to_numpy().tolist() == [
        ["hostel_resident", 7, 0.2]
    ]


@pytest.mark.usefixtures("spark")
def test_invalid_path_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="no record store"):
        run("train", store=tmp_path, models=tmp_path)
    with pytest.raises(SystemExit, match="registry is absent or empty"):
        run("score", input=tmp_path, models=tmp_path)
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("ingest", input=tmp_path / "nowhere", store=tmp_path)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in get_named_queries())
