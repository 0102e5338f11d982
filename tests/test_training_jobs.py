"""Tests for model registration, retraining and analyses of fitted models."""

import json
import math

import pytest
from pyspark.sql import functions as F
from gradewatch.jobs.trials import register_trial_winners
from gradewatch.models.catalog import ModelCatalog, NoModelError
from gradewatch.operators.registry import get_production_status
from gradewatch.plans import features, marks, store
from gradewatch.plans.workspace import Workspace
from tests.helpers import stop, collect_sorted_tuples


@pytest.fixture
def work(spark, tiny_dir):
    return Workspace(spark, tiny_dir)


@pytest.fixture(params=["sample_dir", "made_up_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_scoring_requires_latest_model_artifact(work):
    with pytest.raises(NoModelError, match="absent or empty"):
        work.models.latest()
    empty_catalog = work.models.catalog()
    assert collect_sorted_tuples(
        get_production_status(empty_catalog.registry, empty_catalog.artifacts)
    ) == [(None, None, None, False, None, 1)]

    catalog = work.tables.catalog()
    older_artifacts_df = catalog.artifacts.filter(
        ~F.col("model_path").endswith(f"_v{catalog.latest().version}")
    )
    with pytest.raises(NoModelError, match="is gone"):
        ModelCatalog(catalog.registry, older_artifacts_df).latest()


def test_trial_winners_are_registered_once_with_unique_versions(work):
    scores_df = work.tables.read("holdout_scores")
    trial_ids = [
        trial_id
        for (trial_id,) in collect_sorted_tuples(
            scores_df.select("trial_id").distinct()
        )
    ]
    for completed_scores_df in (
        scores_df.filter(F.col("trial_id") <= trial_ids[2]),
        scores_df,
        scores_df,
    ):
        registry_df = register_trial_winners(
            completed_scores_df, work.models.catalog(), work.output
        )
    entries = collect_sorted_tuples(registry_df, "entry_no", "version", "trial_id")
    assert entries == [
        (version, version, trial_id)
        for version, trial_id in enumerate(trial_ids, start=1)
    ]
    # One commit for the initial catalog copy, plus one for each call that found new trials.
    assert work.output.last_commit() == 3


def test_registering_trial_winners_leaves_production_unchanged(work):
    work.copy_models()
    scores_df = work.tables.read("holdout_scores")
    original_state = (work.models.latest(), work.models.next_version())
    register_trial_winners(scores_df, work.models.catalog(), work.output)
    with pytest.raises(ValueError, match="folder of their own"):
        register_trial_winners(scores_df, work.models.catalog(), work.models.journal)
    assert (work.models.latest(), work.models.next_version()) == original_state
