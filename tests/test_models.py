"""Tests for model training, export and inference."""

import os
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from gradewatch.models import trees
from gradewatch.models.inputs import ModelInput
from gradewatch.models.risk_model import TREE_TYPE, RiskModel
from gradewatch.operators.preparation import prepare_training_records
from gradewatch.plans import features
from gradewatch.schema import RANDOM_FOREST
from gradewatch.session import SizeLimitExceededError
from tests.helpers import create_df, stop

# Decision stump that predicts a risk of 0.9 for CGPA <= 6 and 0.1 otherwise.
STUMP = pa.array(
    [[(0, 6.0, 1, 2, 0.0), (-1, 0.0, -1, -1, 0.9), (-1, 0.0, -1, -1, 0.1)]], TREE_TYPE
)
LARGE_TREE_PARAMS = {"numTrees": 5, "maxDepth": 20}


@pytest.fixture(scope="module")
def records(tiny):
    return prepare_training_records(tiny.read("academic_records"))


def test_threshold_value_takes_left_branch_and_missing_values_are_imputed(spark):
    model = RiskModel(RANDOM_FOREST, (ModelInput.for_number("cgpa", 7.0),), trees=STUMP)
    df = create_df(
        spark, "cgpa double", [(6.0,), (6.000001,), (None,), (float("nan"),)]
    )
    assert [row[0] for row in df.select(model.probability).collect()] == [
        0.9,
        0.1,
        0.1,
        0.1,
    ]


@pytest.mark.usefixtures("spark")
def test_oversized_model_is_not_broadcast(monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 2)
    with pytest.raises(SizeLimitExceededError, match="3 tree nodes"):
        trees.sum_tree_predictions(STUMP, F.array("cgpa"))
