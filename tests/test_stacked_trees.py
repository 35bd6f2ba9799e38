"""Tests that tree training optimisations for large tables do not change the results."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal

import foldsmith as fs
from foldsmith.learning.passes import complete
from foldsmith.learning.stage import fit_stages
from foldsmith.learning.table import TrainingTable
from foldsmith.plans import cross_validation
from foldsmith.plans.cross_validation import (
    PipelineConfig,
    fit_feature_stages,
    fit_learners,
)
from tests.support import to_sorted_rows

FEATURES = ["a", "b", "c"]


@pytest.fixture
def frame(spark):
    random_exprs = (
        f"pmod(xxhash64(id, {seed}), 10000) / 5000 - 1 AS {name}"
        for seed, name in enumerate("abce")
    )
    random_df = spark.range(3000).selectExpr("id AS row_id", *random_exprs)
    return random_df.selectExpr("row_id", *FEATURES, "int(a + b * c + e / 2 > 0) AS y")


def fit_model(table, learner):
    return fit_stages(table, [(learner, table.whole())])[0]


def assert_same_trees(actual, expected):
    for actual_tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        for name in ("path", "feature", "threshold", "sums"):
            assert_array_equal(getattr(actual_tree, name), getattr(expected_tree, name))


def test_pipelines_sharing_a_model_reuse_its_predictions(frame, monkeypatch):
    splits = fs.SplitData.grid(folds=[2], repetitions=[1, 2])
    model_counts = []
    original_predict = cross_validation.held_out_predictions
    monkeypatch.setattr(
        cross_validation,
        "held_out_predictions",
        lambda table, jobs, details: model_counts.append(len(jobs))
        or original_predict(table, jobs, details),
    )
    with TrainingTable(frame, "y", FEATURES, splits) as table:
        pipelines = [PipelineConfig(fs.GaussianNaiveBayes(), split) for split in splits]
        folds = fit_learners(table, fit_feature_stages(table, pipelines))
        combined_df, first_df, second_df = (
            cross_validation.fold_predictions(table, subset)
            for subset in (folds, folds[:2], folds[2:])
        )
        assert to_sorted_rows(combined_df) == to_sorted_rows(first_df.union(second_df))
    assert model_counts == [4, 2, 4]
