"""Tests for the shared training passes, using small synthetic tables."""

import numpy as np
import pytest
from hypothesis import given, settings
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, spark_partition_id

import foldsmith as fs
from foldsmith.learning import blocks, permutation
from foldsmith.learning import table as table_module
from foldsmith.learning.evaluation import DETAIL_COLUMN_TYPES
from foldsmith.learning.moments import class_moments
from foldsmith.learning.passes import complete
from foldsmith.learning.permutation import permute_indices
from foldsmith.learning.table import TrainingTable
from foldsmith.plans.cross_validation import (
    PipelineConfig,
    fit_feature_stages,
    fit_learners,
    fold_predictions,
)
from foldsmith.sources.tables import create_local_frame
from tests.support import ArrayTable, assert_same_rows

FEATURES = ["a", "b", "noise"]


@pytest.fixture(scope="module")
def xor(spark):
    """XOR dataset: the signs of two features determine a label that is not linearly separable."""
    x = np.random.default_rng(0).normal(size=(600, 3))
    rows = [(i, int(row[0] * row[1] > 0), *row) for i, row in enumerate(x)]
    return create_local_frame(
        spark, rows, "row_id bigint, y int, a double, b double, noise double"
    )


def fit_first_fold(table, learners):
    folds = fit_feature_stages(table, [PipelineConfig(learner) for learner in learners])
    return fit_learners(table, [fold for fold in folds if fold.file_id == 1])


def test_fit_gives_same_weights_after_cache_is_cleared(spark, xor):
    signed_zeros_df = xor.withColumn("y", expr("if(y = 0 AND a > 0, double('-0'), y)"))
    with TrainingTable(signed_zeros_df, "y", FEATURES) as table:
        (before,) = fit_first_fold(table, [fs.LogisticRegression()])
        spark.catalog.clearCache()
        (after,) = fit_first_fold(table, [fs.LogisticRegression()])
    assert table.classes == (0, 1)
    assert_array_equal(after.model.weights, before.model.weights)


def test_predictions_are_independent_of_partitioning_and_pass_size(xor, monkeypatch):
    learners = [fs.QuadraticDiscriminantAnalysis(), fs.LogisticRegression()]

    def fit_and_predict():
        with TrainingTable(xor, "y", FEATURES) as table:
            pipelines = [PipelineConfig(learner) for learner in learners]
            folds = fit_learners(table, fit_feature_stages(table, pipelines))
            return fold_predictions(table, folds, DETAIL_COLUMN_TYPES).toArrow()

    baseline = fit_and_predict()
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 40)
    monkeypatch.setattr(blocks, "PARTITION_BYTES", 2500)
    monkeypatch.setattr(table_module, "TASKS_PER_SLOT", 1)
    monkeypatch.setattr(blocks, "BROADCAST_OFFSETS", 0)
    monkeypatch.setattr(table_module, "PASS_BYTES", 2000)
    assert_same_rows(fit_and_predict(), baseline)


@pytest.fixture(scope="module")
def large(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(20_000, 3)).round(2)
    y = (x[:, 0] * x[:, 1] + x[:, 0] + rng.normal(size=len(x)) > 0).astype(int)
    rows = zip(range(len(x)), y.tolist(), *x.T.tolist())
    return create_local_frame(
        spark, rows, "row_id bigint, y int, a double, b double, noise double"
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permute_indices_returns_each_index_once(size):
    assert_array_equal(
        np.sort(permute_indices(np.arange(size), size, seed=3)), range(size)
    )


def test_permutation_mixes_rows_across_partitions(large, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1000)
    with TrainingTable(large.withColumn("id", col("row_id")), "y", ["id"]) as table:
        split = table.sides(fs.SplitData())[2]
        test_df = table.rows_frame([split], held_out=True).select(
            "row_id", spark_partition_id()
        )
        partition_by_id = dict(test_df.collect())
        schema = "shuffled bigint, label double, features array<double>"
        buckets = permutation._group_by_bucket(table, [split], shuffles=1)
        rows = buckets.applyInArrow(
            permutation._iter_permuted_batches, schema
        ).collect()
    permuted, original = (
        [r.features[0] for r in rows if r.shuffled == n] for n in (0, 1)
    )
    assert sorted(permuted) == sorted(original) == sorted(partition_by_id)
    cross_partition_rate = np.mean(
        [
            partition_by_id[src] != partition_by_id[dst]
            for src, dst in zip(permuted, original)
        ]
    )
    assert cross_partition_rate == pytest.approx(1 - 1 / table.tasks, abs=0.03)


def test_five_distinct_permutations_shuffle_each_row_only_twice(large):
    with TrainingTable(large.withColumn("id", col("row_id")), "y", ["id"]) as table:
        split = table.sides(fs.SplitData())[1]
        buckets = permutation._group_by_bucket(table, [split], shuffles=5)
        schema = "shuffled bigint, label double, features array<double>"
        rows = buckets.applyInArrow(
            permutation._iter_permuted_batches, schema
        ).collect()
        shuffle_bytes = sum(
            row[-1] for row in buckets.agg(F.sum(octet_length("records"))).collect()
        )
    permuted, original = (
        [r.features[0] for r in rows if r.shuffled == n] for n in (0, 1)
    )
    assert sorted(permuted) == sorted(original * 5)
    assert len(set(zip(permuted, permuted[1:]))) > 0.99 * len(permuted)
    assert shuffle_bytes == 2 * split.test_rows * permutation._record(1).itemsize


def test_class_moments_aggregates_each_row_once_per_repetition():
    x = np.random.default_rng(0).normal(size=(100, 2))
    table = ArrayTable(x, np.zeros(100, int))
    aggregated_ids = []
    original_totals = table.totals
    table.totals = lambda statistic, *args: original_totals(
        lambda rows, argument: aggregated_ids.extend(rows.ids)
        or statistic(rows, argument),
        *args,
    )
    moments_by_split = class_moments(
        table, table.sides(fs.SplitData()).values(), with_scatter=True
    )
    assert sorted(aggregated_ids) == list(range(100))
    for split, moments in moments_by_split.items():
        assert_allclose(
            moments.covariances[0], np.cov(split.rows(table.blocks[0]).x.T, bias=True)
        )


def best_gini_gain(x, y):
    def impurity(labels):
        return 2 * labels.sum() * (1 - labels.mean())

    left_masks = (
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    )
    return max(
        impurity(y) - impurity(y[left]) - impurity(y[~left]) for left in left_masks
    )
