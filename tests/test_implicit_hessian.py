"""Tests for linear models with too many parameters for a dense Hessian."""

import pickle

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import cloudpickle

from foldsmith.learning import curvature, newton
from foldsmith.learning.linear import LinearSVC, LogisticRegression
from foldsmith.learning.losses import LossQuery, upper_triangle
from foldsmith.learning.passes import PendingWork, as_requested
from foldsmith.learning.table import TrainingTable
from foldsmith.sources.tables import create_local_frame
from tests.support import ArrayTable

SMOOTH_LEARNERS = [
    *LogisticRegression.grid(penalty=["l2", "l1"]),
    *LinearSVC.grid(penalty=["l2", "l1"]),
]
NONSMOOTH_LEARNERS = [LinearSVC(loss="hinge"), LinearSVC(multi_class="crammer_singer")]


def make_dataset(num_rows, num_features, num_classes):
    """Generate correlated, uncentred features whose scales differ by up to 1000x, with noisy labels."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(num_rows, 8)) @ rng.normal(size=(8, num_features))
    x += rng.normal(size=x.shape)
    scores = x @ rng.normal(size=(num_features, num_classes)) / np.sqrt(num_features)
    y = (scores + rng.gumbel(size=scores.shape)).argmax(axis=1)
    return (x + 3) * 10 ** rng.uniform(-1, 2, num_features), y


def fit_model(learner, table):
    return learner.fit_all(table, [(learner, table.whole())])[0]


@pytest.mark.parametrize("learner", SMOOTH_LEARNERS[::2] + NONSMOOTH_LEARNERS, ids=str)
def test_hessian_vector_products_and_diagonal_match_dense_hessian(learner):
    table = ArrayTable(*make_dataset(200, 6, 3))
    rng = np.random.default_rng(1)
    problem = learner.problems(table.whole())[0]
    rows = table.whole().rows(table.blocks[0])
    num_params = len(problem.ridge)
    query = LossQuery(*rng.normal(0, 0.001, (2, num_params)), smoothing=0.3, thinning=0)
    dense_hessian = np.zeros((num_params, num_params))
    dense_hessian[upper_triangle(num_params)] = problem.loss.measure(
        rows, query
    ).hessian
    dense_hessian += np.triu(dense_hessian, 1).T
    directions = rng.normal(size=(num_params, 3))
    assert_allclose(
        problem.loss.bend(rows, query, directions), dense_hessian @ directions
    )
    diagonal = problem.loss.measure(rows, query._replace(implicit=True)).hessian
    assert_allclose(diagonal, np.diag(dense_hessian))


@pytest.mark.parametrize("learner", SMOOTH_LEARNERS + NONSMOOTH_LEARNERS, ids=str)
def test_dense_and_implicit_solvers_reach_same_minimum(learner, monkeypatch):
    table = ArrayTable(*make_dataset(1500, 70, 3), blocks=2)
    dense_model = fit_model(learner, table)
    monkeypatch.setattr(newton, "DENSE_PARAMETERS", 0)
    implicit_model = fit_model(learner, table)
    assert dense_model.converged and implicit_model.converged
    assert_allclose(
        implicit_model.objectives,
        dense_model.objectives,
        1e-8 if learner in SMOOTH_LEARNERS else 1e-3,
    )
    assert_array_equal(implicit_model.weights == 0, dense_model.weights == 0)


def test_serialized_solver_state_stays_small_with_20_000_features():
    x = np.random.default_rng(2).normal(0, 0.02, (120, 20_000))
    table = ArrayTable(x, (x[:, :50].sum(axis=1) > 0).astype(int))
    work = LogisticRegression().training(table.whole())
    max_bytes = 0
    while isinstance(work, PendingWork):
        state = cloudpickle.dumps(work.resume)
        totals = table.totals(as_requested, work.requests)
        max_bytes = max(max_bytes, len(state), len(pickle.dumps(totals)))
        work = pickle.loads(state)(totals)
    assert work.converged and max_bytes < 32 << 20
    (block,) = table.blocks
    residuals = block.y - work.outputs(block.x)["probability"]
    assert_allclose(work.weights[0], residuals @ block.x, atol=1e-5)


def test_truncated_newton_steps_do_not_report_convergence(monkeypatch):
    monkeypatch.setattr(newton, "DENSE_PARAMETERS", 0)
    monkeypatch.setattr(curvature, "MAX_PRODUCTS", 0)
    with pytest.warns(UserWarning, match="pass limit"):
        model = fit_model(
            LogisticRegression(max_passes=3), ArrayTable(*make_dataset(200, 60, 2))
        )
    assert not model.converged


def test_hessian_vector_products_are_aggregated_over_training_table(spark, monkeypatch):
    x, y = make_dataset(7000, 3, 2)
    rows = ((n, int(y[n]), *x[n], 0.0) for n in range(len(y)))
    df = create_local_frame(
        spark, rows, "row_id bigint, y int, a double, b double, c double, d double"
    )
    with TrainingTable(df, "y", list("abcd")) as table:
        dense_model = fit_model(LogisticRegression(), table)
        monkeypatch.setattr(newton, "DENSE_PARAMETERS", 0)
        assert_allclose(
            fit_model(LogisticRegression(), table).weights,
            dense_model.weights,
            atol=1e-7,
        )
