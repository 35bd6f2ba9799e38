import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from foldsmith.jobs import learners
from foldsmith.learning.passes import complete
from tests import brute_force as brute


def accuracy(rows):
    return np.mean(rows.prediction == rows.label)


def test_rbf_kernel_outperforms_linear_models(spark, data_dir):
    result = learners.kernel_svc(spark, data_dir).toPandas().sort_values("row_id")
    examples = brute.specimens(data_dir).one_against_rest()
    assert_array_equal(result.fold, examples.folds())
    assert_array_equal(result.prediction, result.margin > 0)
    assert accuracy(result) >= 0.92
    duplicate_groups = result.groupby(
        ["fold", np.unique(examples.x, axis=0, return_inverse=True)[1]]
    )
    assert duplicate_groups.margin.nunique().max() == 1


def test_kernel_probabilities_are_calibrated_and_monotonic_in_margin(spark, data_dir):
    result = (
        learners.kernel_svc_probability(spark, data_dir)
        .toPandas()
        .sort_values("margin")
    )
    assert result.groupby("fold").probability.is_monotonic_increasing.all()
    assert np.mean((result.probability - result.label) ** 2) <= 0.06
    assert result.probability.mean() == pytest.approx(result.label.mean(), abs=0.03)


def test_one_vs_one_voting_for_each_kernel(spark, data_dir):
    result = learners.kernel_svc_multiclass(spark, data_dir).toPandas()
    assert result.votes.between(2, result.label.nunique() - 1).all()
    for kernel, min_accuracy in {
        "linear": 0.70,
        "rbf": 0.82,
        "poly": 0.79,
        "sigmoid": 0.40,
    }.items():
        assert accuracy(result[result.kernel == kernel]) >= min_accuracy


def test_nu_controls_margin_error_fraction_when_feasible(spark, data_dir):
    result = learners.nu_svc(spark, data_dir).toPandas().set_index("params")
    feasible = result.loc["n=0.5"]
    infeasible = result.loc["n=0.9"]
    assert len(feasible) == len(infeasible) == 5
    assert (
        feasible.feasible.all()
        and (feasible.rho > 0).all()
        and (feasible.accuracy >= 0.89).all()
    )
    assert_allclose(feasible.inside_share, 0.5, atol=0.03)
    assert not infeasible.feasible.any()
    assert infeasible[["rho", "inside_share", "accuracy"]].isna().all(axis=None)


def test_mlp_adam_outperforms_linear_models(spark, data_dir):
    result = learners.mlp_adam(spark, data_dir).toPandas()
    assert accuracy(result) >= 0.80
    assert result.confidence.between(1 / result.label.nunique(), 1).all()


def test_mlp_sgd_is_accurate_at_both_learning_rates(spark, data_dir):
    result = learners.mlp_sgd(spark, data_dir).toPandas()
    assert_array_equal(result.prediction, result.probability > 0.5)
    for params in ("r=0.001", "r=0.01"):
        assert accuracy(result[result.params == params]) >= 0.88
