import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from foldsmith.jobs import features, learners
from foldsmith.learning.newton import solve_lasso_subproblem
from foldsmith.sources.tables import SCREENING_FEATURES
from tests import brute_force as brute


def add_intercept_column(x):
    return np.column_stack([x, np.ones(len(x))])


def signed_design_matrix(examples, positive_label=1):
    return (
        add_intercept_column(examples.x)
        * np.where(examples.y == positive_label, 1, -1)[:, None]
    )


def parameters(row):
    return np.append(row.weights, row.intercept)


def logistic(a, cost, sparse, num_iterations=60):
    """Fit logistic regression by IRLS, using a quadratic bound on the L1 penalty if ``sparse``."""
    theta = np.zeros(a.shape[1])
    ridge = np.ones(a.shape[1])
    for _ in range(num_iterations):
        error_prob = (1 - np.tanh(a @ theta / 2)) / 2
        hessian = cost * (a.T * error_prob * (1 - error_prob)) @ a + np.diag(ridge)
        theta = theta + np.linalg.solve(hessian, cost * error_prob @ a - ridge * theta)
        ridge = 1 / np.maximum(np.abs(theta), 1e-12) if sparse else ridge
    return theta


def minimise_hinge(a, offset, cost, ridge, num_iterations=80):
    """Minimise the L2-regularised hinge loss by quadratic majorisation.

    The objective is ``ridge @ theta**2 / 2 + sum(cost * max(0, offset - a @ theta))``.
    """
    theta = np.zeros(a.shape[1])
    for _ in range(num_iterations):
        abs_residual = np.maximum(np.abs(offset - a @ theta), 1e-6)
        weighted = a.T * (cost / (2 * abs_residual))
        theta = np.linalg.solve(
            weighted @ a + np.diag(ridge), weighted @ (offset + abs_residual)
        )
    return theta


def minimise_l1_squared_hinge(a, cost, num_iterations=60):
    theta = np.zeros(a.shape[1])
    ridge = np.ones(a.shape[1])
    for _ in range(num_iterations):
        weighted = a.T * (2 * cost * (a @ theta < 1))
        theta = np.linalg.solve(weighted @ a + np.diag(ridge), weighted.sum(axis=1))
        ridge = 1 / np.maximum(np.abs(theta), 1e-12)
    return theta


def check_fit(row, objective, reference_theta, rtol, train, test):
    assert row.train_rows == len(train.y)
    assert row.objective == pytest.approx(objective(parameters(row)), rel=1e-9)
    assert row.objective <= objective(reference_theta) * (1 + rtol)
    prediction = add_intercept_column(test.x) @ parameters(row) > 0
    assert row.accuracy == pytest.approx(np.mean(prediction == test.y))


def test_logistic_probabilities_match_reference_solution(spark, data_dir):
    result = (
        learners.logistic_regression(spark, data_dir).toPandas().sort_values("row_id")
    )
    assert_array_equal(result.prediction, result.probability > 0.5)
    for fold, train, test in brute.screenings(data_dir).pairs():
        expected = 1 / (
            1
            + np.exp(
                -add_intercept_column(test.x)
                @ logistic(signed_design_matrix(train), 1, False, 15)
            )
        )
        assert_allclose(result.probability[result.fold == fold], expected, rtol=1e-3)


def test_l1_logistic_reaches_minimum(spark, data_dir):
    result = (
        learners.logistic_l1_grid(spark, data_dir)
        .toPandas()
        .set_index(["params", "fold"])
    )
    for fold, train, test in brute.screenings(data_dir).pairs():
        for cost in (0.01, 1):

            def objective(theta, a=signed_design_matrix(train), cost=cost):
                return np.abs(theta).sum() + cost * np.logaddexp(0, -a @ theta).sum()

            reference_theta = logistic(signed_design_matrix(train), cost, sparse=True)
            check_fit(
                result.loc[f"c={cost}", fold],
                objective,
                reference_theta,
                1e-7,
                train,
                test,
            )


def test_one_vs_rest_fits_one_logistic_model_per_class(spark, data_dir):
    result = (
        learners.logistic_one_vs_rest(spark, data_dir).toPandas().sort_values("label")
    )
    for fold, train, test in brute.specimens(data_dir).pairs():
        rows = list(result[result.fold == fold].itertuples())
        assert [row.label for row in rows] == list(np.unique(train.y))
        scores = add_intercept_column(test.x) @ np.transpose(
            [parameters(row) for row in rows]
        )
        prediction = np.unique(train.y)[scores.argmax(axis=1)]
        for row in rows:
            a = signed_design_matrix(train, row.label)
            theta = logistic(a, 1, False, 25)
            minimum = theta @ theta / 2 + np.logaddexp(0, -a @ theta).sum()
            assert row.objective == pytest.approx(minimum, rel=1e-7)
            assert row.train_rows == np.sum(train.y == row.label)
            assert row.predicted_rows == np.sum(prediction == row.label)
            assert row.correct_rows == np.sum(
                (prediction == row.label) & (test.y == row.label)
            )


def test_squared_hinge_matches_least_squares_on_support_vectors(spark, data_dir):
    result = learners.linear_svc(spark, data_dir).toPandas().set_index("fold")
    for fold, train, test in brute.screenings(data_dir).pairs():
        row, a = result.loc[fold], signed_design_matrix(train)
        support = a[a @ parameters(row) < 1]
        reference_theta = np.linalg.solve(
            2 * support.T @ support + np.eye(11), 2 * support.sum(axis=0)
        )

        def objective(theta, a=a):
            return theta @ theta / 2 + np.sum(np.maximum(1 - a @ theta, 0) ** 2)

        check_fit(row, objective, reference_theta, 1e-8, train, test)


def test_class_balanced_svc_variants_reach_minimum(spark, data_dir):
    result = (
        learners.linear_svc_balanced(spark, data_dir)
        .toPandas()
        .set_index(["variant", "fold"])
    )
    for fold, train, test in brute.screenings(data_dir).pairs():
        a, cost = (
            signed_design_matrix(train),
            (len(train.y) / (2 * np.bincount(train.y)))[train.y],
        )

        def hinge_l2_objective(theta, a=a, cost=cost):
            return theta @ theta / 2 + cost @ np.maximum(1 - a @ theta, 0)

        def squared_hinge_l1_objective(theta, a=a, cost=cost):
            return np.abs(theta).sum() + cost @ np.maximum(1 - a @ theta, 0) ** 2

        reference_theta = minimise_hinge(a, 1, cost, np.ones(11))
        check_fit(
            result.loc["hinge_l2", fold],
            hinge_l2_objective,
            reference_theta,
            1e-3,
            train,
            test,
        )
        reference_theta = minimise_l1_squared_hinge(a, cost)
        check_fit(
            result.loc["squared_hinge_l1", fold],
            squared_hinge_l1_objective,
            reference_theta,
            1e-7,
            train,
            test,
        )


def crammer_singer_objective(x, label_mask, theta):
    scores = x @ theta.T
    return np.sum(theta**2) / 2 + np.sum(
        (scores + ~label_mask).max(axis=1) - scores[label_mask]
    )


def refine_crammer_singer(x, label_mask, theta, num_iterations=300):
    """Return the lowest objective found by preconditioned subgradient descent from ``theta``."""
    preconditioner = np.linalg.inv(x.T @ x + np.eye(x.shape[1]))
    best_objective = np.inf
    for step in range(1, num_iterations):
        most_violated = np.eye(len(theta))[(x @ theta.T + ~label_mask).argmax(axis=1)]
        theta = (
            theta
            - 3
            / np.sqrt(step)
            * (theta + (most_violated - label_mask).T @ x)
            @ preconditioner
        )
        best_objective = min(
            best_objective, crammer_singer_objective(x, label_mask, theta)
        )
    return best_objective


def test_crammer_singer_solution_is_near_optimal(spark, data_dir):
    result = (
        learners.linear_svc_crammer_singer(spark, data_dir)
        .toPandas()
        .sort_values("label")
    )
    for fold, train, test in brute.specimens(data_dir).pairs():
        rows = result[result.fold == fold]
        theta = np.array([parameters(row) for row in rows.itertuples()])
        x = add_intercept_column(train.x)
        label_mask = train.y[:, None] == rows.label.to_numpy()
        prediction = rows.label.to_numpy()[
            (add_intercept_column(test.x) @ theta.T).argmax(axis=1)
        ]
        assert_array_equal(rows.train_rows, label_mask.sum(axis=0))
        assert_allclose(rows.objective, crammer_singer_objective(x, label_mask, theta))
        assert_allclose(rows.accuracy, np.mean(prediction == test.y))
        assert rows.objective.max() < 1.002 * refine_crammer_singer(
            x, label_mask, theta
        )


def test_rfe_drops_feature_with_smallest_weight_each_round(spark, data_dir, tmp_path):
    result = (
        features.svm_rfe(spark, data_dir, str(tmp_path)).toPandas().sort_values("round")
    )
    saved_splits = (
        spark.read.parquet(f"{tmp_path}/sides").toPandas().sort_values("row_id")
    )
    for fold, train, test in brute.screenings(data_dir).pairs():
        remaining = list(SCREENING_FEATURES)
        for row in result[result.fold == fold].itertuples():
            assert list(row.features) == remaining
            x = add_intercept_column(train.x[:, np.isin(SCREENING_FEATURES, remaining)])
            a, offset = np.vstack([x, -x]), np.append(train.y, -train.y) - 0.1
            ridge = np.append(np.ones(len(remaining)), 0)
            fitted_objective, reference_objective = (
                ridge @ theta**2 / 2 + np.maximum(offset - a @ theta, 0).sum()
                for theta in (parameters(row), minimise_hinge(a, offset, 1, ridge, 40))
            )
            assert (
                row.objective == pytest.approx(fitted_objective)
                and fitted_objective <= 1.001 * reference_objective
            )
            assert row.dropped == remaining.pop(np.argmin(np.square(row.weights)))
        assert len(remaining) == 5 and {"drift", "heredity", "mass"} <= set(remaining)
        for role, split in (("train", train), ("test", test)):
            rows = saved_splits[
                (saved_splits.file_id == fold) & (saved_splits.role == role)
            ]
            expected_features = split.x[:, np.isin(SCREENING_FEATURES, remaining)]
            assert_array_equal(np.vstack(rows.features), expected_features)


@settings(deadline=None, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.integers(1, 12), st.floats(0.01, 50))
def test_lasso_subproblem_satisfies_optimality_conditions(
    seed, num_features, l1_penalty
):
    rng = np.random.default_rng(seed)
    x = rng.normal(1, 1, (40, num_features)) * 10.0 ** rng.integers(-1, 3, num_features)
    hessian = x.T @ x
    gradient = x.T @ rng.normal(size=40)
    initial_theta = rng.normal(size=num_features) * rng.integers(0, 2, num_features)
    solution = solve_lasso_subproblem(hessian, gradient, initial_theta, l1_penalty)
    solution_gradient = gradient + hessian @ (solution - initial_theta)
    assert_allclose(
        solution_gradient[solution != 0],
        -l1_penalty * np.sign(solution[solution != 0]),
        rtol=1e-5,
    )
    assert np.all(np.abs(solution_gradient) <= l1_penalty * (1 + 1e-5))
