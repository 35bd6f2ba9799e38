"""Tests for linear models on one-hot encoded string columns."""

import pickle

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import SparkContext
from pyspark.sql.functions import array, col, lit

import foldsmith as fs
from foldsmith.jobs import searches
from foldsmith.learning import blocks, wide_solver
from foldsmith.learning.preparation import Preparation
from foldsmith.learning.table import TrainingTable
from foldsmith.operators.joins import BROADCAST_SETTING
from foldsmith.plans.cross_validation import PipelineConfig, Fold, fit_learners
from foldsmith.sources.tables import (
    SCREENING_FEATURES,
    SCREENING_STRING_COLUMNS,
    create_local_frame,
)
from tests import brute_force as brute
from tests.support import configured, get_executed_plan


def coordinate_descent_gain(x, codes, signed_labels, weights, squared_hinge, lasso):
    """Return the objective at ``weights`` and its relative reduction by block coordinate descent.

    Each iteration updates the dense features as one block, then the indicators of each column.
    """
    dense_indices = np.arange(x.shape[1])
    ridge = float(not lasso)

    def evaluate_objective(w):
        margin = signed_labels * (x @ w[dense_indices] + w[codes].sum(axis=1))
        hinge = np.maximum(1 - margin, 0)
        error_prob = 1 / (1 + np.exp(margin.clip(-500, 500)))
        losses = hinge**2 if squared_hinge else np.logaddexp(0, -margin)
        neg_grad, loss_hess = (
            (2 * hinge, 2.0 * (hinge > 0))
            if squared_hinge
            else (error_prob, error_prob - error_prob**2)
        )
        return (
            losses.sum() + (np.abs(w).sum() if lasso else w @ w / 2),
            -signed_labels * neg_grad,
            loss_hess,
        )

    w, objectives = weights.copy(), []
    for _ in range(40):
        objective, loss_grad, loss_hess = evaluate_objective(w)
        objectives.append(objective)
        gradient = loss_grad @ x + (
            np.sign(w[dense_indices]) if lasso else w[dense_indices]
        )
        w[dense_indices] -= np.linalg.solve(
            x.T * loss_hess @ x + np.eye(len(dense_indices)), gradient
        )
        for column in codes.T:
            indices, (_, loss_grad, loss_hess) = np.unique(column), evaluate_objective(
                w
            )
            hessian = np.bincount(column, loss_hess)[indices] + 1
            updated = (
                w[indices]
                - (np.bincount(column, loss_grad)[indices] + ridge * w[indices])
                / hessian
            )
            w[indices] = np.sign(updated) * np.maximum(
                np.abs(updated) - lasso / hessian, 0
            )
    return objectives[0], 1 - min(objectives) / objectives[0]


def test_reported_weights_match_reported_objective_and_are_optimal(
    spark, data_dir, tmp_path
):
    result = searches.search_wide_linear(spark, data_dir, str(tmp_path)).toPandas()
    examples = brute.screenings(data_dir)
    raw_df = brute.table(data_dir, "screenings").set_index("row_id").loc[examples.ids]
    categories = np.column_stack(
        [name + "=" + raw_df[name].fillna("0") for name in SCREENING_STRING_COLUMNS]
    )
    codes, indicators = pd.factorize(categories.ravel())
    names = [*SCREENING_FEATURES, "intercept", *indicators]
    x = np.column_stack([examples.x, np.ones(len(categories))])
    codes = codes.reshape(categories.shape) + 11
    assert len(result) == 15 * len(names)
    for (algorithm, params, fold), rows in result.groupby(
        ["algorithm", "params", "fold"]
    ):
        rows = rows.set_index("name").loc[names]
        is_train = examples.folds() != fold
        counts = np.bincount(codes[is_train].ravel(), minlength=len(names))
        counts[:11] = np.count_nonzero(x[is_train], axis=0)
        assert_array_equal(rows.nonzero_rows, counts)
        weights = rows.weight.to_numpy()
        signed_labels = 2.0 * examples.y - 1
        assert not weights[counts == 0].any()
        objective_flags = (algorithm == "linear_svc", params == "p=l1")
        reference = coordinate_descent_gain(
            x[is_train],
            codes[is_train],
            signed_labels[is_train],
            weights,
            *objective_flags,
        )
        assert_allclose(rows.objective, reference[0], rtol=1e-10)
        assert reference[1] < 1e-4
        is_correct = (x @ weights[:11] + weights[codes].sum(axis=1) > 0) == examples.y
        assert_allclose(rows.accuracy, is_correct[~is_train].mean())

    best = pd.read_parquet(tmp_path / "runs/screenings/best_importances").sort_values(
        "rank"
    )
    assert (
        list(best["rank"]) == list(range(1, len(names)))
        and best.importance.diff().max() < 1e-9
    )
    assert best.importance.sum() == pytest.approx(1)


def fit_models(df, features, learners, preparation=None):
    with TrainingTable(df, "y", features, preparation=preparation) as table:
        folds = fit_learners(
            table,
            [Fold(PipelineConfig(learner), 1, table.whole()) for learner in learners],
        )
        return [fold.predictor(table) for fold in folds]


def test_sharded_weights_match_dense_solver_objective(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.normal(size=900)
    town = rng.integers(30, size=900)
    kind = np.arange(900) % 3
    street = 2 * town + rng.integers(2, size=900)
    y = np.digitize(x + np.sin(town) + (kind == 1) + rng.normal(size=900), [-0.5, 1])
    rows = zip(range(900), y.tolist(), (1000 * x).tolist(), town, street, kind)
    df = create_local_frame(
        spark, rows, "row_id int, y int, x double, town int, street int, kind int"
    )
    cardinalities = {"town": 30, "street": 60, "kind": 3}
    one_hot_cols = {
        f"{c}{v}": (col(c) == v).cast("int")
        for c in cardinalities
        for v in range(cardinalities[c])
    }
    string_df = df.withColumns(
        {name: col(name).cast("string") for name in cardinalities}
    )
    learners = [
        fs.LogisticRegression(cost=0.5, intercept_scaling=3),
        fs.LinearSVC(cost=0.1, penalty="l1", class_weight="balanced"),
    ]
    dense_predictors = fit_models(
        df.withColumns(one_hot_cols), ["x", *one_hot_cols], learners
    )

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 300)
    monkeypatch.setattr(wide_solver, "COMMON_INDICATORS", 20)
    monkeypatch.setattr(wide_solver, "SLAB_WEIGHTS", 150)
    preparation = Preparation.fit(
        fs.Indicators(), string_df, list(cardinalities), f"{tmp_path}/codes"
    )
    wide_predictors = fit_models(
        string_df, ["town", "x", "street", "kind"], learners, preparation
    )
    for expected, actual in zip(dense_predictors, wide_predictors):
        relative_gap = actual.model.dense.objectives / expected.model.objectives - 1
        assert (
            actual.model.converged
            and -1e-9 < relative_gap.min()
            and relative_gap.max() < 1e-3
        )

    wide_predictors[0].save(spark, f"{tmp_path}/model")
    loaded = fs.Predictor.load(spark, f"{tmp_path}/model")
    scored_df = loaded.transform(string_df.withColumns(one_hot_cols), "wide")
    assert (
        dense_predictors[0].transform(scored_df).where("prediction = wide").count()
        >= 890
    )
    unseen_df = loaded.transform(string_df.withColumn("town", lit("elsewhere")))
    assert unseen_df.where("prediction IS NOT NULL").count() == 900


def test_broadcast_size_does_not_grow_with_feature_count(spark, tmp_path, monkeypatch):
    broadcast_sizes = []
    original_broadcast = SparkContext.broadcast
    max_sizes = []

    def record_broadcast(sc, value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast)
    for cardinality in (1000, 100_000):
        columns = (
            "id AS row_id",
            f"string(id % {cardinality}) AS text",
            "int(id % 2) AS y",
        )
        df = spark.range(2 * cardinality).selectExpr(*columns)
        preparation = Preparation.fit(
            fs.Indicators(), df, ["text"], f"{tmp_path}/{cardinality}"
        )
        (predictor,) = fit_models(df, ["text"], [fs.LinearSVC()], preparation)
        assert (
            predictor.transform(df).where("prediction = y").count() == 2 * cardinality
        )
        max_sizes.append(max(broadcast_sizes))
    assert max_sizes[1] < 1.1 * max_sizes[0] < 10_000


def test_scoring_shuffles_rows_only_for_high_cardinality_columns(spark, tmp_path):
    string_exprs = (
        "string(id % 3) AS few",
        "string(id % 200) AS many",
        "string(id % 5) AS some",
    )
    df = spark.range(800).selectExpr("id AS row_id", *string_exprs, "int(id % 2) AS y")
    names = ["few", "many", "some"]
    preparation = Preparation.fit(fs.Indicators(), df, names, f"{tmp_path}/codes")
    (predictor,) = fit_models(df, names, [fs.LinearSVC()], preparation)
    encoded_df = preparation.apply(df, names).select(
        "y", array(*names).alias("features")
    )
    with configured(spark, BROADCAST_SETTING, "1000"):
        scored_df = predictor.model.score(encoded_df.checkpoint())
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert get_executed_plan(scored_df).count("BroadcastHashJoin") == 2
    assert scored_df.where("prediction = y").count() == 800
