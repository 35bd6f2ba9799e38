from functools import partial

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from foldsmith.jobs import searches
from foldsmith.sources.tables import SCREENING_FEATURES
from tests import brute_force as brute

FAST_SCORERS = {
    "gaussian_nb": brute.gaussian_nb,
    "bernoulli_nb": brute.bernoulli_nb,
    "lda": brute.lda,
}
GAUSSIAN_SCORERS = {
    "gaussian_nb": brute.gaussian_nb,
    "lda": brute.lda,
    "qda": brute.qda,
}


def assert_means_match(row, fold_metrics):
    means = fold_metrics.drop(columns="fold").mean()
    assert row.folds == len(fold_metrics)
    assert_allclose(row[means.index].astype(float), means, atol=1e-9)


def assert_ranked_by_auc(result):
    assert_array_equal(
        result["rank"], result.roc_auc.round(9).rank(method="min", ascending=False)
    )


def test_binary_search_matches_brute_force_and_writes_outputs(
    spark, data_dir, tmp_path
):
    result = searches.search_binary(spark, data_dir, str(tmp_path)).toPandas()
    result = result.set_index(["algorithm", "params"])
    dataset = brute.screenings(data_dir, with_texts=True)
    folds = [*dataset.pairs(rep=1), *dataset.pairs(rep=2)]
    scorers = {
        ("gaussian_nb", "default"): brute.gaussian_nb,
        ("lda", "default"): brute.lda,
        **{
            ("bernoulli_nb", f"a={a}"): partial(brute.bernoulli_nb, smoothing=a)
            for a in (0.5, 1)
        },
        **{
            ("qda", f"p={p}"): partial(brute.qda, regularisation=p) for p in (0.01, 0.1)
        },
    }
    for key, scorer in scorers.items():
        assert_means_match(result.loc[key], brute.fold_metrics(scorer, folds))
    assert_ranked_by_auc(result)

    expected_counts = {"stage_configs": 7, "split_configs": 1, "fold_results": 60}
    expected_counts |= {
        "runs/screenings/best_model": 1,
        "runs/screenings/best_importances": 14,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts
    assert len(list(tmp_path.rglob("*.npz"))) == 60


def test_multiclass_search_matches_brute_force(spark, data_dir):
    result = searches.search_multiclass(spark, data_dir).toPandas()
    dataset = brute.specimens(data_dir)
    assert len(result) == 18
    for _, row in result.iterrows():
        folds = list(dataset.pairs(row.k))
        if row.extraction != "none":
            n_components = int(row.extraction.removeprefix("pca"))
            folds = [
                (fold, *brute.project_onto_components(*train_test, n_components))
                for fold, *train_test in folds
            ]
        scores = brute.fold_metrics(
            GAUSSIAN_SCORERS[row.algorithm], folds, brute.multiclass_metrics
        )
        assert_means_match(row, scores)
    assert_ranked_by_auc(result)


def test_all_learner_families_are_evaluated_on_same_folds(spark, data_dir):
    result = (
        searches.search_all_learners(spark, data_dir).toPandas().set_index("algorithm")
    )
    folds = list(brute.specimens(data_dir).one_against_rest().pairs())
    for name, scorer in (FAST_SCORERS | GAUSSIAN_SCORERS).items():
        assert_means_match(result.loc[name], brute.fold_metrics(scorer, folds))
    min_aucs = {"logistic_regression": 0.78, "linear_svc": 0.78, "decision_tree": 0.82}
    remaining_aucs = result.roc_auc.drop(list(FAST_SCORERS | GAUSSIAN_SCORERS))
    assert len(remaining_aucs) == 9
    assert {
        name: auc
        for name, auc in remaining_aucs.items()
        if auc < min_aucs.get(name, 0.87)
    } == {}
    assert_ranked_by_auc(result)


def test_search_with_all_pipeline_stages(spark, data_dir):
    result = searches.search_reduced_features(spark, data_dir).toPandas()
    assert len(result.groupby(["k", "components", "algorithm"])) == 8
    assert_array_equal(result.folds, result.k)
    assert result.roc_auc.min() >= 0.70


def test_neural_network_search(spark, data_dir):
    result = searches.search_multiclass_network(spark, data_dir).toPandas()
    min_accuracy = result.groupby("dropout_percent").accuracy.min()
    assert sorted(result.layers) == ["[10,10,10]"] * 2 + ["[15,20,10]"] * 2
    assert min_accuracy[0] >= 0.68 and min_accuracy[50] >= 0.38


def test_resumed_search_matches_uninterrupted_search(spark, data_dir, tmp_path):
    result = (
        searches.search_resume(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("fold")
    )
    folds = list(brute.screenings(data_dir).pairs())
    columns = ["fold", "accuracy", "roc_auc"]
    for name, scorer in FAST_SCORERS.items():
        rows = result[result.algorithm == name]
        assert_allclose(rows[columns], brute.fold_metrics(scorer, folds)[columns])
        assert set(rows.attempt) == {1 if name == "gaussian_nb" else 2}
    assert len(list(tmp_path.rglob("*.npz"))) == 15
    stage_configs = spark.read.parquet(f"{tmp_path}/stage_configs").toPandas()
    assert sorted(stage_configs.executable) == sorted([*FAST_SCORERS, "pre_processing"])


def test_new_rows_are_scored_with_best_fold_of_best_algorithm(spark, data_dir):
    result = (
        searches.search_then_score(spark, data_dir).toPandas().sort_values("row_id")
    )
    folds = list(brute.screenings(data_dir, with_texts=True).pairs())
    scores = {
        name: brute.fold_metrics(scorer, folds).roc_auc
        for name, scorer in GAUSSIAN_SCORERS.items()
    }
    best_algorithm = max(scores, key=lambda name: scores[name].mean())
    fold, train, _ = folds[scores[best_algorithm].argmax()]
    arrivals = (
        brute.table(data_dir, "arrivals")
        .drop_duplicates("row_id")
        .sort_values("row_id")
    )
    x = brute.coded(arrivals, brute.table(data_dir, "screenings"))
    assert set(zip(result.algorithm, result.fold)) == {(best_algorithm, fold)}
    assert_array_equal(
        result.prediction, brute.classify(GAUSSIAN_SCORERS[best_algorithm], train, x)[0]
    )


def nearest_mean(train, x):
    for label in (0, 1):
        yield -1e6 * np.linalg.norm(x - train.x[train.y == label].mean(axis=0), axis=1)


def test_custom_transform_learner_and_metric(spark, data_dir):
    result = (
        searches.custom_stage(spark, data_dir)
        .toPandas()
        .set_index(["algorithm", "fold"])
    )
    scorers = {"gaussian_nb": brute.gaussian_nb, "nearest_mean": nearest_mean}
    for fold, train, test in brute.screenings(data_dir).pairs():
        x_train, x_test = (
            (subset.x - train.x.min(axis=0)) / np.ptp(train.x, axis=0)
            for subset in (train, test)
        )
        for name, scorer in scorers.items():
            error = (
                test.y - brute.classify(scorer, train._replace(x=x_train), x_test)[0]
            )
            cost = np.mean(5 * (error == 1) + (error == -1))
            assert_allclose(
                result.loc[name, fold], [len(error), np.mean(error == 0), cost]
            )


def test_mllib_estimators_are_evaluated_alongside_built_in_learners(spark, data_dir):
    result = (
        searches.custom_mllib_search(spark, data_dir).toPandas().set_index("algorithm")
    )
    assert list(result.folds) == [5, 5, 5]
    assert result.roc_auc["mllib_bayes"] == pytest.approx(
        result.roc_auc["gaussian_nb"], abs=0.005
    )
    assert result.roc_auc["mllib_tree"] > 0.75


def test_custom_regressors(spark, data_dir):
    result = (
        searches.custom_regression_search(spark, data_dir)
        .toPandas()
        .set_index("params")
    )
    rows = brute.table(data_dir, "screenings")
    rows = rows[np.isfinite(rows.glucose)]
    x = brute.to_feature_matrix(
        rows, [name for name in SCREENING_FEATURES if name != "glucose"]
    )
    dataset = brute.LabeledData(rows.row_id.to_numpy(), x, rows.glucose.to_numpy())

    def compute_ridge_metrics(penalty):
        for fold, train, test in dataset.pairs(stratified=False):
            centred = train.x - train.x.mean(axis=0)
            scatter = centred.T @ centred
            weights = np.linalg.solve(
                scatter + penalty * np.eye(9), centred.T @ train.y
            )
            error = test.y - train.y.mean() - (test.x - train.x.mean(axis=0)) @ weights
            abs_error = np.abs(error)
            error_metrics = {
                "mae": abs_error.mean(),
                "mse": np.mean(abs_error**2),
                "medae": np.median(abs_error),
            }
            yield {"fold": fold, "evs": 1 - error.var() / test.y.var(), **error_metrics}

    for params, penalty in {"default": 1e30, "a=1": 1, "a=10000": 10_000}.items():
        assert_means_match(
            result.loc[params], pd.DataFrame(compute_ridge_metrics(penalty))
        )
    assert list(result.mse[result.is_best]) == [
        pytest.approx(result.mse.min(), abs=1e-9)
    ]
