import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from foldsmith.jobs import importances, learners
from foldsmith.sources.tables import SCREENING_FEATURES
from tests import brute_force as brute


def accuracy(predictions):
    return np.mean(predictions.prediction == predictions.label)


def left_split_mask(x, split):
    return x[:, SCREENING_FEATURES.index(split.feature)] <= split.threshold


def test_decision_tree_meets_minimum_balanced_accuracy(spark, data_dir):
    result = learners.decision_tree(spark, data_dir).toPandas()
    assert result.groupby(["max_depth", "fold", "leaf"]).prediction.nunique().max() == 1
    for depth, min_accuracy in {4: 0.63, 8: 0.71}.items():
        rows = result[result.max_depth == depth]
        assert rows.groupby("fold").leaf.nunique().max() <= 2**depth
        assert (rows.prediction == rows.label).groupby(
            rows.label
        ).mean().mean() >= min_accuracy


def test_decision_tree_reports_node_counts_and_respects_size_limits(spark, data_dir):
    nodes = (
        learners.decision_tree_limits(spark, data_dir).toPandas().sort_values("node_id")
    )
    _, x, y = brute.screenings(data_dir)
    node_ids = np.ones(len(y), int)
    prediction = np.zeros(len(y))
    for node in nodes.itertuples():
        in_node = node_ids == node.node_id
        assert (node.n_rows, node.positives) == (in_node.sum(), y[in_node].sum())
        assert node.prediction == (node.positives * len(y) > node.n_rows * y.sum())
        assert node.n_rows >= (0.05 if node.feature else 0.01) * len(y)
        prediction[in_node] = node.prediction
        if node.feature:
            node_ids[in_node] = 2 * node.node_id + ~left_split_mask(x[in_node], node)
    assert (
        set(node_ids) == set(nodes.node_id[nodes.feature.isna()])
        and len(set(node_ids)) == 16
    )
    assert (prediction[y == 1].mean() + 1 - prediction[y == 0].mean()) / 2 >= 0.75


def test_random_forest_meets_minimum_accuracy_per_depth(spark, data_dir):
    result = learners.random_forest(spark, data_dir).toPandas()
    assert_array_equal(result.prediction, result.probability > 0.5)
    assert accuracy(result[result.max_depth == 5]) >= 0.78
    assert accuracy(result[result.max_depth == 10]) >= 0.82


def test_adaboost_rounds_match_reference_weight_updates(spark, data_dir):
    result = learners.adaboost(spark, data_dir).toPandas().sort_values("round")
    for fold, train, test in brute.screenings(data_dir).pairs():
        stumps = result[result.fold == fold]
        assert_array_equal(stumps["round"], range(1, 51))
        sample_weight = np.ones(len(train.y))
        margin = np.zeros(len(test.y))
        for stump in stumps.itertuples():
            labels = (stump.low_label, stump.high_label)
            misclassified = (
                np.where(left_split_mask(train.x, stump), *labels) != train.y
            )
            error = sample_weight[misclassified].sum() / sample_weight.sum()
            assert_allclose(
                [stump.error, stump.alpha], [error, np.log((1 - error) / error)]
            )
            sample_weight[misclassified] *= np.exp(stump.alpha)
            prediction = np.where(left_split_mask(test.x, stump), *labels)
            margin += stump.alpha * (2 * prediction - 1)
            assert stump.accuracy == pytest.approx(np.mean((margin > 0) == test.y))
        assert stumps.accuracy.iloc[-1] >= 0.81


def test_real_adaboost_predicts_from_finite_margins(spark, data_dir):
    result = learners.adaboost_real(spark, data_dir).toPandas()
    assert np.isfinite(result.margin).all()
    assert_array_equal(result.prediction, result.margin > 0)
    assert accuracy(result) >= 0.83


def test_adaboost_supports_every_base_learner(spark, data_dir):
    result = learners.adaboost_base_learners(spark, data_dir).toPandas()
    mean_accuracy = result.groupby("base").accuracy.mean()
    assert len(result) == 35 and result.rounds.between(1, 5).all()
    assert mean_accuracy.min() >= 0.55
    assert mean_accuracy[["tree", "forest", "gaussian_nb", "qda"]].min() >= 0.87


def test_tree_learners_handle_imbalanced_multiclass_data(spark, data_dir):
    result = learners.tree_learners_multiclass(spark, data_dir).toPandas()
    min_accuracies = {"decision_tree": 0.66, "random_forest": 0.79, "adaboost": 0.58}
    for algorithm, min_accuracy in min_accuracies.items():
        assert accuracy(result[result.algorithm == algorithm]) >= min_accuracy


def test_impurity_importances_rank_informative_features_above_noise(spark, data_dir):
    result = importances.importance_impurity(spark, data_dir).toPandas()
    assert_allclose(result.groupby(["algorithm", "fold"]).importance.sum(), np.ones(15))
    ensembles = result[result.algorithm != "decision_tree"]
    ranks = ensembles.pivot(index=["algorithm", "fold"], columns="name", values="rank")
    signal = ranks[["glucose", "pressure"]]
    noise = ranks[["cells", "skinfold"]]
    assert (signal.max(axis=1) < noise.min(axis=1)).all()
