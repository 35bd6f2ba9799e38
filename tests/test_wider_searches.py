"""Tests for grid searches over submitted settings, repeated splits, activations and datasets."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from foldsmith.jobs import searches
from tests import brute_force as brute
from tests.support import to_sorted_rows, write_workspace

REFERENCE_ACTIVATIONS = {
    "relu": lambda z: np.maximum(z, 0),
    "tanh": np.tanh,
    "sigmoid": lambda z: 1 / (1 + np.exp(-z)),
    "linear": lambda z: z,
    "exponential": np.exp,
    "softmax": lambda z: np.exp(z) / np.exp(z).sum(axis=1, keepdims=True),
    "softplus": lambda z: np.log1p(np.exp(z)),
    "softsign": lambda z: z / (1 + abs(z)),
    "hard_sigmoid": lambda z: np.clip(z / 5 + 0.5, 0, 1),
    "elu": lambda z: np.where(z > 0, z, np.expm1(z)),
    "selu": lambda z: np.where(z > 0, 1.05070098 * z, 1.75809934 * np.expm1(z)),
}


def test_reported_weights_reproduce_accuracy_for_every_activation(spark, data_dir):
    result = searches.search_network_activations(spark, data_dir).toPandas()
    assert len(result) == 55
    for fold, train, test in brute.specimens(data_dir).pairs():
        for row in result[result.fold == fold].itertuples():
            weights = np.array(row.weights)
            w_hidden = weights[:2400].reshape(100, 24)
            w_output = weights[2400:].reshape(-1, 100)
            hidden = REFERENCE_ACTIVATIONS[row.activation](
                test.x @ w_hidden.T + row.biases[:100]
            )
            predicted = np.unique(train.y)[
                (hidden @ w_output.T + row.biases[100:]).argmax(axis=1)
            ]
            assert row.test_rows == len(test.y)
            assert row.accuracy == pytest.approx(np.mean(predicted == test.y))
    slow_converging = ("linear", "softmax", "sigmoid", "hard_sigmoid")
    mean_accuracy = result.groupby("activation").accuracy.mean()
    assert {
        name: m
        for name, m in mean_accuracy.items()
        if m < (0.63 if name in slow_converging else 0.76)
    } == {}


def test_repeated_splits_match_brute_force(spark, data_dir):
    result = searches.search_repeated_splits(spark, data_dir).toPandas()
    ranks = result.groupby(["k", "r"]).roc_auc.rank(method="min", ascending=False)
    assert len(result) == 18 and list(result["rank"]) == list(ranks)
    assert list(result.folds) == list(result.k * result.r)
    forests = result[result.algorithm == "random_forest"]
    assert forests.roc_auc.min() >= 0.86 and forests.roc_auc_spread.min() > 0
    examples = brute.specimens(data_dir).one_against_rest()
    result = result.set_index(["k", "r", "algorithm"])
    for k in (3, 5):
        splits = (split for rep in range(1, 21) for split in examples.pairs(k, rep))
        projected_splits = [
            (fold, *brute.project_onto_components(*train_test, 8))
            for fold, *train_test in splits
        ]
        for name, scorer in {"lda": brute.lda, "qda": brute.qda}.items():
            auc_by_fold = brute.fold_metrics(
                scorer, projected_splits
            ).roc_auc.to_numpy()
            auc_by_rep = auc_by_fold.reshape(20, k).mean(axis=1)
            for r in (10, 15, 20):
                row = result.loc[k, r, name]
                assert row.roc_auc == pytest.approx(auc_by_rep[:r].mean(), rel=1e-7)
                assert row.roc_auc_spread == pytest.approx(
                    auc_by_rep[:r].std(), rel=1e-7
                )


def generate_grid_entries(run_file, *stages):
    for stage, executable, axes in stages:
        axis_specs = [
            {"kind": "list", "flag": flag, "choices": c.split()}
            for flag, c in axes.items()
        ]
        yield {
            "run_file": run_file,
            "stage": stage,
            "executable": executable,
            "axes": axis_specs,
        }


def test_rejects_invalid_runs_and_preserves_parameter_formatting(spark, tmp_path):
    # Synthetic ARFF file with a string label, a date attribute and one malformed line.
    lines = [
        "@attribute x real",
        "@attribute seen date",
        "@attribute kind {no,yes}",
        "@data",
        "?",
    ]
    labels = ["yes", "no", "no"] * 20
    lines += [
        f"{n % 7 + 5 * (label == 'yes')},2020-01-01,{label}"
        for n, label in enumerate(labels)
    ]
    preprocess_stage = ("pre_processing", "PreProcessing", {})
    metrics_stage = ("metric_calculation", "BinaryMetrics", {})
    split_stage = ("datasplit", "SplitData", {"l": "kind", "k": "3"})
    qda = "QuadraticDiscriminantAnalysis"
    valid_stages = (
        preprocess_stage,
        split_stage,
        ("algorithm", qda, {"p": "0.1 0.10"}),
        metrics_stage,
    )
    entries = [
        *generate_grid_entries("pets_1_7.arff", *valid_stages),
        *generate_grid_entries("absent_8.arff", *valid_stages),
        *generate_grid_entries("pets_1_9.arff", *valid_stages[:3]),
        *generate_grid_entries(
            "pets_1_10.arff",
            preprocess_stage,
            split_stage,
            ("algorithm", qda, {"p": "7"}),
            metrics_stage,
        ),
    ]
    workspace_dir = write_workspace(
        tmp_path,
        search_settings=[
            entry | {"entry_id": entry_id} for entry_id, entry in enumerate(entries)
        ],
        stage_configs=[
            {"stage": stage, "executable": name} for stage, name, _ in valid_stages
        ],
        file_lines=[
            {"file_name": "pets_1.arff", "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ],
    )
    result = searches.search_from_settings(spark, workspace_dir, f"{tmp_path}/out")

    indices = np.arange(60)
    y = (indices % 3 == 0).astype(int)
    examples = brute.LabeledData(indices + 6, (indices % 7 + 5.0 * y)[:, None], y)
    mean_metrics = brute.fold_metrics(brute.qda, examples.pairs(3)).mean()
    scores = map(
        pytest.approx,
        mean_metrics[["accuracy", "precision", "recall", "f1_score", "roc_auc"]],
    )
    pipeline_fields = ("pets_1_7.arff", "default", "k=3;l=kind", "none", "none", qda)
    result_fields = (3, *scores, 1)
    assert to_sorted_rows(result) == [
        (*pipeline_fields, "p=0.1", *result_fields),
        (*pipeline_fields, "p=0.10", *result_fields),
    ]
    reasons = dict(spark.read.parquet(f"{tmp_path}/out/rejected_runs").collect())
    assert len(reasons) == 3 and reasons["pets_1_9.arff"] == "no_metric_calculation"
    assert (
        "missing" in reasons["absent_8.arff"] and "invalid" in reasons["pets_1_10.arff"]
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("line_no")
    ) == [(5,)]
