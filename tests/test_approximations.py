import itertools
import math

import numpy as np
import pytest

from foldsmith.jobs import preparation, results
from foldsmith.operators.folds import hashed_folds
from foldsmith.operators.metrics import binary_metrics
from tests import brute_force as brute
from tests.support import assert_same_rows


def test_hashed_folds_are_approximately_balanced_and_independent(spark, data_dir):
    result = preparation.kfold_approx(spark, data_dir).toPandas()
    for _, rows in result.groupby(["rep", "class"]):
        fold_sizes = np.bincount(rows.fold, minlength=6)[1:]
        assert np.abs(fold_sizes - len(rows) / 5).max() <= 2 * math.sqrt(len(rows)) + 2
    folds = result.pivot(index="row_id", columns="rep", values="fold")
    for a, b in itertools.combinations([1, 2, 3], 2):
        assert (
            abs(np.sum(folds[a] == folds[b]) - len(folds) / 5)
            <= 2 * math.sqrt(len(folds)) + 2
        )


def test_hashed_folds_are_stable_when_rows_are_added(spark):
    small_df, large_df = (
        hashed_folds(spark.range(num_rows), key="id", repetitions=2)
        for num_rows in (50, 500)
    )
    assert_same_rows(large_df.where("id < 50"), small_df)


def test_approximate_median_rank_error_is_within_one_percent(spark, data_dir):
    result = results.median_abs_error_approx(spark, data_dir).toPandas()
    result = result.set_index(["output_id", "file_id"])
    output_ids = (
        brute.table(data_dir, "manifests").query("task == 'regression'").output_id
    )
    rows = brute.table(data_dir, "fold_predictions").eval(
        "error = abs(label - prediction)"
    )
    folds = rows[rows.output_id.isin(output_ids) & np.isfinite(rows.error)].groupby(
        result.index.names
    )
    assert len(result) == len(folds)
    for key, fold in folds:
        errors, n = np.sort(fold.error), len(fold)
        min_rank = max(1, math.floor(0.49 * n))
        max_rank = min(n, math.ceil(0.51 * n) + 1)
        assert (
            result.n_rows[key] == n
            and errors[min_rank - 1] <= result.medae[key] <= errors[max_rank - 1]
        )


def test_mcc_avoids_integer_overflow_on_large_fold(spark):
    df = spark.range(2_000_000).selectExpr(
        "0 AS fold",
        "id % 2 AS label",
        "if(id % 10 < 2, 1 - id % 2, id % 2) AS prediction",
    )
    assert binary_metrics(df, ["fold"]).first().mcc == pytest.approx(0.6)
