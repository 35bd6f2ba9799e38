from functools import partial

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from foldsmith.jobs import importances, learners
from foldsmith.sources.tables import SCREENING_FEATURES
from tests import brute_force as brute
from tests.support import configured

SHRINKAGE_SCORERS = {f"v={v}": partial(brute.lda, shrinkage=v) for v in (0.1, 0.5)}
CASES = {
    "lda": (brute.specimens, {None: brute.lda}),
    "lda_shrinkage": (brute.specimens, SHRINKAGE_SCORERS),
    "lda_auto_shrinkage": (
        brute.screenings,
        {None: partial(brute.lda, shrinkage="auto")},
    ),
    "lda_eigen": (
        brute.specimens,
        {None: partial(brute.lda, shrinkage=0.1, eigen=True)},
    ),
    "qda": (
        brute.screenings,
        {f"p={p}": partial(brute.qda, regularisation=p) for p in (0, 0.1)},
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_predictions_match_closed_form_reference(spark, data_dir, job):
    load_examples, scorers = CASES[job]
    result = getattr(learners, job)(spark, data_dir).toPandas().sort_values("row_id")
    examples = load_examples(data_dir)
    assert len(result) == len(scorers) * len(examples.ids)
    for params, scorer in scorers.items():
        param_rows = result[result.params == params] if params else result
        for fold, train, test in examples.pairs():
            rows = param_rows[param_rows.fold == fold]
            prediction, confidence = brute.classify(scorer, train, test.x)
            assert_array_equal(rows.row_id, test.ids)
            assert_array_equal(rows.label, test.y)
            assert_array_equal(rows.prediction, prediction)
            assert_allclose(rows.confidence, confidence, rtol=1e-8)


def test_coefficient_importances(spark, data_dir):
    result = importances.importance_coefficient(spark, data_dir).toPandas()
    models = result.set_index("name").groupby(["algorithm", "fold"])
    for fold, train, _ in brute.screenings(data_dir).pairs():
        positives = train.x[train.y == 1]
        negatives = train.x[train.y == 0]
        expected = {
            "lda": brute.pooled_precision(train)
            @ (positives.mean(axis=0) - negatives.mean(axis=0)),
            "bernoulli_nb": np.log(
                ((positives > 0).sum(axis=0) + 1) / (len(positives) + 2)
            ),
        }
        for algorithm, coefficients in expected.items():
            rows = models.get_group((algorithm, fold)).loc[list(SCREENING_FEATURES)]
            assert_allclose(
                rows.importance, np.abs(coefficients) / np.abs(coefficients).sum()
            )
            sorted_rows = rows.round(9).sort_values(
                ["importance", "name"], ascending=False
            )
            assert_array_equal(sorted_rows["rank"], range(1, 11))


@pytest.mark.parametrize("batch_rows", [10, 10_000])
def test_permutation_importance_is_close_to_expected_value(spark, data_dir, batch_rows):
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        result = importances.importance_permutation(spark, data_dir).toPandas()
    result = result.set_index(["fold", "name"])
    rng = np.random.default_rng(0)
    for fold, train, test in brute.screenings(data_dir).pairs():
        accuracy = np.mean(
            brute.classify(brute.gaussian_nb, train, test.x)[0] == test.y
        )
        for feature_index, name in enumerate(SCREENING_FEATURES):
            x = np.tile(test.x, (10, 1))
            x[:, feature_index] = rng.permutation(x[:, feature_index])
            permuted_accuracy = np.mean(
                brute.classify(brute.gaussian_nb, train, x)[0] == np.tile(test.y, 10)
            )
            row = result.loc[fold, name]
            assert (row.test_rows, row.accuracy) == (
                len(test.y),
                pytest.approx(accuracy),
            )
            assert abs(row.importance - (accuracy - permuted_accuracy)) < 1 / np.sqrt(
                len(test.y)
            )
