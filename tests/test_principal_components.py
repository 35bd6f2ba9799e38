import numpy as np
from numpy.testing import assert_allclose, assert_array_equal

from foldsmith.jobs import features
from foldsmith.sources.outputs import Output
from foldsmith.sources.tables import SCREENING_FEATURES
from tests import brute_force as brute


def test_pca_projects_train_and_test_onto_training_components(
    spark, data_dir, tmp_path
):
    result = (
        features.pca(spark, data_dir, str(tmp_path)).toPandas().sort_values("row_id")
    )
    output = Output(spark, f"{tmp_path}/sides")
    exported_train = (
        output.read().where("role = 'train'").toPandas().sort_values("row_id")
    )
    assert "pca n=8" in output.notes()["folds"][0]["chain"]
    for fold, *train_test in brute.specimens(data_dir).pairs():
        train, test = brute.project_onto_components(*train_test, 8)
        rows = result[result.fold == fold]
        assert_array_equal(rows.label, test.y)
        assert_allclose(rows.filter(like="pc"), test.x, atol=1e-10)
        assert_allclose(
            np.vstack(exported_train.features[exported_train.file_id == fold]),
            train.x,
            atol=1e-10,
        )


def test_whitening_scales_to_unit_variance_and_zeroes_constant_component(
    spark, data_dir
):
    result = features.pca_whiten(spark, data_dir).toPandas().sort_values("row_id")
    for fold, *train_test in brute.specimens(data_dir).pairs():
        train, test = brute.project_onto_components(*train_test, 23)
        whitened = np.vstack(result.components[result.fold == fold])
        assert_allclose(whitened[:, :23], test.x / train.x.std(axis=0), atol=1e-8)
        assert not whitened[:, 23].any()


def test_component_report_matches_brute_force(spark, data_dir):
    result = (
        features.pca_components(spark, data_dir).toPandas().sort_values("component")
    )
    for fold, train, _ in brute.screenings(data_dir).pairs():
        variances, loadings = brute.principal_components(train.x)
        rows = result[result.fold == fold]
        assert_allclose(rows.variance, variances)
        assert_allclose(rows.cumulative_share, np.cumsum(variances) / variances.sum())
        assert_allclose(np.vstack(rows.loadings), loadings, atol=1e-8)
        assert_array_equal(
            rows.top_feature, np.take(SCREENING_FEATURES, abs(loadings).argmax(1))
        )


def test_approximate_pca_explained_variance_is_close_to_exact(spark, data_dir):
    result = (
        features.pca_wide_approx(spark, data_dir).toPandas().sort_values("component")
    )
    vectors = brute.table(data_dir, "embeddings").embedding.dropna()
    x = np.array([v for v in vectors if len(v) == 64 and np.isfinite(v).all()], float)
    loadings = np.vstack(result.loadings)
    assert_array_equal(result.n_rows, [len(x)] * 8)
    assert_allclose(loadings @ loadings.T, np.eye(8), atol=1e-9)
    assert_allclose(result.variance, (x @ loadings.T).var(axis=0))
    exact_cumulative_variance = np.cumsum(brute.principal_components(x)[0][:8])
    assert np.all(np.cumsum(result.variance) >= 0.98 * exact_cumulative_variance)
