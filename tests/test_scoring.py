import re

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import SparkContext
from pyspark.sql.functions import spark_partition_id

from foldsmith.jobs import scoring as jobs
from foldsmith.operators.scoring import check_models, score
from foldsmith.sources.tables import SCHEMAS, create_local_frame
from foldsmith.streaming.replay import replay_as_stream
from tests import brute_force as brute
from tests.support import configured, to_sorted_rows

PREDICTION_KEY = ["model_path", "row_id"]


def test_predictions_are_written_per_model_in_row_order(
    spark, data_dir, tmp_path, no_broadcasts
):
    result = (
        jobs.predict(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(PREDICTION_KEY)
    )
    expected = brute.stored_model_predictions(data_dir, "arrivals")
    assert_array_equal(result, expected[[*PREDICTION_KEY, "prediction"]])
    for path, rows in expected.groupby("model_path"):
        part_files = sorted(
            tmp_path.glob(f"predictions/model={path.replace('/', '_')}-*/*.csv")
        )
        assert [
            int(line) for part_file in part_files for line in part_file.open()
        ] == list(rows.prediction)
    invalid_models = spark.read.parquet(f"{tmp_path}/unfit_models").toPandas()
    saved_models = brute.table(data_dir, "saved_models")
    assert set(invalid_models.model_path) == set(saved_models.model_path) - set(
        expected.model_path
    )


def test_accuracy_counts_only_labelled_rows(spark, data_dir):
    result = jobs.predict_accuracy(spark, data_dir).toPandas().set_index("model_path")
    for path, rows in brute.stored_model_predictions(data_dir, "arrivals").groupby(
        "model_path"
    ):
        n_labelled = rows["class"].count()
        n_correct = np.sum(rows["class"] == rows.prediction)
        assert list(result.loc[path])[1:] == [
            len(rows),
            n_labelled,
            n_correct,
            n_correct / n_labelled,
        ]


def test_accuracy_requires_label_column(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="label"):
        jobs.predict_accuracy(spark, data_dir, str(tmp_path), label=None)
    assert not list(tmp_path.iterdir())


def test_scores_are_decoded_to_original_labels(spark, data_dir):
    result = jobs.decode_argmax(spark, data_dir).toPandas().sort_values(PREDICTION_KEY)
    expected = brute.stored_model_predictions(data_dir, "specimens")
    assert_array_equal(result.prediction, expected.prediction)
    assert_allclose(result.top_score, expected.top_score, atol=1e-10)


def test_loaded_model_predictions_match_fitted_models(spark, data_dir):
    result = jobs.model_roundtrip(spark, data_dir).toPandas()
    first_fold_size = np.sum(brute.specimens(data_dir).one_against_rest().folds() == 1)
    assert len(result) == 7 * first_fold_size and not pd.isna(result.prediction).any()
    assert_array_equal(result.loaded_prediction, result.prediction)
    assert (result.prediction == result.label).groupby(
        result.algorithm
    ).mean().min() >= 0.75


def test_model_roundtrip_joins_on_row_id_without_shuffling_model_names(
    spark, data_dir, capsys
):
    result = jobs.model_roundtrip(spark, data_dir)
    result.explain("formatted")
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert re.findall(r"Left keys \[2\]: \[(\w+)#", plan) == ["row_id"]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert len(shuffle_inputs) == 2 and not re.search(
        "chain_id|algorithm", "".join(shuffle_inputs)
    )
    predictions = result.toPandas()
    accuracy = (
        (predictions.loaded_prediction == predictions.label)
        .groupby(predictions.algorithm)
        .mean()
    )
    assert set(accuracy.nsmallest(3).index) == {
        "gaussian_nb",
        "logistic_regression",
        "pca_lda",
    }


def model(name, layers, features=("b", "a"), classes=(3, 7), activation=None):
    layer_structs = layers and [
        layer and {"weights": layer[0], "bias": layer[1]} for layer in layers
    ]
    return name, "linear", features, classes, activation, layer_structs


MARGIN_LAYER = ([[1.0, -1.0]], [0.0])
IDENTITY_LAYER = ([[1.0, 0.0], [0.0, 1.0]], [0.0, 0.0])


def test_check_models_reports_each_validation_error(spark):
    models = [
        model("unknown_feature", [MARGIN_LAYER], features=("a", "z")),
        model("unknown_feature", [MARGIN_LAYER], features=("a", None)),
        model("unknown_feature", [MARGIN_LAYER], features=None),
        model("missing_classes", [MARGIN_LAYER], classes=(3, None)),
        model("broken_layer_shapes", None),
        model("broken_layer_shapes", []),
        model("broken_layer_shapes", [None]),
        model("broken_layer_shapes", [([[1.0]], [0.0])]),
        model("broken_layer_shapes", [([None], [0.0])]),
        model("broken_layer_shapes", [MARGIN_LAYER, IDENTITY_LAYER], activation="relu"),
        model("unusable_weights", [([[1.0, None]], [0.0])]),
        model("unusable_weights", [([[1.0, 1.0]], [float("nan")])]),
        model("scores_do_not_match_classes", [IDENTITY_LAYER], classes=(1, 2, 3)),
        model("unknown_activation", [IDENTITY_LAYER, MARGIN_LAYER], activation="ReLU"),
        model("unknown_activation", [IDENTITY_LAYER, MARGIN_LAYER]),
        model(None, [MARGIN_LAYER], activation="unused"),
    ]
    validated_df = check_models(
        create_local_frame(spark, models, SCHEMAS["saved_models"]), ["a", "b"]
    )
    assert [row.problem for row in validated_df.collect()] == [row[0] for row in models]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 200])
def test_ties_and_missing_values_score_consistently_across_broadcast_sizes(
    spark, broadcast_bytes
):
    models = [model("margin", [MARGIN_LAYER]), model("scores", [IDENTITY_LAYER])]
    rows = [
        (1, 1.0, 2.0),
        (2, 2.0, 2.0),
        (3, None, float("inf")),
        (4, 5.0, float("nan")),
    ]
    scored_df = score(
        create_local_frame(spark, rows, "id int, a double, b double"),
        create_local_frame(spark, models, SCHEMAS["saved_models"]),
        ["a", "b"],
        ["id"],
        broadcast_bytes,
    )
    predictions = [
        row[2]
        for row in to_sorted_rows(scored_df.select("model_path", "id", "prediction"))
    ]
    assert predictions == [7, 3, 3, 3] + [3, 3, 3, 7]


def test_stream_scoring_with_large_models_avoids_broadcast_and_skew_on_identical_rows(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(
        SparkContext, "broadcast", lambda *_: pytest.fail("a broadcast")
    )
    models = [model("margin", [MARGIN_LAYER]), model("scores", [IDENTITY_LAYER])]
    models, sink_path = (
        create_local_frame(spark, models, SCHEMAS["saved_models"]),
        f"{tmp_path}/scored",
    )

    def build_writer(stream):
        scored_df = score(stream, models, ["a", "b"], ["a"]).withColumn(
            "task", spark_partition_id()
        )
        return scored_df.writeStream.option("path", sink_path)

    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        replay_as_stream(
            spark.range(8000).selectExpr("1D AS a", "2D AS b"),
            build_writer,
            str(tmp_path),
            1,
        )
    scored_df = spark.read.parquet(sink_path)
    counts = to_sorted_rows(scored_df.groupBy("model_path", "prediction").count())
    assert counts == [("margin", 7, 8000), ("scores", 3, 8000)]
    assert (
        max(count for _, count in scored_df.groupBy("task").count().collect())
        < 16_000 / 3
    )
