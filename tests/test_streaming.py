from datetime import UTC, datetime

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.errors import StreamingQueryException

from foldsmith.jobs import streams
from foldsmith.sources.keyed_table import KeyedTable
from foldsmith.sources.progress import StepLog
from foldsmith.sources.tables import create_local_frame
from foldsmith.streaming.bayes import load_latest_model, train_streaming_gaussian_nb
from foldsmith.streaming.monitoring import get_leaderboard_tables, track_leaderboard
from foldsmith.streaming.replay import run_available_now, replay_as_stream
from foldsmith.streaming.scoring import deduplicate_stream
from tests import brute_force as brute
from tests.support import to_sorted_rows

PREDICTION_KEY = ["model_path", "row_id"]


def test_streaming_predictions_match_batch_after_rerun(spark, data_dir, tmp_path):
    streams.stream_predict(spark, data_dir, str(tmp_path))
    result = (
        streams.stream_predict(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(PREDICTION_KEY)
    )
    expected = brute.stored_model_predictions(data_dir, "arrivals")
    assert_array_equal(
        result[[*PREDICTION_KEY, "prediction"]],
        expected[[*PREDICTION_KEY, "prediction"]],
    )
    assert_array_equal(result.taken_at, expected.taken_at.dt.tz_localize(None))
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/2").read_text()
    )


def test_daily_accuracy_uses_utc_days_in_any_time_zone(spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        result = to_sorted_rows(
            streams.stream_daily_accuracy(spark, data_dir).drop("accuracy")
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    predictions = brute.stored_model_predictions(data_dir, "arrivals")
    assert result == [
        (
            *key,
            len(rows),
            rows["class"].count(),
            np.sum(rows["class"] == rows.prediction),
        )
        for key, rows in predictions.groupby(
            ["model_path", predictions.taken_at.dt.date]
        )
    ]


class FailOnceTable(KeyedTable):
    """A table that fails the query once, after the upsert but before the micro-batch is committed."""

    armed = True

    def upsert(self, frame):
        super().upsert(frame)
        if self.armed:
            self.armed = False
            raise OSError("a failure made up for the test")


def test_leaderboard_removes_stale_leaders_and_is_idempotent_on_batch_replay(
    spark, tmp_path
):
    schema = "sd_id bigint, algo_id bigint, roc_auc double, computed_at timestamp"
    splits_df = create_local_frame(
        spark, [(1, "a"), (2, "a"), (3, "b")], "sd_id bigint, run_file string"
    )
    totals, leaders = get_leaderboard_tables(spark, str(tmp_path))
    totals = FailOnceTable(
        spark, totals.path, totals.keys, bucket_by=totals.bucket_by, bucket_rows=1
    )

    def process_batch(*rows):
        results_df = create_local_frame(spark, [(*row, None) for row in rows], schema)
        results_df.coalesce(1).write.parquet(f"{tmp_path}/inbox", mode="append")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox")
        run_available_now(
            track_leaderboard(stream, splits_df, totals, leaders),
            f"{tmp_path}/checkpoint",
        )
        return to_sorted_rows(leaders.read().select("run_file", "algo_id", "results"))

    with pytest.raises(StreamingQueryException):
        process_batch((1, 10, 0.9), (1, 11, 0.7), (2, 12, 0.7), (3, 10, 0.5))
    assert process_batch() == [("a", 10, 1), ("b", 10, 1)]
    assert process_batch((2, 10, 0.1)) == [("a", 11, 1), ("a", 12, 1), ("b", 10, 1)]


@pytest.mark.parametrize(
    ("horizon", "kept"), [(None, [1, 2, 3, 4]), ("2 days", [1, 2, 3])]
)
def test_deduplication_drops_late_rows_only_with_watermark(
    spark, tmp_path, horizon, kept
):
    schema = "row_id bigint, taken_at timestamp"
    for batch in ([(1, 1), (2, 20)], [(1, 1), (2, 20), (3, 19), (4, 2)]):
        rows = [(row_id, datetime(2024, 3, day, tzinfo=UTC)) for row_id, day in batch]
        create_local_frame(spark, rows, schema).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox")
        writer = deduplicate_stream(stream, horizon).writeStream.option(
            "path", f"{tmp_path}/kept"
        )
        run_available_now(writer, f"{tmp_path}/checkpoint")
    assert (
        sorted(row.row_id for row in spark.read.parquet(f"{tmp_path}/kept").collect())
        == kept
    )


def test_incrementally_trained_model_scores_rows(spark, tmp_path):
    df = spark.range(60).selectExpr(
        "if(id < 30, 'low', 'high') AS side", "double(id) AS x"
    )
    model_log = StepLog(spark, f"{tmp_path}/models")
    replay_as_stream(
        df,
        lambda stream: train_streaming_gaussian_nb(stream, "side", ["x"], model_log),
        str(tmp_path),
    )
    predictor, class_counts = load_latest_model(model_log)
    assert class_counts == [30, 30] and len(list(tmp_path.rglob("*.npz"))) == 3
    assert predictor.transform(df).where("prediction = side").count() == 60
