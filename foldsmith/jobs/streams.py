"""Jobs that run the streaming queries to completion over the workspace's tables.

Each job replays its table in several batches, stopping and restarting the query between them, and
returns the persisted table that the query maintains.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from foldsmith.jobs.inputs import LABEL, OutputDir, with_binary_label
from foldsmith.plans.batch_scoring import filter_compatible_models
from foldsmith.sources.keyed_table import KeyedTable
from foldsmith.sources.progress import StepLog
from foldsmith.sources.tables import SCREENING_FEATURES, load, create_local_frame
from foldsmith.streaming import bayes, monitoring, scoring
from foldsmith.streaming.replay import replay_as_stream


def stream_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each streaming arrival exactly once with every compatible saved model."""
    output_dir = OutputDir(spark, output, "stream_predict")
    models = filter_compatible_models(
        load(spark, data_dir, "saved_models"), SCREENING_FEATURES, output_dir.path
    )
    path = f"{output_dir.path}/predictions"
    with scoring.state_on_disk(spark):
        replay_as_stream(
            load(spark, data_dir, "arrivals").select(
                "row_id", "taken_at", *SCREENING_FEATURES
            ),
            lambda stream_df: scoring.append_predictions(
                stream_df, models, SCREENING_FEATURES, path
            ),
            output_dir.path,
        )
    return spark.read.schema(scoring.PREDICTION_SCHEMA).parquet(path)


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each saved model's daily accuracy, handling late and duplicate records."""
    output_dir = OutputDir(spark, output, "stream_accuracy")
    models = filter_compatible_models(
        load(spark, data_dir, "saved_models"), SCREENING_FEATURES, output_dir.path
    )
    daily_table = KeyedTable(
        spark, f"{output_dir.path}/daily_accuracy", scoring.DAILY_KEY
    )
    features = SCREENING_FEATURES
    with scoring.state_on_disk(spark):
        replay_as_stream(
            load(spark, data_dir, "arrivals").select(
                "row_id", "taken_at", LABEL, *features
            ),
            lambda stream_df: scoring.track_daily_accuracy(
                stream_df, models, features, LABEL, daily_table
            ),
            output_dir.path,
        )
    return daily_table.read(default=create_local_frame(spark, [], scoring.DAILY_SCHEMA))


def stream_fold_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each binary classification fold's confusion matrix and AUC as predictions arrive."""
    output_dir = OutputDir(spark, output, "stream_folds")
    manifests = load(spark, data_dir, "manifests")
    metrics_table = monitoring.get_fold_metric_table(
        spark, f"{output_dir.path}/fold_metrics"
    )
    replay_as_stream(
        load(spark, data_dir, "fold_predictions").drop("line_no"),
        lambda stream_df: monitoring.track_fold_metrics(
            stream_df, manifests, metrics_table
        ),
        output_dir.path,
    )
    return metrics_table.read(
        default=create_local_frame(spark, [], monitoring.FOLD_METRIC_SCHEMA)
    )


def stream_best_configuration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each run's top-ranked configurations as fold results arrive."""
    output_dir = OutputDir(spark, output, "stream_leaders")
    splits = load(spark, data_dir, "split_configs")
    totals, leaderboard = monitoring.get_leaderboard_tables(spark, output_dir.path)
    replay_as_stream(
        load(spark, data_dir, "fold_results").select(
            "sd_id", "algo_id", "roc_auc", "computed_at"
        ),
        lambda stream_df: monitoring.track_leaderboard(
            stream_df, splits, totals, leaderboard
        ),
        output_dir.path,
    )
    return leaderboard.read(
        default=create_local_frame(spark, [], monitoring.LEADERBOARD_SCHEMA)
    )


def stream_gaussian_nb(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally train Gaussian naive Bayes on screenings and return the final parameters."""
    output_dir = OutputDir(spark, output, "stream_bayes")
    model_log = StepLog(spark, f"{output_dir.path}/models")
    replay_as_stream(
        load(spark, data_dir, "screenings").select(LABEL, *SCREENING_FEATURES),
        lambda stream_df: bayes.train_streaming_gaussian_nb(
            with_binary_label(stream_df), LABEL, SCREENING_FEATURES, model_log
        ),
        output_dir.path,
    )
    rows = []
    if latest := bayes.load_latest_model(model_log):
        predictor, class_counts = latest
        model = predictor.model
        for i, label in enumerate(predictor.classes):
            prior = math.exp(model.log_priors[i])
            for name, mean, variance in zip(
                predictor.features, model.means[i], model.variances[i]
            ):
                rows.append((label, name, class_counts[i], prior, mean, variance))
    schema = "label int, name string, n_rows bigint, prior double, mean double, variance double"
    return create_local_frame(spark, rows, schema)
