"""Incremental training of a Gaussian naive Bayes model on a stream."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr
from pyspark.sql.streaming import DataStreamWriter

from foldsmith.functions.names import quoted
from foldsmith.learning.bayes import GaussianNaiveBayes
from foldsmith.learning.moments import Moments
from foldsmith.learning.predictor import Predictor
from foldsmith.learning.preparation import Preparation
from foldsmith.operators.preparation import MAX_CLASSES
from foldsmith.sources.progress import StepLog, write_commit_marker

MODEL_FILE = "model.npz"


def train_streaming_gaussian_nb(
    stream: DataFrame,
    label: str,
    features: Sequence[str],
    model_log: StepLog,
    fill_value: int = 0,
) -> DataStreamWriter:
    """Save a model to ``model_log`` after each micro-batch, equivalent to a fit on all rows so far.

    The state holds per-class counts, means and variances, so earlier rows are never reread.
    """
    preparation = Preparation(fill_value)
    learner = GaussianNaiveBayes()
    feature_names = tuple(features)
    label_type = stream.schema[label].dataType.simpleString()

    def aggregate_features(agg_func: str) -> Column:
        return array(
            *(expr(f"{agg_func}(double({quoted(name)}))") for name in feature_names)
        )

    class_stats_df = (
        preparation.apply(stream, [label, *feature_names])
        .groupBy(quoted(label))
        .agg(count("*"), aggregate_features("avg"), aggregate_features("var_pop"))
    )

    def save_model(batch_df: DataFrame, batch_id: int) -> None:
        class_stats = batch_df.orderBy(quoted(label)).take(MAX_CLASSES + 1)
        if len(class_stats) > MAX_CLASSES:
            raise ValueError(
                f"{label!r} has more than {MAX_CLASSES} values; is it a class label?"
            )
        if not class_stats:
            return
        classes, *stat_columns = zip(*class_stats)
        counts, means, variances = map(np.array, stat_columns)
        moments = Moments(
            counts, counts.astype(float), means, variances * counts[:, None], 0 * means
        )
        model = learner.from_moments(moments)
        predictor = Predictor(
            str(learner), feature_names, classes, label_type, preparation, (), model
        )
        model_dir = model_log.next_folder()
        predictor.save(model_log.spark, f"{model_dir}/{MODEL_FILE}")
        write_commit_marker(
            model_log.spark,
            model_dir,
            {"batch": batch_id, "class_rows": counts.tolist()},
        )

    return class_stats_df.writeStream.outputMode("complete").foreachBatch(save_model)


def load_latest_model(model_log: StepLog) -> tuple[Predictor, list[int]] | None:
    """Return the latest model and its per-class training row counts, or ``None`` if none is saved."""
    for model_dir, metadata in model_log.finished(newest_first=True):
        return (
            Predictor.load(model_log.spark, f"{model_dir}/{MODEL_FILE}"),
            metadata["class_rows"],
        )
    return None
