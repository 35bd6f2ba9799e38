"""Batch-score a table with stored models and write the predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldsmith.functions.names import safe_folder_name
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.scoring import accuracy_counts, check_models, score
from foldsmith.sources.exports import export_prediction_column
from foldsmith.sources.outputs import Output


def filter_compatible_models(
    models: DataFrame, columns: Sequence[str], output_path: str
) -> DataFrame:
    """Return the models compatible with ``columns`` and report the rest in ``unfit_models``."""
    validated = check_models(models, columns)
    incompatible = validated.where("problem IS NOT NULL").select(
        "model_path", "algorithm", "problem"
    )
    Output(models.sparkSession, f"{output_path}/unfit_models").replace(incompatible)
    return validated.where("problem IS NULL").drop("problem")


def score_table(
    df: DataFrame,
    models: DataFrame,
    output_path: str,
    columns: Sequence[str],
    label: str | None = None,
    key: str = "row_id",
) -> DataFrame:
    """Deduplicate on ``key`` and score with every model compatible with the numeric ``columns``.

    The result is written as a table, and per model as one headerless column in key order. The
    ``label`` column is passed through for comparison and is never used as a feature.
    """
    passthrough_cols = [key, label] if label else [key]
    features = [name for name in columns if name != label]
    deduplicated = df.select(*passthrough_cols, *features).dropDuplicates([key])
    compatible_models = filter_compatible_models(models, features, output_path)
    scored = score(deduplicated, compatible_models, features, passthrough_cols).drop(
        "top_score"
    )
    written = Output(df.sparkSession, f"{output_path}/scored").replace(scored)
    folders = models.select("model_path", safe_folder_name("model_path").alias("model"))
    by_model = lookup_join(written, folders, ["model_path"])
    export_prediction_column(by_model, f"{output_path}/predictions", key, ["model"])
    return written


def measure_accuracy(
    df: DataFrame,
    models: DataFrame,
    output_path: str,
    columns: Sequence[str],
    label: str | None,
    key: str = "row_id",
) -> DataFrame:
    """Run :func:`score_table` and return each compatible model's accuracy on labelled rows."""
    accuracy_aggs = accuracy_counts(label)
    scored = score_table(df, models, output_path, columns, label, key)
    features = [name for name in columns if name != label]
    return (
        check_models(models, features)
        .where("problem IS NULL")
        .select("model_path", "algorithm")
        .join(scored.groupBy("model_path").agg(*accuracy_aggs), "model_path", "left")
        .fillna(0, ["scored_rows", "labelled_rows", "correct_rows"])
    )
