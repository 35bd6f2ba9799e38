"""Exports for tools outside Spark: train/test splits and sorted prediction files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from foldsmith.functions.names import quoted
from foldsmith.operators.folds import DEFAULT_SEED, stratified_folds, train_test_views
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.metrics import METRICS
from foldsmith.session import run_in_parallel
from foldsmith.sources.outputs import Output


def lossless_csv_options(has_texts: bool) -> dict[str, object]:
    """Return ``Output.replace`` options for CSV with a header that round-trips losslessly.

    String columns may contain line breaks, which require ``multiLine`` and make the files
    non-splittable on read.
    """
    return {
        "file_format": "csv",
        "header": True,
        "escape": '"',
        "multiLine": has_texts,
        "nullValue": "\\N" if has_texts else "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def sort_for_write(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort so that part files, read in name order, are sorted by ``order``."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def export_folds(
    df: DataFrame,
    label: str | None,
    output: str,
    *,
    dataset: str,
    folds: int = 5,
    repetitions: int = 1,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write repeated stratified folds and return the index of their train/test splits.

    Rows are written once per repetition, partitioned by fold. Each train or test set is a group of
    those partitions, listed in the manifest and read by :func:`read_split`; materializing every
    split would multiply the export size by the number of folds. Rows with a null label are written
    to ``quarantine``.
    """
    if not label or label not in df.columns:
        raise ValueError(f"splitting needs a label column, and {label!r} isn't one")
    spark = df.sparkSession
    has_label = isnotnull(quoted(label))
    folds_df = stratified_folds(
        df.where(has_label), [label], folds, key=key, repetitions=repetitions, seed=seed
    )
    manifest = {
        "dataset": dataset,
        "label": label,
        "split": {"folds": folds, "repetitions": repetitions, "seed": seed},
        "pairs": _build_split_paths(folds, repetitions),
    }
    exported_df, _ = run_in_parallel(
        spark,
        lambda: Output(spark, f"{output}/folds").replace(
            folds_df.drop("file_id"), partition_by=["rep", "fold"], notes=manifest
        ),
        lambda: Output(spark, f"{output}/quarantine").replace(df.where(~has_label)),
    )
    return Output(spark, f"{output}/index").replace(
        _build_split_index(exported_df, label, key, folds)
    )


def _build_split_paths(folds: int, repetitions: int) -> list[dict]:
    fold_ids = range(1, folds + 1)
    return [
        {
            "file_id": folds * (rep - 1) + fold,
            "test": [f"rep={rep}/fold={fold}"],
            "train": [f"rep={rep}/fold={other}" for other in fold_ids if other != fold],
        }
        for rep in range(1, repetitions + 1)
        for fold in fold_ids
    ]


def _build_split_index(
    exported_df: DataFrame, label: str, key: str, folds: int
) -> DataFrame:
    fold_stats = exported_df.groupBy("rep", "fold", quoted(label)).agg(
        count("*").alias("n_rows"),
        F.min(quoted(key)).alias("low"),
        F.max(quoted(key)).alias("high"),
    )
    return (
        train_test_views(fold_stats, folds)
        .groupBy("file_id", "role", quoted(label), "rep", "fold")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("low").alias(f"min_{key}"),
            F.max("high").alias(f"max_{key}"),
        )
    )


def read_split(spark: SparkSession, output: str, file_id: int, role: str) -> DataFrame:
    """Read the ``train`` or ``test`` rows of an exported split, pruning all other partitions."""
    folds_output = Output(spark, f"{output}/folds")
    df = folds_output.read()
    manifest = folds_output.notes()
    if role not in ("train", "test") or not 1 <= file_id <= len(manifest["pairs"]):
        raise ValueError(f"{output} has no {role!r} side for pair {file_id}")
    rep, fold = (index + 1 for index in divmod(file_id - 1, manifest["split"]["folds"]))
    comparison = "=" if role == "test" else "!="
    return df.where(f"rep = {rep} AND fold {comparison} {fold}").drop("rep", "fold")


def export_held_out_predictions(
    predictions: DataFrame, manifests: DataFrame, output: str
) -> DataFrame:
    """Write labels and predictions as CSV with a header, partitioned by task, plus a fold index.

    Rows within each fold are sorted by ``line_no``. Returns the rows read back from the export.
    """
    spark = predictions.sparkSession
    tasks = manifests.where(col("task").isin(*METRICS)).select("output_id", "task")
    joined_df = lookup_join(predictions, tasks, ["output_id"], "left").selectExpr(
        "output_id",
        "file_id",
        "line_no",
        "nvl(task, 'unknown') AS task",
        "label",
        "prediction",
    )
    index_df = joined_df.groupBy("task", "output_id", "file_id").agg(
        count("*").alias("n_rows")
    )
    sorted_df = sort_for_write(joined_df, ["task", "output_id", "file_id", "line_no"])
    exported_df, _ = run_in_parallel(
        spark,
        lambda: Output(spark, f"{output}/predictions").replace(
            sorted_df, file_format="csv", partition_by=["task"], header=True
        ),
        lambda: Output(spark, f"{output}/index").replace(index_df),
    )
    return exported_df


def export_prediction_column(
    scored_df: DataFrame,
    path: str,
    key: str = "row_id",
    partition_cols: Sequence[str] = (),
) -> None:
    """Write ``prediction`` as headerless single-column CSV, sorted by ``key`` in each partition."""
    sorted_df = sort_for_write(scored_df, [*partition_cols, quoted(key)]).select(
        *partition_cols, "prediction"
    )
    # Write a null prediction as a quoted empty field so that it still occupies a line.
    Output(scored_df.sparkSession, path).replace(
        sorted_df, file_format="csv", partition_by=partition_cols, nullValue='""'
    )
