"""Jobs that evaluate pending learner outputs and maintain the result store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from foldsmith.functions.numbers import utc_day
from foldsmith.jobs.inputs import OutputDir
from foldsmith.operators import metrics, registry
from foldsmith.operators.metrics import BINARY, METRICS, MULTICLASS, REGRESSION
from foldsmith.operators.snapping import snap_to_labels
from foldsmith.plans import result_store
from foldsmith.plans.deliveries import ResultStore
from foldsmith.plans.result_store import FOLD_KEY, RESULT_KEY
from foldsmith.session import make_unique_path
from foldsmith.sources import files
from foldsmith.sources.exports import export_held_out_predictions
from foldsmith.sources.tables import load


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "fold_predictions")


def _load_output_ids(spark: SparkSession, data_dir: str, *tasks: str) -> DataFrame:
    return (
        load(spark, data_dir, "manifests")
        .where(col("task").isin(*tasks))
        .select("output_id")
    )


def _load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("manifests", "split_configs", "stage_configs")
    return registry.attach_lineage(
        *(load(spark, data_dir, name) for name in table_names)
    )


def attach_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each learner output to the registered IDs of its five pipeline stages."""
    return _load_lineage(spark, data_dir).select(
        "output_id",
        "pp_id",
        "sd_id",
        "feature_extraction_id",
        "feature_selection_id",
        "algo_id",
    )


def _collect_metrics(
    task: str, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    metrics_df = result_store.collect_metrics(
        task,
        _load_predictions(spark, data_dir),
        load(spark, data_dir, "manifests"),
        _load_lineage(spark, data_dir),
        OutputDir(spark, output, "metrics").path,
    )
    return metrics_df.select(*FOLD_KEY, "n_rows", *METRICS[task])


def collect_binary_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute binary classification metrics per fold and store them with their lineage."""
    return _collect_metrics(BINARY, spark, data_dir, output)


def collect_multiclass_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and store macro-averaged metrics and kappa for each multiclass fold."""
    return _collect_metrics(MULTICLASS, spark, data_dir, output)


def collect_regression_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and store regression metrics per fold, including the exact median error."""
    return _collect_metrics(REGRESSION, spark, data_dir, output)


def merge_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pending fold results into a copy of the result store, deduplicating reruns."""
    merged_df = result_store.merge_into_store(
        _load_predictions(spark, data_dir),
        load(spark, data_dir, "manifests"),
        _load_lineage(spark, data_dir),
        load(spark, data_dir, "fold_results"),
        OutputDir(spark, output, "result_store").path,
    )
    return merged_df.select(*RESULT_KEY, "origin", "accuracy", "mse", "model_path")


def append_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the fold results to a store in one batch per UTC day and return the batch log.

    The table is partitioned by day once, so that each batch reads only its own partition. Results
    without a timestamp are appended last.
    """
    store = ResultStore(spark, OutputDir(spark, output, "result_store").path)
    results = load(spark, data_dir, "fold_results")
    staging_dir = make_unique_path(spark, "deliveries")
    day = coalesce(utc_day("computed_at").cast("string"), lit("undated"))
    results.withColumn("day", day).hint("rebalance", "day").write.partitionBy(
        "day"
    ).parquet(staging_dir)
    for partition_dir in files.children(spark, staging_dir):
        if partition_dir.startswith("day="):
            batch_df = spark.read.schema(results.schema).parquet(
                f"{staging_dir}/{partition_dir}"
            )
            store.deliver(batch_df, partition_dir.removeprefix("day="))
    batch_log = store.receipts().withColumnRenamed("delivery", "day")
    return batch_log.withColumn("day", col("day").try_cast("date"))


def unfinished_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folds that need retraining or evaluation after an interrupted run."""
    return result_store.find_incomplete_folds(
        _load_predictions(spark, data_dir),
        _load_lineage(spark, data_dir),
        load(spark, data_dir, "fold_results"),
    )


def select_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each pending run's best configurations directly from its predictions."""
    manifests = load(spark, data_dir, "manifests")
    return result_store.select_best_configs_from_predictions(
        _load_predictions(spark, data_dir), manifests
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class errors and class confusions for each classifier output."""
    classifier_ids = _load_output_ids(spark, data_dir, BINARY, MULTICLASS)
    return metrics.class_breakdown(
        _load_predictions(spark, data_dir), ["output_id"], classifier_ids
    )


def median_abs_error_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each regression fold's median absolute error in one pass."""
    regressor_ids = _load_output_ids(spark, data_dir, REGRESSION)
    return metrics.approximate_median_error(
        _load_predictions(spark, data_dir), FOLD_KEY, regressor_ids
    )


def snap_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map real-valued classifier predictions to the nearest class label."""
    predictions = _load_predictions(spark, data_dir).drop("written_at")
    snapped_df = snap_to_labels(
        predictions, _load_output_ids(spark, data_dir, BINARY, MULTICLASS)
    )
    return snapped_df.select(*FOLD_KEY, "line_no", "prediction", "snapped")


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all held-out ground truth and predictions as CSV, then read back and return them."""
    return export_held_out_predictions(
        _load_predictions(spark, data_dir),
        load(spark, data_dir, "manifests"),
        OutputDir(spark, output, "held_out").path,
    )
