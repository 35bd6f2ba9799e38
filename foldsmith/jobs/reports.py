"""Reports on the runs in the result store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldsmith.jobs.inputs import OutputDir, load_fold_results
from foldsmith.operators import selection
from foldsmith.operators.metrics import CLASSIFICATION_METRICS, METRICS, REGRESSION
from foldsmith.session import run_in_parallel
from foldsmith.sources.tables import load


def _write_report(
    data_dir: str,
    run_file: str | None,
    metrics: Sequence[str],
    ranking_metric: str,
    output_dir: OutputDir,
) -> DataFrame:
    results = load_fold_results(output_dir.spark, data_dir, ranking_metric, run_file)
    stage_configs = load(output_dir.spark, data_dir, "stage_configs")
    mean_metrics = selection.learner_report(
        results, stage_configs, metrics, ranking_metric
    )
    sorted_df = mean_metrics.sortWithinPartitions(
        "run_file", "algorithm", selection.ranking_score(ranking_metric).desc()
    )
    report = output_dir("configurations").replace(sorted_df)
    run_in_parallel(
        output_dir.spark,
        lambda: output_dir("best_per_algorithm").replace(
            report.where("best_of_algorithm")
        ),
        lambda: output_dir("best_configuration").replace(report.where("best_of_run")),
    )
    return report


def selection_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_file: str | None = None,
) -> DataFrame:
    """Report mean metrics per configuration for one or all classification runs, ranked by AUC."""
    output_dir = OutputDir(spark, output, "selection_report")
    return _write_report(
        data_dir, run_file, CLASSIFICATION_METRICS, "roc_auc", output_dir
    )


def regression_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_file: str | None = None,
) -> DataFrame:
    """Report mean errors per configuration for one or all regression runs, ranked by lowest MSE."""
    output_dir = OutputDir(spark, output, "regression_report")
    return _write_report(data_dir, run_file, METRICS[REGRESSION], "mse", output_dir)


def best_model(
    spark: SparkSession, data_dir: str, run_file: str | None = None
) -> DataFrame:
    """Select the model from the best fold of each run's best configuration."""
    best_models = selection.select_best_models(
        load_fold_results(spark, data_dir, run_file=run_file)
    )
    config_columns = ("run_file", "algo_id", "mean_roc_auc", "tied_configs")
    return best_models.select(
        *config_columns, "result_id", "file_id", "roc_auc", "model_path"
    )


def metric_spread(
    spark: SparkSession, data_dir: str, run_file: str | None = None
) -> DataFrame:
    """Compute the standard deviation of each metric across the configurations in each run."""
    metric_names = [
        name for name in CLASSIFICATION_METRICS if name != "standard_deviation"
    ]
    return selection.metric_spread(
        load_fold_results(spark, data_dir, run_file=run_file), metric_names
    )


def chain_leaderboard(
    spark: SparkSession, data_dir: str, metric: str = "f1_score"
) -> DataFrame:
    """Rank full pipelines within each run, without aggregating across splits or feature stages."""
    table_names = ("fold_results", "split_configs", "stage_configs")
    tables = (load(spark, data_dir, name) for name in table_names)
    return selection.chain_leaderboard(*tables, metric, beside=["roc_auc"])


def benchmark_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare algorithms by their best mean AUC on each dataset."""
    stage_configs = load(spark, data_dir, "stage_configs")
    return selection.benchmark_matrix(load_fold_results(spark, data_dir), stage_configs)
