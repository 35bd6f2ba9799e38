"""Model selection reports over stored fold results: the best configuration and model per run.

Fold results are always reduced to one row per configuration before they are joined or ranked, so
a run or split configuration with many results doesn't skew a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    min_by,
    regexp_replace,
    stddev_pop,
)

from foldsmith.functions.numbers import round_for_comparison, finite_mean, is_finite
from foldsmith.operators.joins import lookup_join, measure_table_bytes
from foldsmith.operators.metrics import LOWER_IS_BETTER
from foldsmith.operators.ranking import first_row_per_group, with_position
from foldsmith.operators.registry import STAGE_IDS

RUN_SUFFIX_PATTERN = r"_[0-9]+\.(?:arff|csv)\z"
_STAGE_DESCRIPTIONS = {
    "pp_id": "preprocessing",
    "feature_extraction_id": "extraction",
    "feature_selection_id": "selection",
    "algo_id": "learner",
}


def ranking_score(metric: str) -> Column:
    """Return a higher-is-better sort key for ``metric``, rounded so that ties compare equal."""
    return (
        -round_for_comparison(metric)
        if metric in LOWER_IS_BETTER
        else round_for_comparison(metric)
    )


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the rows with the highest value of ``order_by`` in each group, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(order_by.desc()))
    return df.withColumn("_place", rank).where("_place = 1").drop("_place")


def get_run_results(
    fold_results: DataFrame,
    split_configs: DataFrame,
    metric: str,
    run_file: str | None = None,
) -> DataFrame:
    """Return the results that have a finite ``metric``, joined with their ``run_file``.

    Pass ``run_file`` to keep only that run.
    """
    runs = split_configs.select("sd_id", "run_file")
    if run_file is not None:
        runs = runs.where(col("run_file") == run_file)
    return lookup_join(fold_results.where(is_finite(metric)), runs, ["sd_id"])


def learner_means(results: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Average the metrics per run and learner configuration, across splits and feature stages."""
    return results.groupBy("run_file", "algo_id").agg(
        count("*").alias("results"), *map(finite_mean, metrics)
    )


def with_algorithm(
    df: DataFrame, stage_configs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up the ``algorithm`` and ``params`` for each row's ``algo_id``."""
    learners = stage_configs.selectExpr(
        "config_id AS algo_id", "executable AS algorithm", "params"
    )
    return lookup_join(df, learners, ["algo_id"], how)


def learner_report(
    results: DataFrame,
    stage_configs: DataFrame,
    metrics: Sequence[str],
    primary_metric: str,
) -> DataFrame:
    """Return :func:`learner_means` with algorithm names, flagging the best per algorithm and run."""

    def is_best(*keys: str) -> Column:
        return ranking_score(primary_metric) == F.max(
            ranking_score(primary_metric)
        ).over(Window.partitionBy(*keys))

    # Apply the coarser window first, so that the finer one can reuse its shuffle.
    flagged = (
        with_algorithm(learner_means(results, metrics), stage_configs, "left")
        .withColumn("best_of_run", is_best("run_file"))
        .withColumn("best_of_algorithm", is_best("run_file", "algorithm"))
    )
    base_cols = ("run_file", "algo_id", "algorithm", "params", "results")
    return flagged.select(*base_cols, *metrics, "best_of_algorithm", "best_of_run")


def metric_spread(results: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute each metric's population standard deviation across configuration means, per run."""
    return (
        learner_means(results, metrics)
        .groupBy("run_file")
        .agg(
            count("*").alias("configs"),
            *(stddev_pop(m).alias(f"{m}_std") for m in metrics),
        )
    )


def select_best_models(results: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """Return the best fold result of the best learner configuration for each run.

    The best fold's score is optimistic, so the configuration's mean is also included, along with
    the number of tied configurations. Ties are broken by the lowest ``algo_id`` and ``result_id``.
    """
    best_configs = (
        top_rows_per_group(
            learner_means(results, [metric]), ["run_file"], ranking_score(metric)
        )
        .groupBy("run_file")
        .agg(
            F.min("algo_id").alias("algo_id"),
            min_by(metric, "algo_id").alias(f"mean_{metric}"),
            count("*").alias("tied_configs"),
        )
    )
    metric_order = asc(metric) if metric in LOWER_IS_BETTER else desc(metric)
    best_folds = first_row_per_group(
        results, ["run_file", "algo_id"], [metric_order, "result_id"]
    )
    return best_configs.join(best_folds, ["run_file", "algo_id"])


def chain_leaderboard(
    fold_results: DataFrame,
    split_configs: DataFrame,
    stage_configs: DataFrame,
    metric: str,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Rank every combination of the five stages within its run by mean ``metric``."""
    metrics = list(dict.fromkeys([metric, *beside]))
    chains = (
        fold_results.where(is_finite(metric))
        .groupBy(*STAGE_IDS)
        .agg(
            count("*").alias("results"),
            count_distinct("file_id").alias("folds"),
            *map(finite_mean, metrics),
        )
    )
    chains = lookup_join(
        chains, split_configs.withColumnRenamed("params", "split_params"), ["sd_id"]
    )
    chains = with_position(
        chains,
        ["run_file"],
        [ranking_score(metric).desc()],
        "rank",
        start=1,
        ties_share=True,
    )
    registry_bytes = measure_table_bytes(stage_configs)
    for stage_id, name in _STAGE_DESCRIPTIONS.items():
        descriptions = stage_configs.selectExpr(
            f"config_id AS {stage_id}", f"executable || ' ' || params AS {name}"
        )
        chains = lookup_join(chains, descriptions, [stage_id], "left", registry_bytes)
    detail_cols = (
        "run_file",
        "split_params",
        *_STAGE_DESCRIPTIONS.values(),
        "results",
        "folds",
    )
    return chains.selectExpr(*STAGE_IDS, *detail_cols, *metrics, "int(rank) AS rank")


def benchmark_matrix(results: DataFrame, stage_configs: DataFrame) -> DataFrame:
    """Rank algorithms per dataset by their best mean AUC over all runs and configurations."""
    rank_window = Window.partitionBy("dataset").orderBy(
        round_for_comparison("best_roc_auc").desc()
    )
    return (
        with_algorithm(learner_means(results, ["roc_auc"]), stage_configs)
        .groupBy(
            regexp_replace("run_file", RUN_SUFFIX_PATTERN, "").alias("dataset"),
            "algorithm",
        )
        .agg(
            count_distinct("run_file").alias("runs"),
            count("*").alias("trials"),
            F.max("roc_auc").alias("best_roc_auc"),
        )
        .withColumn("rank", F.rank().over(rank_window))
    )
