"""Live monitoring of a model search: fold metrics and the best configuration of each run.

Streams are aggregated before the stream-static joins, so each join sees one row per updated group.
Sinks upsert absolute values, so replaying a micro-batch after a failure is idempotent. There is no
watermark, because late results must always be counted; state is one small row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from foldsmith.functions.numbers import is_finite
from foldsmith.operators.metrics import (
    BINARY,
    binary_auc,
    confusion_counts,
    filter_scorable,
)
from foldsmith.operators.selection import top_rows_per_group, ranking_score
from foldsmith.session import checkpoint_frame
from foldsmith.sources.keyed_table import KeyedTable

FOLD_METRIC_SCHEMA = """
    output_id bigint, file_id int, tp bigint, fp bigint, fn bigint, tn bigint, roc_auc double,
    last_written_at timestamp"""
LEADERBOARD_SCHEMA = """
    run_file string, algo_id bigint, results bigint, roc_auc double, last_computed_at timestamp"""


def get_fold_metric_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`track_fold_metrics`."""
    return KeyedTable(spark, path, ["output_id", "file_id"])


def get_leaderboard_tables(
    spark: SparkSession, base_dir: str
) -> tuple[KeyedTable, KeyedTable]:
    """Return the totals and leaderboard tables for :func:`track_leaderboard`, both bucketed by run."""
    run_key = ["run_file"]
    totals_table = KeyedTable(
        spark, f"{base_dir}/totals", [*run_key, "sd_id", "algo_id"], bucket_by=run_key
    )
    return totals_table, KeyedTable(spark, f"{base_dir}/leaders", run_key)


def track_fold_metrics(
    predictions: DataFrame, manifests: DataFrame, metrics_table: KeyedTable
) -> DataStreamWriter:
    """Upsert per-fold confusion counts and AUC of binary classifiers into ``metrics_table``."""
    group_keys = ["output_id", "file_id"]
    binary_outputs_df = manifests.where(col("task") == BINARY).select("output_id")
    metrics_df = (
        filter_scorable(predictions)
        .groupBy(*group_keys)
        .agg(*confusion_counts(), F.max("written_at").alias("last_written_at"))
        .select(
            *group_keys,
            "tp",
            "fp",
            "fn",
            "tn",
            binary_auc().alias("roc_auc"),
            "last_written_at",
        )
    )
    return metrics_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: metrics_table.upsert(
            batch_df.join(binary_outputs_df, "output_id", "left_semi")
        )
    )


def track_leaderboard(
    results: DataFrame,
    split_configs: DataFrame,
    totals_table: KeyedTable,
    leaderboard_table: KeyedTable,
) -> DataStreamWriter:
    """Upsert each run's learner configurations with the highest mean AUC into ``leaderboard_table``.

    ``totals_table`` holds the running sums of all configurations. Each micro-batch re-ranks only
    the affected runs and replaces all their rows, removing configurations that no longer rank first.
    """
    group_keys = ["sd_id", "algo_id"]
    runs_df = split_configs.select("sd_id", "run_file")
    totals_df = (
        results.where(is_finite("roc_auc"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("results"),
            F.sum("roc_auc").alias("total"),
            F.max("computed_at").alias("last_computed_at"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint_frame(batch_df.join(runs_df, "sd_id"))
        totals_table.upsert(batch_df)
        mean_auc_df = (
            totals_table.around(batch_df)
            .join(batch_df, "run_file", "left_semi")
            .groupBy("run_file", "algo_id")
            .agg(
                F.sum("results").alias("results"),
                (F.sum("total") / F.sum("results")).alias("roc_auc"),
                F.max("last_computed_at").alias("last_computed_at"),
            )
        )
        leaderboard_table.upsert(
            top_rows_per_group(mean_auc_df, ["run_file"], ranking_score("roc_auc"))
        )

    return totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
