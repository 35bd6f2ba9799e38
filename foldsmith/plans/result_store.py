"""Score the held-out predictions of learner outputs and store the per-fold results.

A manifest describes one learner output: its task, its stages and the files of its folds. The
result store has one row per scored fold, keyed by the five stage ids and the fold's ``file_id``.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    expr,
    lit,
    when,
)

from foldsmith.functions.params import canonicalize_params
from foldsmith.operators import metrics
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.metrics import BINARY, PRIMARY_METRIC, MULTICLASS, REGRESSION
from foldsmith.operators.ranking import first_row_per_group, with_position
from foldsmith.operators.registry import STAGE_IDS, UNRESOLVED, next_free_id
from foldsmith.operators.selection import top_rows_per_group, ranking_score
from foldsmith.session import checkpoint_frame, run_in_parallel
from foldsmith.sources.keyed_table import ROWS_PER_BUCKET, KeyedTable
from foldsmith.sources.outputs import Output

FOLD_KEY = ("output_id", "file_id")
RESULT_KEY = (*STAGE_IDS, "file_id")

_IS_UNREGISTERED = f"sd_id = {UNRESOLVED} OR algo_id = {UNRESOLVED}"
_HAS_MISMATCHED_FILE_LISTS = f"""task != '{REGRESSION}' AND (
    size(model_files) = size(result_files) AND size(importance_files) = size(result_files)
) IS NOT TRUE"""


def _union_by_name(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _select_output_ids(manifests: DataFrame, condition: Column) -> DataFrame:
    return manifests.where(condition).select("output_id")


def _join_lineage(scores: DataFrame, lineage: DataFrame) -> DataFrame:
    metadata = lineage.select(
        "output_id", *STAGE_IDS, "model_files", "importance_files"
    )
    path_columns = {
        "model_path": expr("get(model_files, file_id - 1)"),
        "feature_importance_path": expr("get(importance_files, file_id - 1)"),
    }
    joined = scores.join(metadata, "output_id")
    return joined.withColumns(path_columns).drop("model_files", "importance_files")


def find_unscorable_rows(predictions: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return prediction rows that lack a manifest, a label or a prediction, with the ``reason``."""
    orphans = (
        predictions.select("output_id")
        .distinct()
        .join(manifests, "output_id", "left_anti")
    )
    orphans = checkpoint_frame(orphans.withColumn("reason", lit("no_manifest")))
    missing_value_reason = when(metrics.is_scorable(predictions), None).otherwise(
        "no_label_or_prediction"
    )
    return (
        lookup_join(predictions, orphans, ["output_id"], "left")
        .withColumn("reason", coalesce("reason", missing_value_reason))
        .where("reason IS NOT NULL")
    )


def uneven_manifests(manifests: DataFrame) -> DataFrame:
    """Return classifier outputs that don't list one model and one importance file per result."""
    size_exprs = [
        f"array_size({name}_files) AS {name}s"
        for name in ("result", "model", "importance")
    ]
    return manifests.where(_HAS_MISMATCHED_FILE_LISTS).selectExpr(
        "output_id", "run_file", "task", *size_exprs
    )


def collect_metrics(
    task: str,
    predictions: DataFrame,
    manifests: DataFrame,
    lineage: DataFrame,
    output: str,
) -> DataFrame:
    """Score every fold of the outputs for ``task`` and store the results under ``output``.

    ``lineage`` is the manifests with their stage ids. Results are upserted by fold, so reruns
    create no duplicates. Unscorable rows and inconsistent manifests are written to sibling tables.
    """
    spark = predictions.sparkSession
    task_output_ids = _select_output_ids(manifests, col("task") == task)
    store = KeyedTable(spark, f"{output}/{task}_results", FOLD_KEY)

    def upsert_results() -> DataFrame:
        scores = metrics.task_metrics(task, predictions, FOLD_KEY, task_output_ids)
        store.upsert(_join_lineage(scores, lineage))
        return store.read()

    quarantine = Output(spark, f"{output}/quarantine")
    stored, _, _ = run_in_parallel(
        spark,
        upsert_results,
        lambda: quarantine.replace(find_unscorable_rows(predictions, manifests)),
        lambda: Output(spark, f"{output}/uneven_manifests").replace(
            uneven_manifests(manifests)
        ),
    )
    return stored


def compute_fold_results(
    predictions: DataFrame, manifests: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Compute each fold's task-specific metrics and attach its stage ids and artifact paths.

    Outputs with an unknown task are scored as multiclass, which assumes the least about the labels.
    """
    task = col("task")
    binary_ids, regression_ids = (
        _select_output_ids(manifests, task == name) for name in (BINARY, REGRESSION)
    )
    multiclass_ids = _select_output_ids(manifests, ~task.isin(BINARY, REGRESSION))
    scores = run_in_parallel(
        predictions.sparkSession,
        lambda: checkpoint_frame(
            metrics.classification_metrics(
                predictions, FOLD_KEY, binary_ids, multiclass_ids
            )
        ),
        lambda: checkpoint_frame(
            metrics.regression_metrics(predictions, FOLD_KEY, regression_ids)
        ),
    )
    return _join_lineage(_union_by_name(scores).drop("n_rows"), lineage)


def get_results_table(
    spark: SparkSession, folder: str, bucket_rows: int = ROWS_PER_BUCKET
) -> KeyedTable:
    """Return the results table of the store in ``folder``, with one row per ``RESULT_KEY``."""
    path = f"{folder}/fold_results"
    return KeyedTable(
        spark, path, RESULT_KEY, bucket_rows=bucket_rows, serial="result_id"
    )


def merge_results(fresh: DataFrame, store: KeyedTable, least_id: int = 1) -> None:
    """Upsert ``fresh`` results, reading and writing only the buckets for their keys.

    Incoming results are deduplicated by key, keeping the highest ``output_id``, and replace stored
    ones. Each gets an ``origin`` and an unused ``result_id`` of at least ``least_id``. Results
    already merged from the same output are skipped, so repeating a merge writes nothing.
    """
    key = list(RESULT_KEY)
    latest = checkpoint_frame(
        first_row_per_group(
            fresh.where(f"NOT ({_IS_UNREGISTERED})"), key, [desc("output_id")]
        )
    )
    empty_df = latest.limit(0)
    existing = _union_by_name(
        [store.around(latest, default=empty_df), empty_df]
    ).selectExpr(*key, "output_id AS held_output", "'replaced' AS origin")
    changes = (
        latest.join(existing, key, "left")
        .where("NOT (output_id <=> held_output)")
        .drop("held_output")
        .fillna({"origin": "inserted"})
        .withColumn("computed_at", current_timestamp())
    )
    order_by = [col(name) for name in FOLD_KEY]
    start_id = max(store.next_serial(), least_id)
    store.upsert(
        with_position(
            checkpoint_frame(changes), [], order_by, "result_id", start=start_id
        )
    )


def merge_into_store(
    predictions: DataFrame,
    manifests: DataFrame,
    lineage: DataFrame,
    initial: DataFrame,
    output: str,
) -> DataFrame:
    """Score pending predictions, merge them into the store under ``output`` and return its rows.

    A new store is initialized with the latest result per key in ``initial``. Results whose split
    or learner isn't registered have no valid key and are written to ``quarantine`` instead.
    """
    spark = predictions.sparkSession
    store = get_results_table(spark, output)

    def initialize_store() -> int:
        if not store.exists():
            valid_df = initial.where(f"NOT ({_IS_UNREGISTERED})").withColumn(
                "origin", lit("kept")
            )
            store.upsert(first_row_per_group(valid_df, RESULT_KEY, [desc("result_id")]))
        return next_free_id(initial, "result_id")

    new_results, min_result_id = run_in_parallel(
        spark,
        lambda: checkpoint_frame(compute_fold_results(predictions, manifests, lineage)),
        initialize_store,
    )
    unregistered_df = _union_by_name([initial, new_results]).where(_IS_UNREGISTERED)
    run_in_parallel(
        spark,
        partial(merge_results, new_results, store, min_result_id),
        partial(Output(spark, f"{output}/quarantine").replace, unregistered_df),
    )
    return store.read()


def find_incomplete_folds(
    predictions: DataFrame, lineage: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return incomplete folds, each with its first failed check as ``state``."""
    prediction_counts = predictions.groupBy(*FOLD_KEY).agg(
        count_if(metrics.is_scorable(predictions)).alias("usable_rows")
    )
    expected = lineage.selectExpr(
        "output_id",
        *STAGE_IDS,
        f"{_HAS_MISMATCHED_FILE_LISTS} AS uneven",
        "explode(transform(result_files, (path, i) -> i + 1)) AS file_id",
    )
    scored = stored.where(f"NOT ({_IS_UNREGISTERED})").select(*RESULT_KEY).distinct()
    # Unregistered outputs all share one join key, so exclude them from the join.
    unscored = (
        expected.where(f"NOT ({_IS_UNREGISTERED})")
        .join(scored, list(RESULT_KEY), "left_anti")
        .select(*FOLD_KEY, lit(True).alias("unscored"))
    )
    state_expr = f"""CASE
        WHEN sd_id IS NULL THEN 'unexpected'
        WHEN usable_rows = 0 THEN 'no_predictions'
        WHEN uneven THEN 'uneven_lists'
        WHEN {_IS_UNREGISTERED} THEN 'unregistered'
        WHEN unscored THEN 'unscored'
    END"""
    return (
        expected.join(unscored, list(FOLD_KEY), "left")
        .join(prediction_counts, list(FOLD_KEY), "full")
        .fillna(0, ["usable_rows"])
        .selectExpr(*FOLD_KEY, f"{state_expr} AS state", "usable_rows")
        .where("state IS NOT NULL")
    )


def select_best_configs_from_predictions(
    predictions: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Select each run's best learner configs by its task's primary metric, bypassing the store."""
    scorers = {
        BINARY: metrics.binary_metrics,
        MULTICLASS: metrics.multiclass_metrics,
        REGRESSION: metrics.mean_errors,
    }

    def compute_fold_scores(task: str) -> DataFrame:
        scored = scorers[task](
            predictions, FOLD_KEY, _select_output_ids(manifests, col("task") == task)
        )
        return scored.select("output_id", col(PRIMARY_METRIC[task]).alias("score"))

    scores = run_in_parallel(
        predictions.sparkSession, *(partial(compute_fold_scores, t) for t in scorers)
    )
    configurations = (
        _union_by_name(scores)
        .join(manifests, "output_id")
        .groupBy(
            "run_file",
            "task",
            "algorithm",
            canonicalize_params("algo_params").alias("params"),
        )
        .agg(count("*").alias("folds"), avg("score").alias("score"))
        .withColumn(
            "candidates", count("*").over(Window.partitionBy("run_file", "task"))
        )
    )
    sort_key = when(col("task") == REGRESSION, -ranking_score("score")).otherwise(
        ranking_score("score")
    )
    return top_rows_per_group(configurations, ["run_file", "task"], sort_key)
