"""Parse, rank and summarise stored feature importances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    trim,
)

from foldsmith.functions.numbers import parse_number
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.ranking import first_row_per_group, with_position
from foldsmith.operators.registry import UNRESOLVED
from foldsmith.operators.selection import with_algorithm
from foldsmith.session import checkpoint_frame

IMPORTANCE_PATH_COLUMN = "feature_importance_path"


def _importance_sort_order() -> list[Column]:
    return [desc_nulls_last("importance"), desc("name")]


def parse_importances(raw_importances: DataFrame) -> DataFrame:
    """Parse the ``importance`` string as a number; placeholders such as 'N/A' become null."""
    # Adding 0.0 normalizes -0.0 to 0.0.
    return raw_importances.withColumn(
        "importance", parse_number(trim("importance")) + 0.0
    )


def rank_importances(importances: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``rank`` within each model, ordered by importance and then name, both descending.

    Features with a null importance are kept with a null rank.
    """
    ranked = with_position(importances, keys, _importance_sort_order(), "rank", start=1)
    return ranked.withColumn("rank", expr("if(importance IS NULL, NULL, int(rank))"))


def get_model_importances(models: DataFrame, raw_importances: DataFrame) -> DataFrame:
    """Return the parsed feature importances of ``models``, joined with the model columns."""
    return parse_importances(
        lookup_join(raw_importances, checkpoint_frame(models), [IMPORTANCE_PATH_COLUMN])
    )


def importance_across_folds(
    raw_importances: DataFrame,
    fold_results: DataFrame,
    split_configs: DataFrame,
    stage_configs: DataFrame,
) -> DataFrame:
    """Aggregate each feature's importance across all fold models of a run and algorithm.

    Models trained after a feature extraction or selection stage are excluded, because their
    features are positional indices rather than dataset columns.
    """
    original_feature_results = fold_results.where(
        f"feature_extraction_id = {UNRESOLVED} AND feature_selection_id = {UNRESOLVED}"
    ).select("sd_id", "algo_id", IMPORTANCE_PATH_COLUMN)
    run_results = lookup_join(
        original_feature_results, split_configs.select("sd_id", "run_file"), ["sd_id"]
    )
    models = (
        with_algorithm(run_results, stage_configs)
        .select("run_file", "algorithm", IMPORTANCE_PATH_COLUMN)
        .distinct()
    )

    importances = parse_importances(raw_importances).where("importance IS NOT NULL")
    top_features = first_row_per_group(
        importances, [IMPORTANCE_PATH_COLUMN], _importance_sort_order()
    ).select(IMPORTANCE_PATH_COLUMN, "name")
    # Each model's top feature gets an extra row with a null importance, counted in times_first.
    combined = importances.unionByName(top_features, allowMissingColumns=True)
    return (
        lookup_join(combined, checkpoint_frame(models), [IMPORTANCE_PATH_COLUMN])
        .groupBy("run_file", "algorithm", "name")
        .agg(
            count("importance").alias("models"),
            avg("importance").alias("mean_importance"),
            F.min("importance").alias("min_importance"),
            F.max("importance").alias("max_importance"),
            count_if(isnull("importance")).alias("times_first"),
        )
    )
