"""Map real-valued predictions to the nearest class label of their classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, sort_array

from foldsmith.functions.labels import nearest_class
from foldsmith.functions.numbers import is_finite
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.ranking import with_running_total
from foldsmith.session import checkpoint_frame

MAX_LISTED_CLASSES = 256


def snap_to_labels(
    predictions: DataFrame, groups: DataFrame, max_array_size: int = MAX_LISTED_CLASSES
) -> DataFrame:
    """Add ``snapped``: the label in the row's group that is nearest to its ``prediction``.

    ``groups`` holds the keys of the classifiers to process; other rows are dropped. A group's
    labels are joined to its rows as one array. If there are more than ``max_array_size``, each row
    is instead joined with only the two labels adjacent to its prediction.
    """
    keys = groups.columns
    distinct_labels = (
        predictions.where(is_finite("label")).select(*keys, "label").distinct()
    )
    labels = checkpoint_frame(lookup_join(distinct_labels, groups, keys, "left_semi"))
    large_groups = (
        labels.groupBy(*keys).count().where(col("count") > max_array_size).drop("count")
    )
    if large_groups.isEmpty():
        with_classes = _with_all_labels(predictions, labels, groups)
    else:
        large_rows, large_labels = (
            lookup_join(df, large_groups, keys, "left_semi")
            for df in (predictions, labels)
        )
        small_labels, small_groups = (
            lookup_join(df, large_groups, keys, "left_anti") for df in (labels, groups)
        )
        with_classes = _with_all_labels(
            predictions, small_labels, small_groups
        ).unionByName(_with_neighbouring_labels(large_rows, large_labels, keys))
    snapped = nearest_class(col("prediction"), col("_classes"))
    return with_classes.withColumn("snapped", snapped).drop("_classes")


def _with_all_labels(df: DataFrame, labels: DataFrame, groups: DataFrame) -> DataFrame:
    classes = (
        labels.unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(sort_array(collect_list("label")).alias("_classes"))
    )
    return lookup_join(df, checkpoint_frame(classes), groups.columns)


def _with_neighbouring_labels(
    df: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each prediction's adjacent labels, using a running label count as the interval index."""
    points = labels.selectExpr(*keys, "label AS prediction", "1 AS is_label").union(
        df.where(is_finite("prediction"))
        .selectExpr(*keys, "prediction", "0")
        .distinct()
    )
    indexed = with_running_total(
        points, keys, [col("prediction")], col("is_label"), "gap"
    )
    interval_bounds = (
        indexed.where("is_label = 1")
        .selectExpr(*keys, "prediction AS label", "explode(array(gap - 1, gap)) AS gap")
        .groupBy(*keys, "gap")
        .agg(array(F.min("label"), F.max("label")).alias("_classes"))
    )
    neighbours = (
        indexed.where("is_label = 0")
        .join(interval_bounds, [*keys, "gap"])
        .drop("is_label", "gap")
    )
    return lookup_join(df, checkpoint_frame(neighbours), [*keys, "prediction"], "left")
