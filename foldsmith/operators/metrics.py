"""Evaluation metrics for hard predictions, computed for many folds at once.

The functions take rows with ``label`` and ``prediction`` and the ``keys`` that identify a fold, and
return one row per fold. ``among`` optionally holds the key values to keep. When a fold reduces to
a few counts, this filter is applied after aggregation, so that a large fold is never shuffled just
to be filtered. Medians can't be pre-aggregated that way, so their rows are filtered first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType

from foldsmith.functions.numbers import all_finite, safe_ratio
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.ranking import exact_median
from foldsmith.session import checkpoint_frame

BINARY = "binary"
MULTICLASS = "multiclass"
REGRESSION = "regression"
_RATES = ("accuracy", "precision", "recall", "f1_score")
METRICS = {
    BINARY: (*_RATES, "mcc", "roc_auc", "standard_deviation"),
    MULTICLASS: (*_RATES, "cohen_kappa", "roc_auc", "standard_deviation"),
    REGRESSION: ("evs", "mae", "mse", "medae"),
}
CLASSIFICATION_METRICS = (
    *_RATES,
    "mcc",
    "cohen_kappa",
    "roc_auc",
    "standard_deviation",
)
PRIMARY_METRIC = {BINARY: "roc_auc", MULTICLASS: "roc_auc", REGRESSION: "mse"}
LOWER_IS_BETTER = frozenset({"mae", "mse", "medae"})


def is_scorable(rows: DataFrame) -> Column:
    """Return a predicate for rows whose label and prediction are not null, NaN or infinite."""
    if isinstance(rows.schema["label"].dataType, NumericType):
        return all_finite(["label", "prediction"])
    return expr("label IS NOT NULL AND prediction IS NOT NULL")


def filter_scorable(rows: DataFrame) -> DataFrame:
    """Keep the rows that have a valid label and prediction."""
    return rows.where(is_scorable(rows))


def _filter_by_keys(df: DataFrame, among: DataFrame | None) -> DataFrame:
    return df if among is None else lookup_join(df, among, among.columns, "left_semi")


def _common_aggregates() -> list[Column]:
    return [
        expr("count(*) AS n_rows"),
        expr("count_if(label = prediction) / count(*) AS accuracy"),
        expr(
            "nvl(stddev_pop(try_cast(prediction AS double)), 0D) AS standard_deviation"
        ),
    ]


def confusion_counts(positive: object = 1) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates; all but ``positive`` is negative."""
    actual = col("label") == positive
    pred = col("prediction") == positive
    cells = {
        "tp": actual & pred,
        "fp": ~actual & pred,
        "fn": actual & ~pred,
        "tn": ~actual & ~pred,
    }
    return [count_if(condition).alias(name) for name, condition in cells.items()]


def binary_auc() -> Column:
    """Compute the AUC of hard labels from confusion counts; 0 if the fold lacks either class."""
    return expr("nvl((try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2, 0D)")


def binary_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    among: DataFrame | None = None,
    positive: object = 1,
) -> DataFrame:
    """Compute binary metrics per fold in a single aggregation. Undefined ratios are 0."""
    counts = (
        filter_scorable(rows)
        .groupBy(*keys)
        .agg(*_common_aggregates(), *confusion_counts(positive))
    )
    return _binary_scores(_filter_by_keys(counts, among), keys)


def _binary_scores(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The product in the MCC denominator overflows 64-bit integers at about 100,000 rows.
    tp, fp, fn, tn = (col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    mcc = safe_ratio(
        tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )
    scores = {
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1_score": safe_ratio(2 * tp, 2 * tp + fp + fn),
        "mcc": greatest(lit(-1.0), least(lit(1.0), mcc)),
        "roc_auc": binary_auc(),
    }
    return counts.withColumns(scores).select(*keys, "n_rows", *METRICS[BINARY])


def _explode_class_entries(cells: DataFrame) -> DataFrame:
    """Emit two rows per confusion matrix cell: one for its true class, one for its predicted."""
    return cells.selectExpr(
        "*",
        """stack(2,
            label, count, 0L, if(label = prediction, count, 0L), prediction,
            prediction, 0L, count, 0L, prediction
        ) AS (class, true_rows, predicted_rows, hits, taken_for)""",
    )


def _class_scores(
    entries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    totals = [
        F.sum(name).alias(name) for name in ("true_rows", "predicted_rows", "hits")
    ]
    scores = {
        "precision": safe_ratio("hits", "predicted_rows"),
        "recall": safe_ratio("hits", "true_rows"),
        "f1_score": safe_ratio(expr("2 * hits"), expr("true_rows + predicted_rows")),
    }
    return entries.groupBy(*keys, "class").agg(*totals, *extra_aggs).withColumns(scores)


def class_breakdown(
    rows: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Return one row per fold and class, with its metrics and most frequent misclassification."""
    top_confusion = expr(
        "min(if(true_rows > hits, struct(-true_rows AS rarity, taken_for), NULL)).taken_for"
    )
    cells = _filter_by_keys(
        filter_scorable(rows).groupBy(*keys, "label", "prediction").count(), among
    )
    scores = _class_scores(
        _explode_class_entries(cells), keys, top_confusion.alias("mistaken_for")
    )
    count_cols = ("true_rows", "predicted_rows", "hits")
    return scores.select(
        *keys, "class", *count_cols, "precision", "recall", "f1_score", "mistaken_for"
    )


def multiclass_metrics(
    rows: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Compute macro-averaged metrics and Cohen's kappa per fold in a single scan.

    Precision, recall and F1 are averaged over the classes that occur as a label or a prediction;
    the AUC is averaged only over those that occur as a label.
    """
    return _multiclass_scores(
        _filter_by_keys(_confusion_cells(rows, keys), among), keys
    )


def classification_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    binary_keys: DataFrame,
    multiclass_keys: DataFrame,
) -> DataFrame:
    """Compute binary and multiclass metrics in a single scan; inapplicable metrics are null.

    ``binary_keys`` and ``multiclass_keys`` hold the key values of the folds of each task type.
    """
    task_types = binary_keys.withColumn("_binary", lit(True)).unionByName(
        multiclass_keys.withColumn("_binary", lit(False))
    )
    cells = _confusion_cells(rows, keys, *confusion_counts())
    cells = lookup_join(cells, task_types.distinct(), binary_keys.columns)
    cells = checkpoint_frame(cells.where("label IS NULL OR NOT _binary"))
    return _binary_scores(cells.where("_binary"), keys).unionByName(
        _multiclass_scores(cells.where("NOT _binary"), keys), allowMissingColumns=True
    )


def _confusion_cells(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each fold's confusion matrix cells, plus a fold subtotal row with a null label."""
    cell_keys = [*keys, "label", "prediction"]
    return (
        filter_scorable(rows)
        .groupingSets([cell_keys, list(keys)], *cell_keys)
        .agg(*_common_aggregates(), *extra_aggs)
    )


def _multiclass_scores(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    cell_keys = [*keys, "label", "prediction"]
    fold_cols = ("n_rows", "accuracy", "standard_deviation")
    cells = cells.select(
        *cell_keys,
        expr("n_rows AS count"),
        when(isnull("label"), struct(*fold_cols)).alias("_fold"),
    )
    fold_aggs = [F.max(f"_fold.{name}").alias(name) for name in fold_cols]
    sum_cols = ("predicted_rows", "hits", "precision", "recall", "f1_score")
    # Pre-aggregate classes with equal support. A fold of n rows has at most sqrt(2n) + 1
    # such groups, even if every prediction is a distinct class.
    by_support = (
        _class_scores(_explode_class_entries(cells), keys, *fold_aggs)
        .groupBy(*keys, when(isnotnull("class"), col("true_rows")).alias("true_rows"))
        .agg(
            count("*").alias("classes"),
            *(F.sum(name).alias(name) for name in sum_cols),
            *(F.max(name).alias(name) for name in fold_cols),
        )
        .withColumns(
            {name: F.max(name).over(Window.partitionBy(*keys)) for name in fold_cols}
        )
    )
    specificity_sum = "classes - try_divide(predicted_rows - hits, n_rows - true_rows)"
    macro_averages = (
        by_support.where("true_rows IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("n_rows", "accuracy", "standard_deviation")
            ),
            *(expr(f"sum({name}) / sum(classes) AS {name}") for name in _RATES[1:]),
            expr(
                f"sum(recall + {specificity_sum}) FILTER (WHERE true_rows > 0) AS rates"
            ),
            expr("sum(classes) FILTER (WHERE true_rows > 0) AS labels"),
            expr("sum(true_rows / n_rows * (predicted_rows / n_rows)) AS chance"),
        )
    )
    scores = {
        "roc_auc": expr("if(labels > 1, rates / (2 * labels), 0D)"),
        "cohen_kappa": expr("try_divide(accuracy - chance, 1 - chance)"),
    }
    return macro_averages.withColumns(scores).select(
        *keys, "n_rows", *METRICS[MULTICLASS]
    )


def _residual() -> Column:
    return expr("double(label) - double(prediction)")


def mean_errors(
    rows: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Compute explained variance, mean absolute error and mean squared error per fold.

    For a constant label, explained variance is 1 if the prediction is also constant, otherwise 0.
    """
    error = _residual()
    constant_label_score = expr("double(min(prediction) = max(prediction))")
    explained_variance = when(
        expr("min(label) = max(label)"), constant_label_score
    ).otherwise(1 - safe_ratio(var_pop(error), var_pop("label")))
    fold_metrics = (
        filter_scorable(rows)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            explained_variance.alias("evs"),
            avg(F.abs(error)).alias("mae"),
            avg(error * error).alias("mse"),
        )
    )
    return _filter_by_keys(fold_metrics, among)


def _select_scorable_rows(
    rows: DataFrame, keys: Sequence[str], among: DataFrame | None
) -> DataFrame:
    return _filter_by_keys(
        filter_scorable(rows).select(*keys, "label", "prediction"), among
    )


def error_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each absolute ``error`` per fold."""
    return rows.groupBy(*keys, F.abs(_residual()).alias("error")).count()


def regression_metrics(
    rows: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`mean_errors` and the exact median absolute error for folds of any size."""
    scorable = _select_scorable_rows(rows, keys, among)
    medians = exact_median(error_counts(scorable, keys), keys, "error", "medae")
    return mean_errors(scorable, keys).join(medians, list(keys))


def approximate_median_error(
    rows: DataFrame,
    keys: Sequence[str],
    among: DataFrame | None = None,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the median absolute error per fold in a single pass, using mergeable sketches."""
    median = percentile_approx(F.abs(_residual()), 0.5, round(1 / rank_error))
    by_fold = _select_scorable_rows(rows, keys, among).groupBy(*keys)
    return by_fold.agg(count("*").alias("n_rows"), median.alias("medae"))


def task_metrics(
    task: str,
    rows: DataFrame,
    keys: Sequence[str],
    among: DataFrame | None = None,
    positive: object = 1,
) -> DataFrame:
    """Compute ``n_rows`` and the metrics for ``task``, per fold."""
    if task == BINARY:
        return binary_metrics(rows, keys, among, positive)
    return {MULTICLASS: multiclass_metrics, REGRESSION: regression_metrics}[task](
        rows, keys, among
    )
