"""Expressions that convert between class labels, indicators and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    equal_null,
    get,
    lit,
    nullif,
    size,
    transform,
    when,
)

from foldsmith.functions.numbers import is_finite


def one_against_rest(label: Column | str, positive_class: object) -> Column:
    """Return 1 for the positive class and 0 for any other label, including null."""
    return equal_null(label, lit(positive_class)).cast("int")


def class_index(label: Column, classes: Column) -> Column:
    """Return the zero-based index of ``label`` in the ``classes`` array, or null if absent."""
    return (nullif(array_position(classes, label), lit(0)) - 1).cast("int")


def class_at(index: Column, classes: Sequence | None, label_type: str) -> Column:
    """Return the class at the predicted ``index``, or null if the prediction is null or non-finite.

    If ``classes`` is None, the model is a regressor and its output is used as the value.
    """
    prediction = when(is_finite(index), index)
    if classes is None:
        return prediction.cast(label_type)
    return get(lit(list(classes)).cast(f"array<{label_type}>"), prediction.cast("int"))


def one_hot(label: Column, classes: Column) -> Column:
    """One-hot encode ``label`` over ``classes``; a null label yields all zeros."""
    return transform(classes, lambda candidate: candidate.eqNullSafe(label).cast("int"))


def decode_class_scores(scores: Column, classes: Column) -> Column:
    """Return the predicted class for an array of scores.

    A single score for two classes is a margin, where a positive value selects the second class.
    Otherwise there is one score per class and the argmax is used, with ties going to the first.
    """
    is_margin = (size(scores) == 1) & (size(classes) == 2)
    argmax = array_position(scores, array_max(scores)) - 1
    index = when(is_margin, (scores[0] > 0).cast("int")).otherwise(argmax)
    return get(classes, index.cast("int"))


def nearest_class(value: Column, classes: Column) -> Column:
    """Round ``value`` to the nearest entry of the ascending ``classes`` array; ties round up."""
    lower_classes = F.filter(
        classes, lambda lower, i: value >= (lower + get(classes, i + 1)) / 2
    )
    return when(is_finite(value), get(classes, size(lower_classes)))
