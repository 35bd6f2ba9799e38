"""Expressions for parameter strings: ``flag=value`` items joined by ``;``, or ``default``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    get,
    regexp_extract,
    size,
    sort_array,
    split,
    when,
)

DEFAULT_PARAMS = "default"
DEFAULT_FOLDS = 5
DEFAULT_REPETITIONS = 1


def _split_param_items(params: Column | str) -> Column:
    return array_distinct(split(params, ";"))


def canonicalize_params(params: Column | str) -> Column:
    """Deduplicate and sort a parameter string's items so that it can be used as a join key."""
    return array_join(sort_array(_split_param_items(params)), ";")


def _parse_count_flag(params: Column | str, flag: str, default: int) -> Column:
    matches = F.filter(
        _split_param_items(params), lambda item: item.startswith(f"{flag}=")
    )
    count = regexp_extract(get(matches, 0), rf"\A{flag}=([0-9]{{1,6}})\z", 1).try_cast(
        "bigint"
    )
    return when(size(matches) == 0, default).when(
        (size(matches) == 1) & (count > 0), count
    )


def count_train_test_pairs(split_params: Column | str) -> Column:
    """Count the train/test pairs in a split config: ``k`` folds times ``r`` repetitions.

    Returns null if either flag has conflicting values or isn't a positive integer of at most six
    digits.
    """
    n_folds = _parse_count_flag(split_params, "k", DEFAULT_FOLDS)
    return n_folds * _parse_count_flag(split_params, "r", DEFAULT_REPETITIONS)
