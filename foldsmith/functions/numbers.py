"""Expressions for numeric values that may be null, non-finite or stored as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    lit,
    try_divide,
    unix_seconds,
    when,
)

from foldsmith.functions.names import quoted

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
COMPARISON_DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < float("inf")


def _is_finite_sql(name: str) -> str:
    return f"abs(double({quoted(name)})) < double('inf')"


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if all ``columns`` are finite, otherwise false or null."""
    return expr(" AND ".join(map(_is_finite_sql, columns)))


def finite_or(name: str, fallback: float) -> Column:
    """Replace null, NaN and infinite values in the named column with ``fallback``."""
    return expr(f"if({_is_finite_sql(name)}, {quoted(name)}, {fallback!r})")


def finite_mean(name: str) -> Column:
    """Aggregate the mean of a column's finite values, aliased to the same name."""
    return expr(
        f"avg({quoted(name)}) FILTER (WHERE {_is_finite_sql(name)}) AS {quoted(name)}"
    )


def feature_array(columns: Sequence[str]) -> Column:
    """Assemble ``columns``, in order, into an array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_for_comparison(score: Column | str) -> Column:
    """Round away floating-point noise so that summation order can't break a tie."""
    return F.round(score, COMPARISON_DECIMALS)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, returning null for anything else, such as 'nan' or '1f'."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for anything else."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def utc_day(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_column) / 86400).cast("int")
    )
