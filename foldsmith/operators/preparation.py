"""Preprocessing for training: impute missing values, encode strings, assemble feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from foldsmith.functions.labels import class_index, one_hot
from foldsmith.functions.names import quoted
from foldsmith.functions.numbers import all_finite, feature_array, finite_or
from foldsmith.operators.joins import lookup_join, row_bytes_sql
from foldsmith.operators.ranking import with_position

UNSEEN_CODE = -1
MAX_CLASSES = 10_000


def text_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    """Return the names of the string columns, optionally restricted to ``subset``."""
    names = df.columns if subset is None else subset
    return [name for name in names if isinstance(df.schema[name].dataType, StringType)]


def fill_missing(
    df: DataFrame, value: int = 0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and non-finite values with ``value``, cast to string for string columns."""

    def fill_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        column = col(quoted(name))
        if isinstance(data_type, NumericType):
            return finite_or(name, value)
        if isinstance(data_type, (StringType, BooleanType)):
            return coalesce(column, lit(value).cast(data_type))
        return column

    return df.withColumns({name: fill_column(name) for name in columns or df.columns})


def with_label_codes(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``code``: the index of each distinct ``value`` in its group, in code-point order."""
    return with_position(values, keys, [col("value")], "code")


def build_text_dictionary(
    df: DataFrame,
    columns: Sequence[str],
    fill_value: int = 0,
    commonest_first: bool = False,
) -> DataFrame:
    """Assign a code to each distinct string in ``columns``, treating null as ``str(fill_value)``.

    The dictionary stays distributed, so a column's cardinality can be as high as its row count.
    With ``commonest_first``, codes are assigned across all columns by descending frequency.
    """
    unpivoted = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "cell"
    )
    value_counts = unpivoted.groupBy(
        "column_name", coalesce("cell", lit(str(fill_value))).alias("value")
    ).agg(count("*").alias("n_rows"), count_if(isnull("cell")).alias("n_filled"))
    if commonest_first:
        order = [desc("n_rows"), col("column_name"), col("value")]
        dictionary = with_position(value_counts, [], order, "code")
    else:
        dictionary = with_label_codes(value_counts, ["column_name"])
    return dictionary.select("column_name", "value", "code", "n_rows", "n_filled")


def encode_texts(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each string in ``columns`` with its code, or ``UNSEEN_CODE`` if it has none."""
    entries = dictionary.selectExpr("column_name", "value AS _value", "code AS _code")
    entry_bytes = row_bytes_sql(entries.drop("column_name").schema)
    bytes_by_column = dict(
        entries.groupBy("column_name").agg(expr(f"sum({entry_bytes})")).collect()
    )
    encoded = df
    for name in columns:
        codes = entries.where(col("column_name") == name).drop("column_name")
        keyed = encoded.withColumnRenamed(name, "_value")
        encoded = (
            lookup_join(keyed, codes, ["_value"], "left", bytes_by_column.get(name, 0))
            .withColumn(name, coalesce("_code", lit(UNSEEN_CODE)))
            .drop("_value", "_code")
        )
    return encoded.selectExpr(*map(quoted, df.columns))


def is_complete(df: DataFrame, label: str, features: Sequence[str]) -> Column:
    """Return a predicate for rows with a valid label and a finite value in every feature."""
    if isinstance(df.schema[label].dataType, NumericType):
        return all_finite([label, *features])
    return isnotnull(quoted(label)) & all_finite(features)


def drop_incomplete(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Keep the rows that have a valid label and a finite value in every feature."""
    return df.where(is_complete(df, label, features))


def assemble(
    df: DataFrame, label: str, features: Sequence[str], key: str = "row_id"
) -> DataFrame:
    """Select the key, ``label`` and a ``features`` array with the feature names as metadata."""
    vector = feature_array(features).alias(
        "features", metadata={"names": list(features)}
    )
    return df.select(quoted(key), col(quoted(label)).alias("label"), vector)


def class_counts(
    df: DataFrame, label: str, weight: Column | int = 1
) -> dict[object, int]:
    """Count rows per non-null label, sorted by label. Raise if there are over ``MAX_CLASSES``."""
    label_col = col(quoted(label))
    counts = df.where(label_col.isNotNull()).groupBy(label_col).agg(F.sum(lit(weight)))
    count_rows = counts.limit(MAX_CLASSES + 1).collect()
    if len(count_rows) > MAX_CLASSES:
        raise ValueError(
            f"{label!r} has more than {MAX_CLASSES} values; is it a class label?"
        )
    return dict(sorted(map(tuple, count_rows)))


def with_one_hot_labels(df: DataFrame) -> DataFrame:
    """Add ``class_index`` and one-hot ``indicators`` over all values of ``label``."""
    label_type = df.schema["label"].dataType.simpleString()
    classes = lit(list(class_counts(df, "label"))).cast(f"array<{label_type}>")
    label = col("label")
    return df.withColumns(
        {
            "class_index": class_index(label, classes),
            "indicators": one_hot(label, classes),
        }
    )
