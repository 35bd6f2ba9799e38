"""The fitted preprocessing stage, which a saved model reapplies to new rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldsmith.learning.fitted import Fitted
from foldsmith.learning.stage import Indicators, PreProcessing
from foldsmith.operators.preparation import (
    encode_texts,
    fill_missing,
    text_columns,
    build_text_dictionary,
)
from foldsmith.sources import files
from foldsmith.sources.outputs import Output


@dataclass(frozen=True)
class Preparation(Fitted):
    """The fill value for missing data and the dictionary encoding of the ``texts`` columns.

    The dictionary can be as large as the dataset, so it is stored as a table at
    ``dictionary_path``. Learners treat the codes as numeric values unless ``indicators`` is set,
    in which case they represent one-hot features.
    """

    fill: int
    texts: tuple[str, ...] = ()
    dictionary_path: str | None = None
    indicators: bool = False

    @classmethod
    def fit(
        cls,
        stage: PreProcessing,
        df: DataFrame,
        columns: Sequence[str],
        dictionary_path: str,
    ) -> Preparation:
        """Build and write the encoding dictionary for the text columns in ``columns``."""
        text_cols = text_columns(df, columns) if stage.encode else []
        if not text_cols:
            return cls(stage.fill)
        spark = df.sparkSession
        one_hot = isinstance(stage, Indicators)
        dictionary_df = build_text_dictionary(
            df, text_cols, stage.fill, commonest_first=one_hot
        )
        Output(spark, dictionary_path).replace(dictionary_df)
        return cls(
            stage.fill,
            tuple(text_cols),
            files.qualify_path(spark, dictionary_path),
            one_hot,
        )

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """Read the lookup table that maps each ``column_name`` and ``value`` to its ``code``."""
        return Output(spark, self.dictionary_path).read()

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Fill missing values in ``columns`` and encode the text columns."""
        filled_df = fill_missing(df, self.fill, columns)
        if not self.texts:
            return filled_df
        return encode_texts(filled_df, self.dictionary(df.sparkSession), self.texts)
