"""A fitted pipeline that can be saved, loaded and applied to new rows.

A model file is a NumPy archive containing the model's arrays and a JSON description of its
structure. It contains no pickles, so loading it does not execute code.
"""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, when

from foldsmith.functions.labels import class_at
from foldsmith.functions.matrices import to_list_array, to_matrix
from foldsmith.functions.names import quoted
from foldsmith.functions.numbers import all_finite, feature_array
from foldsmith.learning.fitted import (
    FeatureMap,
    Fitted,
    Model,
    TableModel,
    apply_feature_maps,
)
from foldsmith.learning.preparation import Preparation
from foldsmith.operators.preparation import fill_missing
from foldsmith.session import ship_package
from foldsmith.sources import files

_STRUCTURE_KEY = "structure"


@dataclass(frozen=True)
class Predictor(Fitted):
    """A model bundled with its feature names, classes, preprocessing and feature transforms."""

    description: str
    features: tuple[str, ...]
    classes: tuple | None
    label_type: str
    preparation: Preparation | None
    maps: tuple[FeatureMap, ...]
    model: Model

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column. Feature columns are resolved by name and left unchanged.

        Rows with a missing feature get a null prediction unless the model includes preprocessing.
        """
        if missing := [name for name in self.features if name not in df.columns]:
            raise ValueError(
                f"{self.description} needs the missing feature columns {missing}"
            )
        ship_package(df.sparkSession)
        feature_cols = list(self.features)
        input_df = df.select(struct("*").alias("_input"), *map(quoted, feature_cols))
        if self.preparation:
            input_df = self.preparation.apply(input_df, feature_cols)
        input_df = fill_missing(
            input_df.withColumn("_complete", all_finite(feature_cols)), 0, feature_cols
        )
        input_df = input_df.select(
            "_input", "_complete", feature_array(feature_cols).alias("features")
        )
        prediction = when(col("_complete"), col("prediction"))
        label = class_at(prediction, self.classes, self.label_type)
        scored_df = self._scored(input_df).select("_input.*", label.alias("_label"))
        return scored_df.drop(output_col).withColumnRenamed("_label", output_col)

    def _scored(self, df: DataFrame) -> DataFrame:
        feature_maps = self.maps

        def transform_features(features: pa.Array) -> np.ndarray:
            return apply_feature_maps(feature_maps, to_matrix(features))

        def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (to_list_array(transform_features(batch)) for batch in batches)

        model = self.model
        if isinstance(model, TableModel):
            transformed = arrow_udf(transform_batches, "array<double>")("features")
            return model.score(
                df.withColumn("features", transformed) if feature_maps else df
            )

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(model.predict(transform_features(batch)).astype(float))
                for batch in batches
            )

        return df.withColumn(
            "prediction", arrow_udf(predict_batches, "double")("features")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file at ``path``."""
        predictor = self
        if isinstance(self.model, TableModel):
            parts_dir = files.qualify_path(spark, f"{path}.parts")
            predictor = replace(self, model=self.model.copy_to(spark, parts_dir))
        files.write_bytes(spark, path, to_archive(predictor))

    @staticmethod
    def load(spark: SparkSession, path: str) -> Predictor:
        """Load a saved model of any type. Custom model classes must be imported first."""
        if not files.is_file(spark, path):
            raise FileNotFoundError(f"no model file at {path}")
        try:
            return from_archive(files.read_bytes(spark, path))
        except (EOFError, KeyError, TypeError, ValueError, zipfile.BadZipFile) as error:
            raise ValueError(
                f"{path} is not a readable model file: {error!r}"
            ) from error


def to_archive(fitted: Fitted) -> bytes:
    """Serialize ``fitted`` to the bytes of a model file."""
    arrays: dict[str, np.ndarray] = {}
    arrays[_STRUCTURE_KEY] = np.array(json.dumps(_serialize(fitted, arrays)).encode())
    buffer = io.BytesIO()
    np.savez(buffer, allow_pickle=False, **arrays)
    return buffer.getvalue()


def from_archive(content: bytes) -> Any:
    """Deserialize the bytes produced by :func:`to_archive`."""
    with np.load(io.BytesIO(content)) as arrays:
        return _deserialize(json.loads(arrays[_STRUCTURE_KEY].item()), arrays)


def _serialize(value: Any, arrays: dict[str, np.ndarray]) -> Any:
    if isinstance(value, np.ndarray):
        name = str(len(arrays))
        arrays[name] = value
        return {"array": name}
    if isinstance(value, Fitted):
        field_values = {
            f.name: _serialize(getattr(value, f.name), arrays) for f in fields(value)
        }
        return {"type": value.type_name(), "fields": field_values}
    if isinstance(value, (tuple, list)):
        return [_serialize(item, arrays) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def _deserialize(node: Any, arrays: Mapping[str, np.ndarray]) -> Any:
    if isinstance(node, list):
        return tuple(_deserialize(item, arrays) for item in node)
    if not isinstance(node, dict):
        return node
    if "array" in node:
        return arrays[node["array"]]
    field_values = {
        name: _deserialize(value, arrays) for name, value in node["fields"].items()
    }
    return Fitted.types[node["type"]](**field_values)
