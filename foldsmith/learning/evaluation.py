"""Out-of-fold predictions: scoring each fold's model on its held-out rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from foldsmith.learning.fitted import Model, TableModel
from foldsmith.learning.sides import AggregateRequest, RowBatch, Side
from foldsmith.learning.table import TrainingTable

# Optional model output columns, mapped to their Spark and Arrow types.
DETAIL_COLUMN_TYPES = {
    "confidence": ("double", pa.float64()),
    "probability": ("double", pa.float64()),
    "margin": ("double", pa.float64()),
    "leaf": ("bigint", pa.int64()),
    "votes": ("int", pa.int32()),
}


def _predict(
    rows: RowBatch, argument: tuple[int, Model, Sequence[str]]
) -> dict[str, Any]:
    job_index, model, details = argument
    outputs = (
        model.outputs(rows.x) if details else {"prediction": model.predict(rows.x)}
    )
    n_rows = len(rows.ids)
    columns = {
        "job": np.full(n_rows, job_index, np.int32),
        "row_id": rows.ids,
        "label": rows.y.astype(float),
        "prediction": outputs["prediction"].astype(float),
    }
    for name in details:
        _, dtype = DETAIL_COLUMN_TYPES[name]
        columns[name] = (
            pa.array(outputs[name]).cast(dtype)
            if name in outputs
            else pa.nulls(n_rows, dtype)
        )
    return columns


def held_out_predictions(
    table: TrainingTable,
    jobs: Sequence[tuple[Model, Side]],
    details: Sequence[str] = (),
) -> DataFrame:
    """Return each model's predictions for the held-out rows of its fold.

    The ``job`` column is the model's index in ``jobs``. ``details`` lists extra output columns:
    ``probability`` is the probability of the highest class label and ``confidence`` that of the
    predicted class. A detail column is null for models that don't produce it.
    """
    requests, prediction_dfs = [], []
    for job_index, (model, view) in enumerate(jobs):
        if isinstance(model, TableModel):
            scored_df = model.score(table.rows_frame([view], held_out=True))
            prediction_dfs.append(scored_df.withColumn("job", lit(job_index)))
        else:
            requests.append(AggregateRequest(view, (job_index, model, tuple(details))))
    schema = "job int, row_id bigint, label double, prediction double"
    schema += "".join(f", {name} {DETAIL_COLUMN_TYPES[name][0]}" for name in details)
    prediction_dfs.append(table.map_rows(_predict, requests, schema, held_out=True))
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), prediction_dfs
    ).select(
        "job", "row_id", table.decoded("label"), table.decoded("prediction"), *details
    )
