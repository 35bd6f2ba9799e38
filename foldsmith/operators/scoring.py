"""Score rows with linear and neural network models that are stored as rows of a table.

A stored model has ``features``, ``classes``, ``activation`` and ``layers`` of weights and biases.
Scoring is stateless, so it supports both batch and streaming DataFrames.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from foldsmith.functions.activations import forward_pass
from foldsmith.functions.labels import decode_class_scores
from foldsmith.functions.matrices import to_list_array, to_matrix
from foldsmith.functions.names import quoted
from foldsmith.functions.numbers import finite_or
from foldsmith.functions.records import Record, extend_schema
from foldsmith.operators.folds import explode_one_to_n
from foldsmith.operators.joins import broadcast_limit, measure_table_bytes
from foldsmith.session import checkpoint_frame, ship_package, get_shuffle_partitions

SUPPORTED_ACTIVATIONS = ("relu", "tanh", "sigmoid")
CHUNK_ROWS = 8192
JOINED_GROUP_BYTES = 4 << 20

_INPUT_SIZE_SQL = "if(i = 0, size(features), size(get(layers, i - 1).bias))"
_OUTPUT_SIZE_SQL = "size(get(layers, size(layers) - 1).bias)"
_MODEL_CHECKS = {
    "unknown_feature": "size(features) > 0 AND forall(features, f -> array_contains(_columns, f))",
    "missing_classes": "size(classes) > 0 AND forall(classes, c -> c IS NOT NULL)",
    "broken_layer_shapes": f"""size(layers) > 0 AND forall(transform(layers, (layer, i) ->
        size(layer.bias) > 0 AND size(layer.weights) = size(layer.bias)
        AND forall(layer.weights, row -> size(row) = {_INPUT_SIZE_SQL})), fits -> fits)""",
    "unusable_weights": """forall(layers, layer ->
        forall(concat(flatten(layer.weights), layer.bias), w -> abs(w) < double('inf')))""",
    "scores_do_not_match_classes": f"""{_OUTPUT_SIZE_SQL} = size(classes)
        OR (_margins AND {_OUTPUT_SIZE_SQL} = 1 AND size(classes) = 2)""",
    "unknown_activation": f"size(layers) = 1 OR activation IN {SUPPORTED_ACTIVATIONS}",
}


def check_models(
    models: DataFrame, columns: Sequence[str], margins: bool = True
) -> DataFrame:
    """Validate models against the numeric ``columns``; ``problem`` is the first failure, or null.

    With ``margins``, a binary model may output a single score instead of one per class.
    """
    cases = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{name}'"
        for name, check in _MODEL_CHECKS.items()
    )
    return (
        models.withColumns({"_columns": lit(list(columns)), "_margins": lit(margins)})
        .withColumn("problem", expr(f"CASE {cases} END"))
        .drop("_columns", "_margins")
    )


def score(
    df: DataFrame,
    models: DataFrame,
    columns: Sequence[str],
    passthrough_cols: Sequence[str],
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Score every row with every model, treating a missing or non-finite feature as 0.

    The models must have passed :func:`check_models`. The result has ``model_path``, the
    ``passthrough_cols``, ``prediction`` and ``top_score``. If the models fit in ``broadcast_bytes``
    (by default the session's limit), they are broadcast and nothing is shuffled. Otherwise they
    stay distributed and are joined with chunks of rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    vector = array(*(finite_or(name, 0) for name in columns)).cast("array<double>")
    inputs = df.select(*passthrough_cols, vector.alias("_features"))
    models = models.select("model_path", "classes", "features", "activation", "layers")
    model_fields = models.selectExpr("model_path", "classes AS _classes").schema.fields
    schema = extend_schema(
        StructType(inputs.schema.fields[:-1] + model_fields), "_scores array<double>"
    )
    model_bytes = measure_table_bytes(models)
    limit = broadcast_limit(spark) if broadcast_bytes is None else broadcast_bytes
    if model_bytes <= limit:
        broadcast_models = spark.sparkContext.broadcast(models.toArrow())
        scored = inputs.mapInArrow(
            lambda batches: _scores(batches, broadcast_models.value, columns), schema
        )
    else:
        num_groups = min(
            math.ceil(model_bytes / max(min(limit, JOINED_GROUP_BYTES), 1)),
            models.count(),
        )
        joined = _join_chunks_with_models(inputs, models, num_groups)
        scored = joined.mapInArrow(
            lambda batches: _score_joined_batches(batches, columns), schema
        )
    return scored.select(
        "model_path",
        *passthrough_cols,
        decode_class_scores(col("_scores"), col("_classes")).alias("prediction"),
        array_max("_scores").alias("top_score"),
    )


def _join_chunks_with_models(
    inputs: DataFrame, models: DataFrame, num_groups: int
) -> DataFrame:
    """Pair each chunk of rows (``parcel``) with each of the ``num_groups`` groups of ``models``.

    The join is salted on ``lane``: each group is replicated enough to spread chunks over all tasks.
    """
    num_salts = math.ceil(4 * get_shuffle_partitions(inputs.sparkSession) / num_groups)
    group_id = (pmod(F.hash("model_path"), lit(num_groups)) + 1).alias("group")
    model_groups = models.groupBy(group_id).agg(
        collect_list(struct(*models.columns)).alias("models")
    )
    # Checkpoint so that a retried task produces the same chunks.
    inputs = inputs if inputs.isStreaming else checkpoint_frame(inputs)
    chunks = inputs.mapInArrow(_chunk_rows, "place bigint, parcel binary")
    salted_chunks = chunks.select(
        "parcel", expr(f"pmod(hash(place), {num_salts}) + 1 AS lane")
    )
    replicas = (
        checkpoint_frame(model_groups)
        .withColumn("lane", explode_one_to_n(num_salts))
        .hint("merge")
    )
    return salted_chunks.withColumn("group", explode_one_to_n(num_groups)).join(
        replicas, ["group", "lane"]
    )


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize chunks of at most ``CHUNK_ROWS`` rows, each with a unique id in ``place``."""
    chunks = (
        batch.slice(offset, CHUNK_ROWS)
        for batch in batches
        for offset in range(0, len(batch), CHUNK_ROWS)
    )
    for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        payload = pickle.dumps(chunk.take(np.arange(len(chunk))))
        yield pa.record_batch([[chunk_id], [payload]], ["place", "parcel"])


def _score_joined_batches(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload, models in zip(batch["parcel"], batch["models"]):
            model_group = pa.Table.from_struct_array(models.values)
            yield from _scores([pickle.loads(payload.as_py())], model_group, columns)


def _scores(
    batches: Iterable[pa.RecordBatch], models: pa.Table, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    networks = [_parse_network(model, list(columns)) for model in models.to_pylist()]
    model_metadata = models.select(["model_path", "classes"]).rename_columns(
        ["model_path", "_classes"]
    )
    for batch in batches:
        x = to_matrix(batch["_features"])
        passthrough = batch.drop_columns(["_features"])
        for model_index, (feature_indices, layers, activation) in enumerate(networks):
            metadata = model_metadata.take(np.full(len(x), model_index))
            scores = to_list_array(
                forward_pass(x[:, feature_indices], layers, activation)
            )
            names = [*passthrough.column_names, *metadata.column_names, "_scores"]
            yield from pa.table(
                [*passthrough.columns, *metadata.columns, scores], names
            ).to_batches()


def _parse_network(
    model: Record, columns: list[str]
) -> tuple[list[int], list, str | None]:
    layers = [
        (np.array(layer["weights"]).T, np.array(layer["bias"]))
        for layer in model["layers"]
    ]
    return (
        [columns.index(name) for name in model["features"]],
        layers,
        model["activation"],
    )


def accuracy_counts(label: str | None) -> list[Column]:
    """Return aggregates for the scored, labelled and correct row counts, and the accuracy."""
    if not label:
        raise ValueError("accuracy needs a label column")
    label_col = col(quoted(label))
    labelled = count(label_col)
    correct = count_if(col("prediction") == label_col)
    return [
        count("*").alias("scored_rows"),
        labelled.alias("labelled_rows"),
        correct.alias("correct_rows"),
        try_divide(correct, labelled).alias("accuracy"),
    ]
