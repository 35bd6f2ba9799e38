"""Score a stream with saved models and monitor their accuracy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldsmith.functions.numbers import utc_day
from foldsmith.operators.scoring import accuracy_counts, score
from foldsmith.sources.keyed_table import KeyedTable

PREDICTION_SCHEMA = (
    "model_path string, row_id bigint, taken_at timestamp, prediction int"
)
DAILY_KEY = ("model_path", "day")
DAILY_SCHEMA = """
    model_path string, day date, scored_rows bigint, labelled_rows bigint, correct_rows bigint,
    accuracy double"""

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store instead of the JVM heap for queries started in this context.

    The provider is recorded in a query's checkpoint, so it also applies after restarts.
    """
    previous_provider = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_SETTING, previous_provider)


def deduplicate_stream(
    stream: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``row_id``.

    By default every id stays in state, so duplicates are dropped and late rows are kept however late
    they arrive; start such a query under :func:`state_on_disk`. A ``watermark_delay`` such as
    ``"30 days"`` bounds the state, but drops rows whose ``taken_at`` is older than the watermark.
    """
    if watermark_delay is None:
        return stream.dropDuplicates(["row_id"])
    return stream.withWatermark("taken_at", watermark_delay).dropDuplicates(
        ["row_id", "taken_at"]
    )


def append_predictions(
    stream: DataFrame,
    models: DataFrame,
    columns: Sequence[str],
    path: str,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Append each model's prediction for each distinct row to ``path``, exactly once."""
    scored_df = score(
        deduplicate_stream(stream, watermark_delay),
        models,
        columns,
        ["row_id", "taken_at"],
    )
    predictions_df = scored_df.select("model_path", "row_id", "taken_at", "prediction")
    return predictions_df.writeStream.format("parquet").option("path", path)


def track_daily_accuracy(
    stream: DataFrame,
    models: DataFrame,
    columns: Sequence[str],
    label: str,
    accuracy_table: KeyedTable,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Upsert each model's accuracy per UTC day of ``taken_at`` into ``accuracy_table``."""
    deduplicated_df = deduplicate_stream(
        stream.where("taken_at IS NOT NULL"), watermark_delay
    )
    scored_df = score(
        deduplicated_df.withColumn("day", utc_day("taken_at")),
        models,
        columns,
        ["day", label],
    )
    daily_accuracy_df = scored_df.groupBy(*DAILY_KEY).agg(*accuracy_counts(label))
    return daily_accuracy_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: accuracy_table.upsert(batch_df)
    )
