"""Replay a static table through a streaming query, as in a backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from foldsmith.sources import files
from foldsmith.sources.outputs import Output

DEFAULT_NUM_DELIVERIES = 3


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Run a query from its checkpoint until all available data has been processed."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay_as_stream(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    work_dir: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Stream each row of ``df``, exactly once and unchanged, to the query from ``build_writer``.

    Rows are moved into the source directory in several deliveries. The query stops after each one
    and restarts from its checkpoint, so an interrupted replay can resume with the same ``work_dir``.
    """
    spark = df.sparkSession
    staging = Output(spark, f"{work_dir}/staging")
    if not staging.exists():
        deliveries_df = df.withColumn(
            "delivery", monotonically_increasing_id() % num_deliveries
        )
        staging.replace(deliveries_df, partition_by=["delivery"])
    staging_path = staging.path
    writer = build_writer(
        spark.readStream.schema(df.schema).parquet(f"{work_dir}/inbox/*")
    )
    pending_partitions = [
        name
        for name in files.children(spark, staging_path)
        if name.startswith("delivery=")
    ]
    for name in pending_partitions:
        files.move(
            spark,
            f"{staging_path}/{name}",
            f"{work_dir}/inbox/{name.replace('=', '-')}",
        )
        run_available_now(writer, f"{work_dir}/checkpoint")
    if not pending_partitions:
        run_available_now(writer, f"{work_dir}/checkpoint")
