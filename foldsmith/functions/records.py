"""Row-at-a-time processing for DataFrames with a few large rows, such as blocks and models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.session import by_default

BATCH_BYTES = 8 << 20
SMALL_VALUE_BYTES = 64
ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Record = dict[str, Any]


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session sets its own limit.

    With Spark's defaults, a whole partition of large rows arrives as a single batch.
    """
    return by_default(spark, ARROW_MAX_BYTES_CONF, BATCH_BYTES)


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return ``schema`` with the fields in ``columns_ddl`` appended."""
    return StructType([*schema.fields, *StructType.fromDDL(columns_ddl).fields])


def batch_records_by_size(records: Iterable[Record]) -> Iterator[list[Record]]:
    """Group consecutive records into lists, flushing each once it reaches ``BATCH_BYTES``."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += sum(map(_estimate_bytes, record.values()))
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def to_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert records to size-bounded Arrow batches, keeping only the fields in ``schema``."""
    return (
        pa.RecordBatch.from_pylist(batch, schema)
        for batch in batch_records_by_size(records)
    )


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Convert Arrow batches to records; the inverse of :func:`to_batches`."""
    return (record for batch in batches for record in batch.to_pylist())


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's records and return a DataFrame with ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: to_batches(func(from_batches(batches)), arrow_schema), schema
    )


def _estimate_bytes(value: Any) -> int:
    return (
        len(value)
        if isinstance(value, bytes)
        else getattr(value, "nbytes", SMALL_VALUE_BYTES)
    )
