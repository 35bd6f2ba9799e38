"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from foldsmith.functions.names import quoted
from foldsmith.session import checkpoint_frame, get_shuffle_partitions
from foldsmith.sources.tables import create_local_frame

BROADCAST_SETTING = "spark.foldsmith.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
FIELD_OVERHEAD_BYTES = 16
BUCKETS_PER_PARTITION = 16
SALTS_PER_SHARE = 4


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def row_bytes_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates the size in bytes of a row with ``schema``."""
    terms = [f"{FIELD_OVERHEAD_BYTES * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"nvl(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"nvl(2 * octet_length(to_json({quoted(field.name)})), 0)")
    return " + ".join(terms)


def measure_table_bytes(df: DataFrame) -> int:
    """Measure the size of ``df`` in bytes by running a job rather than using plan statistics."""
    return df.selectExpr(f"sum({row_bytes_sql(df.schema)})").first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has at most a few rows per join key.

    The lookup table is broadcast if its measured size is within the broadcast limit. Otherwise, a
    shuffle join is used, with hot keys salted to spread them across tasks. ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``; pass ``lookup_bytes`` if the size is already known.
    Streaming DataFrames are not salted because their keys cannot be counted in advance.
    """
    if lookup_bytes is None:
        lookup_df = checkpoint_frame(lookup_df)
        lookup_bytes = measure_table_bytes(lookup_df)
    if lookup_bytes <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    if df.isStreaming:
        return df.join(lookup_df, list(join_keys), how)
    return _salted_join(df, lookup_df, list(join_keys), how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    # Detect hot keys by counting rows per hash bucket of the join key. The bucket count scales with
    # the shuffle partitions, which bounds what is collected and broadcast regardless of data size.
    typed_keys = (
        col(quoted(name)).cast(df.schema[name].dataType) for name in join_keys
    )
    bucket = pmod(xxhash64(*typed_keys), lit(BUCKETS_PER_PARTITION * num_partitions))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    avg_partition_size = sum(bucket_sizes.values()) / num_partitions
    hot_bucket_salts = [
        (bucket_id, math.ceil(SALTS_PER_SHARE * size / avg_partition_size))
        for bucket_id, size in bucket_sizes.items()
        if size > avg_partition_size
    ]
    if not hot_bucket_salts:
        return df.join(lookup_df, join_keys, how)
    hot_buckets_df = broadcast(
        create_local_frame(spark, hot_bucket_salts, "_bucket bigint, _salts bigint")
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(hot_buckets_df, bucket == col("_bucket"), "left")
        return joined_df.withColumn("_salt", salt).drop("_bucket", "_salts")

    num_salts = coalesce("_salts", lit(1))
    hashable_columns = [
        f.name for f in df.schema if "map<" not in f.dataType.simpleString()
    ]
    # Salt round-robin so duplicate rows spread too. Sorting keeps this deterministic on task retry.
    sorted_df = df.sortWithinPartitions(xxhash64(*map(quoted, hashable_columns)))
    numbered_df = sorted_df.withColumn("_turn", monotonically_increasing_id())
    salted_df = add_salt(numbered_df, pmod("_turn", num_salts)).drop("_turn")
    replicated_lookup_df = add_salt(
        lookup_df, explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
