"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from foldsmith.functions.names import quoted
from foldsmith.llm.batches import SLICE_BYTES, slice_batches
from foldsmith.operators.joins import broadcast_limit, lookup_join, measure_table_bytes
from foldsmith.session import checkpoint_frame, make_unique_path, ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_ROW_BYTES = 64
DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even inside array lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    Like a checkpoint, this survives executor loss. The data is also compressed, and downstream
    plans benefit from size statistics and column pruning.
    """
    spark = df.sparkSession
    path = make_unique_path(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, which has at most ``max_keys`` fixed-width rows.

    The keys are broadcast when small enough, to avoid shuffling the wide rows of ``df``.
    """
    can_broadcast = max_keys * KEY_ROW_BYTES <= broadcast_limit(df.sparkSession)
    return df.join(
        broadcast(keys_df) if can_broadcast else keys_df, keys_df.columns, "left_semi"
    )


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to per-group aggregates on an integer ``key`` that may be heavily skewed.

    Adaptive query execution only splits a hot key across tasks if both sides come directly from a
    shuffle, which an aggregate on the join key does not. Joining on the key's bitwise complement
    forces that shuffle.
    """
    complement = bitwise_not(key)
    rekeyed_df = agg_df.withColumn("_complement", complement).drop(key)
    return df.join(rekeyed_df, complement == col("_complement"), how).drop(
        "_complement"
    )


def join_document_aggregates(df: DataFrame, agg_df: DataFrame) -> DataFrame:
    """Left-join ``df`` to per-document aggregates on ``doc``, which duplicate rows may skew.

    A second join key forces a shuffle, as the complement does in :func:`join_group_aggregates`.
    """
    left, right = (side.withColumn("_spread", xxhash64("doc")) for side in (df, agg_df))
    return left.join(right, ["doc", "_spread"], "left").drop("_spread")


def in_blocks(
    cells: DataFrame, visits: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each ``cell``'s ``visits`` by ``id`` into blocks of about ``size`` rows.

    Rows of ``cells`` are replicated once per block, and cells without visits are dropped. Both
    results have a ``block`` column.
    """
    block_counts = visits.groupBy("cell").agg(ceil(count("*") / size).alias("blocks"))
    block_counts = checkpoint_frame(block_counts)
    lookup_bytes = measure_table_bytes(block_counts)
    cells, visits = (
        lookup_join(side, block_counts, ["cell"], "inner", lookup_bytes)
        for side in (cells, visits)
    )
    return (
        cells.withColumn("block", expr("explode(sequence(0L, blocks - 1))")).drop(
            "blocks"
        ),
        visits.withColumn("block", pmod(xxhash64("id"), "blocks")).drop("blocks"),
    )


def count_rows_and_id_frequency(
    df: DataFrame, id_column: Column | str
) -> tuple[int, int]:
    """Return the total row count and the maximum row count per id, reading only the id column."""
    counts = df.groupBy(id_column).agg(count("*").alias("rows"))
    total, max_frequency = counts.agg(F.sum("rows"), F.max("rows")).first()
    return total or 0, max_frequency or 0


def text_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest."""
    return unhex(sha2(text, 256)).substr(1, 16)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def convert_column(
    df: DataFrame,
    column: str,
    convert: Callable[[pa.Array], list[pa.Array]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns declared in ``output_ddl``, computed by ``convert``."""
    added_schema = StructType.fromDDL(output_ddl)
    dropped_names = {name.lower() for name in (column, *added_schema.names)}
    passthrough = {
        f"kept_{i}": name
        for i, name in enumerate(df.columns)
        if name.lower() not in dropped_names
    }
    renamed_df = df.select("*", col(quoted(column))).toDF(
        *(f"kept_{i}" for i in range(len(df.columns))), "source"
    )
    input_df = renamed_df.select(*passthrough, "source")
    schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source", slice_bytes):
            yield pa.record_batch(
                [*batch.columns[:-1], *convert(batch["source"])], schema.names
            )

    return map_batches(input_df, convert_batches, schema).toDF(
        *passthrough.values(), *added_schema.names
    )


class Corpus:
    """Documents with internal column names, so input columns cannot collide with intermediate ones.

    ``rows`` contains the join key ``doc``, then ``text`` and the ``extras``. The key combines the
    id with a hash of the text, which distinguishes rows even if their ids are null or duplicated.
    """

    def __init__(self, docs: DataFrame, id_column: str, text_column: str):
        self._public = docs.columns
        lowercase_names = [name.lower() for name in docs.columns]
        self._private = [
            f"extra_{position}" for position in range(len(lowercase_names))
        ]
        self._private[lowercase_names.index(id_column.lower())] = "id"
        self._private[lowercase_names.index(text_column.lower())] = "text"
        self.extras = [name for name in self._private if name.startswith("extra_")]
        text = col("text").cast("string")
        # Match the nullability of a key read from a file, or joins would add a cast and a shuffle.
        doc_key = struct("id", xxhash64(text)).cast(DOC_KEY_TYPE)
        renamed_df = docs.toDF(*self._private)
        self.rows = renamed_df.select(
            doc_key.alias("doc"), text.alias("text"), *self.extras
        )

    def restore(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Select the remaining input columns under their original names, then ``added_columns``."""
        columns = [
            col("doc.id" if internal_name == "id" else internal_name).alias(
                original_name
            )
            for internal_name, original_name in zip(
                self._private, self._public, strict=True
            )
            if original_name.lower() not in added_columns
            and internal_name in ("id", *df.columns)
        ]
        return df.select(*columns, *added_columns)
