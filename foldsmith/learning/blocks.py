"""Assign a labelled table's rows to folds and pack them into blocks for multi-pass training.

A block is one DataFrame row that holds a few thousand examples as binary-encoded matrices, which
tasks read without conversion. The shuffled rows are split into ranges of ``BLOCK_ROWS`` plus a
remainder, so block size is independent of table size. Rows are assigned by a seeded hash of their
key, so blocks are random subsets that are deterministic across clusters and Spark configurations.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, first

from foldsmith.functions.matrices import hash_keys, to_matrix
from foldsmith.operators.folds import (
    SLICES_PER_PARTITION,
    StratifiedShuffle,
    digest_slice,
)
from foldsmith.operators.preparation import class_counts
from foldsmith.operators.ranking import slice_offsets
from foldsmith.session import checkpoint_frame, get_shuffle_partitions

# Expected row count of every block but the last. Actual counts vary with the hash distribution.
BLOCK_ROWS = 6144
PARTITION_BYTES = 64 << 20
BROADCAST_OFFSETS = 1 << 20


class Block(NamedTuple):
    """A batch of examples, with their shuffled position in each repetition.

    ``carried`` has one column for each set of sample weights stored with the table. ``kept`` holds
    the cached training features of some splits, keyed by their ``kept_as`` name.
    """

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    positions: np.ndarray
    carried: np.ndarray
    kept: dict[str, np.ndarray]

    @classmethod
    def of(
        cls, ids: np.ndarray, x: np.ndarray, y: np.ndarray, positions: np.ndarray
    ) -> Block:
        """Create a block with its examples sorted deterministically by a hash of their ids."""
        order = np.argsort(hash_keys(ids, 0))
        return cls(
            ids[order],
            x[order],
            y[order],
            positions[order],
            np.empty((len(ids), 0)),
            {},
        )

    @classmethod
    def unpacked(cls, fields: Iterable[bytes | pa.Buffer], regression: bool) -> Block:
        """Deserialise a block from one table row, using zero-copy views for the array fields."""
        ids, x, y, positions, sample_weights, cached_features = fields
        ids = np.frombuffer(ids, np.int64)
        return cls(
            ids,
            np.frombuffer(x).reshape(len(ids), -1),
            np.frombuffer(y, float if regression else np.int64),
            np.frombuffer(positions, np.int64).reshape(len(ids), -1),
            np.frombuffer(sample_weights).reshape(len(ids), -1),
            pickle.loads(cached_features),
        )

    def as_bytes(self) -> tuple[bytes, ...]:
        """Serialise each field of the block to bytes."""
        return *(array.tobytes() for array in self[:-1]), pickle.dumps(self.kept)

    def packed(self) -> pa.RecordBatch:
        """Serialise the block to a single-row Arrow record batch."""
        return pa.record_batch(
            [[field] for field in self.as_bytes()], list(self._fields)
        )


BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in Block._fields)


class BlockSet(NamedTuple):
    """Checkpointed blocks, with ``classes`` in ascending order and their row counts in ``totals``.

    For regression, ``classes`` is ``None`` and ``totals`` holds the overall row count.
    """

    frame: DataFrame
    partitions: int
    classes: tuple | None
    totals: np.ndarray


def fractional_block_count(rows: int | Column) -> float | Column:
    """Return the number of blocks for a row count, counting a partial block as a fraction."""
    return rows / BLOCK_ROWS


def build_blocks(
    rows: DataFrame,
    keys_df: DataFrame,
    *,
    width: int,
    repetitions: int,
    seed: int,
    classes: Sequence | None,
) -> BlockSet:
    """Pack ``rows`` (``row_id``, ``label``, ``features``) with one full-width scan and shuffle.

    ``keys_df`` holds the same rows without features and is scanned twice to compute counts.
    ``classes`` declares labels in addition to those in the data; ``None`` means that the label is a
    regression target. If ``repetitions`` is 0, rows are not assigned to folds.
    """
    strata = [] if classes is None else ["label"]
    if classes is None:
        totals = [keys_df.count()]
    else:
        counts = dict.fromkeys(classes, 0) | class_counts(keys_df, "label")
        classes = tuple(sorted(counts))
        totals = [counts[value] for value in classes]

    spark = rows.sparkSession
    block_count = fractional_block_count(max(sum(totals), 1))
    block_id = digest_slice(seed, "1", "row_id", block_count)
    table_bytes = 8 * sum(totals) * (width + repetitions + 2)
    cores = spark.sparkContext.defaultParallelism
    # Use a multiple of the core count so the last wave of tasks doesn't leave most cores idle.
    partitions = min(
        (table_bytes // (PARTITION_BYTES * cores) + 1) * cores, math.ceil(block_count)
    )

    # Align slices to block boundaries so the shuffle that numbers the rows also co-locates each
    # block. Blocks per slice is a power of two, which keeps the floating-point division exact.
    target_slices = SLICES_PER_PARTITION * max(
        get_shuffle_partitions(spark), partitions
    )
    slices = block_count / 2 ** int(block_count / target_slices / 2).bit_length()
    key_shuffle = StratifiedShuffle(
        keys_df, strata, repetitions=max(repetitions, 1), seed=seed, slices=slices
    )
    offsets = slice_offsets(key_shuffle.sizes(), key_shuffle.groups)
    can_broadcast = slices * len(totals) * repetitions <= BROADCAST_OFFSETS
    if can_broadcast:
        offsets = broadcast(offsets)
    rows = rows.withColumn("block", block_id)
    shuffle = StratifiedShuffle(
        rows, strata, repetitions=repetitions, seed=seed, slices=slices
    )
    if repetitions == 0:
        assigned_df = rows.repartitionById(partitions, "block").selectExpr(
            "*", "array(0L) AS positions"
        )
    elif can_broadcast and repetitions == 1 and partitions <= math.ceil(slices):
        assigned_df = shuffle.positions(offsets, partitions).withColumn(
            "positions", F.array("position")
        )
    else:
        assigned_df = _join_fold_positions(
            rows, shuffle.positions(offsets), repetitions, partitions
        )
    blocks_df = (
        assigned_df.select("block", "row_id", "label", "features", "positions")
        .sortWithinPartitions("block")
        .mapInArrow(partial(_pack_blocks, classes), BLOCK_SCHEMA)
    )
    return BlockSet(
        checkpoint_frame(blocks_df), partitions, classes, np.array(totals, np.int64)
    )


def _join_fold_positions(
    rows: DataFrame, shuffled_df: DataFrame, repetitions: int, partitions: int
) -> DataFrame:
    """Join key-only shuffle positions back to the rows to avoid copying features per repetition."""
    position_exprs = [
        f"max(if(rep = {rep + 1}, position, NULL))" for rep in range(repetitions)
    ]
    positions = shuffled_df.select("block", "row_id", "rep", "position")
    return (
        rows.unionByName(positions, allowMissingColumns=True)
        .repartitionById(partitions, "block")
        .groupBy("block", "row_id")
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("label", "features")
            ),
            expr(f"array({', '.join(position_exprs)}) AS positions"),
        )
    )


def _pack_blocks(
    classes: tuple | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in itertools.pairwise(
            [0, *pc.run_end_encode(batch["block"]).run_ends.to_pylist()]
        )
    )
    for _, block_runs in itertools.groupby(runs, lambda run: run["block"][0].as_py()):
        batch = pa.concat_batches(list(block_runs))
        label = batch["label"]
        if classes is None:
            y = label.cast(pa.float64(), safe=False)
        else:
            # Spark treats -0.0 as 0.0. Adding 0 normalises it so the Arrow lookup matches.
            label = pc.add(label, 0) if pa.types.is_floating(label.type) else label
            y = pc.index_in(label, pa.array(classes, label.type)).cast(pa.int64())
        ids = batch["row_id"].cast(pa.int64()).to_numpy()
        x = to_matrix(batch["features"])
        positions = to_matrix(batch["positions"])
        yield Block.of(ids, x, y.to_numpy(), positions).packed()
