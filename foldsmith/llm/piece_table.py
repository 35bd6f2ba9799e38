"""Piece tables as Spark columns (Crowley, 1998).

A piece table represents a text without storing it. It is an array of descriptors, each referencing
a byte range by ``buffer``, zero-based ``start`` and ``length``. Buffers are immutable: splitting
and reordering a text only rewrite its descriptors, regardless of the length of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)


def make_piece(
    buffer: Column | int, start: Column | int, length: Column | int
) -> Column:
    """Build a piece descriptor struct."""
    fields = {"buffer": buffer, "start": start, "length": length}
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def split(table: Column, index: int, offset: Column) -> Column:
    """Split the piece at zero-based ``index`` after ``offset`` bytes, keeping empty halves."""
    piece = table[index]
    halves = array(
        make_piece(piece["buffer"], piece["start"], offset),
        make_piece(piece["buffer"], piece["start"] + offset, piece["length"] - offset),
    )
    return concat(
        F.slice(table, 1, index), halves, F.slice(table, index + 2, size(table))
    )


def permute_pieces(table: Column, order: Column) -> Column:
    """Return the pieces at the indices listed in ``order``."""
    return transform(order, lambda index: table[index])


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of the permutation ``order``."""
    return sorted(range(len(order)), key=order.__getitem__)


def render_text(table: Column, buffers: Sequence[Column]) -> Column:
    """Materialize the text of a piece table from its binary ``buffers``."""

    def render_piece(piece: Column) -> Column:
        candidates = (
            when(
                piece["buffer"] == index,
                substring(buffer, piece["start"] + 1, piece["length"]),
            )
            for index, buffer in enumerate(buffers)
        )
        return coalesce(*candidates).cast("string")

    return array_join(transform(table, render_piece), "")


def streamed_sha256(table: Column, buffers: Sequence[Column]) -> Column:
    """Compute the SHA-256 hex digest of :func:`render_text` without materializing the text."""
    return arrow_udf(_hash_batches, "string")(table, *buffers)


def _hash_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for tables, *buffers in batches:
        hashers = [hashlib.sha256() for _ in range(len(tables))]
        views = [
            [memoryview(value.as_buffer()) for value in buffer] for buffer in buffers
        ]
        fields = (tables.value_parent_indices(), *tables.flatten().flatten())
        for row, buffer, start, length in zip(
            *(field.to_numpy().tolist() for field in fields)
        ):
            hashers[row].update(views[buffer][row][start : start + length])
        yield pa.array([hasher.hexdigest() for hasher in hashers], pa.string())
