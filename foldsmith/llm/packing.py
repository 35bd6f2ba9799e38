"""Harmonic packing of token sequences (Lee and Lee, 1985).

With capacity C, size class k holds the lengths in (C / (k + 1), C / k], and a bin of that class
takes exactly k of them. The last class holds all shorter lengths and is packed with next-fit.
Classes never share a full bin, so workers can pack their shards without coordinating.

Plain harmonic packing can waste half a bin. A length that would leave much of its slot empty is
therefore split into one piece that fills a slot of the next class and a much shorter remainder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from foldsmith.functions.names import quoted
from foldsmith.llm import bpe
from foldsmith.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from foldsmith.llm.frames import count_rows_and_id_frequency, map_batches
from foldsmith.session import ship_package

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
PLACEMENT_SCHEMA = "size_class int, sequence_id bigint, offset bigint"
SEQUENCE_BITS = 24
BUNDLES_PER_SHARD = 16


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs documents into sequences of at most ``capacity`` tokens.

    ``classes`` is the number of size classes and ``slack`` is the maximum padding a piece may cause
    before it is split; ``slack=capacity`` splits only documents longer than a sequence. ``end_id``
    is appended to every document. A shard holds the pieces of about ``shard_documents`` documents
    and has at most a few partially filled sequences.
    """

    capacity: int = 2048
    classes: int = 16
    slack: int = 16
    end_id: int = 1
    shard_documents: int = 1024

    def __post_init__(self):
        if min(self.capacity, self.classes, self.shard_documents) < 1 or self.slack < 0:
            raise ValueError(
                "sizes must be positive and the slack must not be negative"
            )

    def pack(
        self,
        docs: DataFrame,
        vocabulary: bpe.Vocabulary,
        *,
        per_piece: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Tokenize ``docs``, split them into pieces and assign each piece to a sequence.

        Returns one row per piece, with every token in exactly one piece. A row has ``doc_id``, the
        piece's ``start`` and ``length`` within the document's ``doc_tokens``, its packed ``ids``,
        its ``size_class``, a ``sequence_id`` and its ``offset`` in that sequence. ``per_piece`` can
        replace the ids with a smaller payload before the shuffle.

        Null or empty text produces only the end token, and long text fills whole sequences.
        Duplicate rows are all packed, across multiple shards if there are many, and null ids are
        preserved. Ties in length are broken by id and start, so the result doesn't depend on
        partitioning. Other columns are ignored, and empty input produces no pieces.
        """
        doc_id = col(quoted(id_column)).cast("bigint").alias("doc_id")
        texts = docs.select(doc_id, col(quoted(text_column)).alias("text"))
        row_count, max_rows_per_id = count_rows_and_id_frequency(texts, "doc_id")
        return self.place(
            per_piece(self.cut(texts, vocabulary)),
            shards=math.ceil(row_count / self.shard_documents),
            many_equal=max_rows_per_id > self.shard_documents,
        )

    def piece_lengths(self, length: int) -> list[int]:
        """Return the piece lengths for a document of ``length`` tokens."""
        full_sequences, remainder = divmod(length, self.capacity)
        lengths = [self.capacity] * full_sequences
        while remainder:
            size_class = self.capacity // remainder
            fits = (
                size_class >= self.classes
                or self.capacity // size_class - remainder <= self.slack
            )
            lengths.append(remainder if fits else self.capacity // (size_class + 1))
            remainder -= lengths[-1]
        return lengths

    def cut(self, docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
        """Tokenize the ``text`` of each ``doc_id``, append the end token and split into pieces."""
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

        def tokenize_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", bpe.ENCODING_SLICE_BYTES):
                ids, doc_offsets = bpe.codec_of(broadcast_vocab.value).encode(
                    *flatten_bytes(batch["text"])
                )
                ids = np.insert(ids, doc_offsets[1:], self.end_id)
                doc_offsets = doc_offsets + np.arange(len(doc_offsets))
                doc_lengths = np.diff(doc_offsets)
                splits = [
                    self.piece_lengths(doc_length)
                    for doc_length in doc_lengths.tolist()
                ]
                doc_indices = np.repeat(np.arange(len(splits)), list(map(len, splits)))
                lengths = np.concatenate(splits)
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "start": offsets[:-1] - doc_offsets[doc_indices],
                        "length": lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": bpe.pack_token_ids(ids, offsets),
                    }
                )

        return map_batches(
            docs.select("doc_id", "text"), tokenize_and_split, PIECES_SCHEMA
        )

    def place(
        self, pieces: DataFrame, shards: int, many_equal: bool = False
    ) -> DataFrame:
        """Hash-partition pieces into ``shards`` and assign each a sequence and an offset.

        Duplicate pieces hash to the same shard. Set ``many_equal`` to avoid the resulting skew:
        duplicates are then pre-aggregated into salted bundles, which each shard expands again.
        """
        schema = StructType(
            [*pieces.schema.fields, *StructType.fromDDL(PLACEMENT_SCHEMA).fields]
        )
        tie_breakers = [
            (name, "ascending") for name in pieces.columns if name != "length"
        ]

        def pack_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by([("length", "descending"), *tie_breakers])
            if many_equal:
                expanded_indices = np.arange(len(table)).repeat(
                    table["copies"].to_numpy()
                )
                table = table.drop_columns(["copies", "parcel"]).take(expanded_indices)
            lengths = table["length"].to_numpy()
            size_class = np.minimum(self.capacity // lengths, self.classes)
            bins, offsets = self._fill_bins(lengths, size_class)
            sequence_id = table["shard"].to_numpy() << SEQUENCE_BITS | bins
            placement_columns = [size_class.astype(np.int32), sequence_id, offsets]
            return pa.table(
                [*table.drop_columns("shard").columns, *placement_columns], schema.names
            )

        ship_package(pieces.sparkSession)
        if many_equal:
            pieces = _bundle_duplicate_pieces(
                pieces, math.ceil(self.shard_documents / BUNDLES_PER_SHARD)
            )
        shard = pmod(xxhash64(*map(quoted, pieces.columns)), lit(max(shards, 1)))
        return (
            pieces.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(pack_shard, schema)
        )

    def _fill_bins(
        self, lengths: np.ndarray, size_class: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin and offset of each piece in a shard. Input must be sorted longest first."""
        _, class_counts = np.unique(size_class, return_counts=True)
        rank = concat_ranges(0, class_counts)
        in_full_bin = (size_class < self.classes) & (
            rank // size_class < np.repeat(class_counts, class_counts) // size_class
        )
        starts_bin = in_full_bin & (rank % size_class == 0)
        # Pack the leftovers of each class together with the shortest class, using next-fit.
        remaining_capacity = 0
        for piece in np.flatnonzero(~in_full_bin):
            if lengths[piece] > remaining_capacity:
                starts_bin[piece], remaining_capacity = True, self.capacity
            remaining_capacity -= lengths[piece]
        order = np.argsort(~in_full_bin, kind="stable")
        shard_offsets = lengths_to_offsets(lengths[order])[:-1]
        bins = np.empty_like(order)
        offsets = np.empty_like(order)
        bins[order] = np.cumsum(starts_bin[order]) - 1
        offsets[order] = shard_offsets - shard_offsets[starts_bin[order]][bins[order]]
        return bins, offsets

    def sequences(self, placed_pieces: DataFrame, padding_id: int = 0) -> DataFrame:
        """Concatenate placed pieces into padded training sequences.

        Each ``sequence_id`` gets ``capacity`` packed ``ids``, the non-padding token count
        ``n_tokens``, and ``boundaries``, the start offsets of its pieces, for attention masks.
        """
        parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
        grouped = placed_pieces.groupBy("sequence_id").agg(
            parts, F.sum("length").alias("n_tokens")
        )
        ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
        padding = lit(padding_id.to_bytes(bpe.ID_BYTES, "little"))
        return grouped.select(
            "sequence_id",
            rpad(ids, self.capacity * bpe.ID_BYTES, padding).alias("ids"),
            "n_tokens",
            col("parts.offset").alias("boundaries"),
        )


def _bundle_duplicate_pieces(pieces: DataFrame, bundle_size: int) -> DataFrame:
    """Collapse duplicates into rows of up to ``bundle_size`` ``copies``, salted by ``parcel``."""
    counted = pieces.groupBy(*map(quoted, pieces.columns)).agg(
        count("*").alias("copies")
    )
    bundle_starts = sequence(lit(0), col("copies") - 1, lit(bundle_size))
    bundles = counted.withColumn("parcel", explode(bundle_starts))
    return bundles.withColumn(
        "copies", least(col("copies") - col("parcel"), lit(bundle_size))
    )
