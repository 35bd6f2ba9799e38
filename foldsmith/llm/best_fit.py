"""Best-fit packing of whole documents into training sequences, with certified lower bounds.

Only documents longer than a sequence are split (Ding et al., 2024). Pieces are hashed into
partitions of bounded size, and each partition is packed with best-fit decreasing. A lower bound
from dual feasible functions then either proves the partition's sequence count optimal or shows a
gap. In each exchange round, partitions with a gap reshuffle all their underfilled sequences, while
optimal ones contribute only their least full sequence. The new partitions rerun best-fit decreasing
and keep the result only if it uses fewer sequences, so an exchange never increases the count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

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
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from foldsmith.functions.names import quoted
from foldsmith.llm import bpe
from foldsmith.llm.batches import lengths_to_offsets, concat_ranges, slice_batches
from foldsmith.llm.bin_packing import (
    best_fit_decreasing,
    histogram_lower_bound,
    lower_bound,
)
from foldsmith.llm.frames import map_batches, stored
from foldsmith.llm.tokenizing import TokenizerFile
from foldsmith.operators.joins import lookup_join

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Bit widths within a sequence id, which packs the partition, exchange round and local bin index.
EXCHANGE_BITS, SEQUENCE_BITS = 6, 24
_CERTIFICATE_SCHEMA = (
    "_offered boolean, _sequences bigint, _bound bigint, _saved bigint"
)


class PackingResult(NamedTuple):
    """The placed ``pieces``, and ``certificates`` with one row per partition and exchange round.

    A certificate has the ``exchange`` round (0 for the initial packing), the ``partition``, the
    number of ``sequences`` it uses, their ``lower_bound`` and how many the round ``saved``.
    """

    pieces: DataFrame
    certificates: DataFrame


class PackingCertificate(NamedTuple):
    """A packing's total ``sequences`` and ``padding``, and a ``lower_bound`` for any packing."""

    sequences: int
    lower_bound: int
    padding: int


@dataclass(frozen=True)
class BestFitPacker:
    """Packs documents, each terminated by ``end_id``, into sequences of at most ``capacity`` tokens.

    A partition holds about ``partition_pieces`` pieces. Exchange rounds continue while they reduce
    the sequence count, up to a maximum of ``exchanges``.
    """

    capacity: int = 2048
    end_id: int = 0
    partition_pieces: int = 16_384
    exchanges: int = 8

    def __post_init__(self):
        if self.capacity < 1 or not 1 <= self.partition_pieces <= 2 ** (
            SEQUENCE_BITS - 2
        ):
            raise ValueError(
                "sizes must be positive, and a partition has 2**22 pieces at most"
            )
        if not 0 <= self.exchanges < 2**EXCHANGE_BITS:
            raise ValueError(f"there can be 0 to {2**EXCHANGE_BITS - 1} exchanges")

    def pack(
        self,
        docs_df: DataFrame,
        tokenizer: TokenizerFile,
        *,
        per_piece: Callable[[DataFrame], DataFrame] = lambda df: df,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> PackingResult:
        """Tokenize, split and pack documents into one row per piece, covering each token once.

        A piece has a ``doc_id``, a zero-based ``piece`` index, its ``start`` and ``length`` within
        the document's tokens, its packed ``ids``, a ``sequence_id`` and its ``offset`` in that
        sequence. ``per_piece`` can replace the token ids with something smaller before the shuffle.

        A null or empty text yields only the end token, and a long text fills whole sequences. Null
        ids are preserved. Duplicate rows are all packed, and are spread across partitions to avoid
        skew. Ties in length are broken by id and piece, so with unique ids the result doesn't
        depend on input partitioning. Other columns are ignored regardless of name, and empty input
        produces no pieces.
        """
        doc_id = col(quoted(id_column)).cast("bigint").alias("doc_id")
        texts_df = docs_df.select(
            doc_id, col(quoted(text_column)).cast("string").alias("text")
        )
        duplicate_ids_df = (
            texts_df.groupBy("doc_id").agg(count("*").alias("_rows")).where("_rows > 1")
        )
        pieces_df = lookup_join(
            per_piece(self.cut(texts_df, tokenizer)),
            duplicate_ids_df,
            ["doc_id"],
            "left",
        )
        needs_salt = expr("doc_id IS NULL OR _rows IS NOT NULL")
        salt = when(needs_salt, monotonically_increasing_id())
        return self.place(pieces_df.withColumn("_copy", salt).drop("_rows"))

    def cut(self, docs_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
        """Tokenize each ``text``, append the end token and split it every ``capacity`` tokens."""
        broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

        def split_into_pieces(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", bpe.ENCODING_SLICE_BYTES):
                token_ids, doc_offsets = broadcast_tokenizer.value.encode(batch["text"])
                token_ids = np.insert(token_ids, doc_offsets[1:], self.end_id)
                doc_lengths = np.diff(doc_offsets) + 1
                piece_counts = -(-doc_lengths // self.capacity)
                row_indices = np.arange(len(batch)).repeat(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    doc_lengths[row_indices] - piece_indices * self.capacity,
                    self.capacity,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * self.capacity,
                        "length": lengths,
                        "ids": bpe.pack_token_ids(
                            token_ids, lengths_to_offsets(lengths)
                        ),
                    }
                )

        return map_batches(
            docs_df.select("doc_id", "text"), split_into_pieces, PIECES_SCHEMA
        )

    def place(self, pieces_df: DataFrame) -> PackingResult:
        """Assign each piece a sequence and an offset. ``length`` must be from 1 to ``capacity``.

        Pieces are partitioned by a hash of their columns. The optional ``_copy`` column is a salt
        that distinguishes duplicates.
        """
        initial_placement = {
            "sequence_id": xxhash64(*map(quoted, pieces_df.columns)),
            "offset": lit(0),
        }
        initial_placement = {
            name: column.cast("bigint") for name, column in initial_placement.items()
        }
        pending_df = stored(
            pieces_df.withColumns(initial_placement).drop("_copy"), "pieces"
        )
        n_pending = pending_df.count()
        finalised_dfs = []
        certificate_dfs = []
        for exchange in range(self.exchanges + 1):
            n_partitions = max(math.ceil(n_pending / self.partition_pieces), 1)
            packed_df = stored(
                self._exchanged(pending_df, exchange, n_partitions), "packed"
            )
            finalised_dfs.append(
                packed_df.where("NOT _offered").select(pending_df.columns)
            )
            certificate_dfs.append(_extract_certificates(packed_df, exchange))
            pending_df = packed_df.where("_offered").select(pending_df.columns)
            if n_partitions == 1:
                break
            n_pending, n_saved = packed_df.agg(
                count_if("_offered"), F.sum("_saved")
            ).first()
            if not (n_pending and n_saved):
                break
        placed_df = reduce(DataFrame.union, finalised_dfs, pending_df)
        return PackingResult(placed_df, reduce(DataFrame.union, certificate_dfs))

    def withdraw(self, placed_df: DataFrame, deletes_df: DataFrame) -> PackingResult:
        """Delete the pieces whose ``doc_id`` is in ``deletes_df`` and repack the affected sequences.

        Repacked sequences get ids above all existing ones, and the certificates cover only them.
        All other sequences keep their id and content, so training rows built from them stay valid.
        Null, unknown and duplicate ids are harmless, and other columns of ``deletes_df`` are
        ignored. ``placed_df`` is scanned several times, so it should be materialised.
        """
        deleted_ids_df = deletes_df.select(
            "doc_id", lit(True).alias("_gone")
        ).distinct()
        flagged_df = lookup_join(placed_df, deleted_ids_df, ["doc_id"], "left")
        affected_df = flagged_df.where("_gone").select(
            "sequence_id", lit(True).alias("_opened")
        )
        flagged_df = lookup_join(
            flagged_df, affected_df.distinct(), ["sequence_id"], "left"
        )
        to_repack_df = flagged_df.where("_opened AND _gone IS NULL").select(
            *map(quoted, placed_df.columns)
        )
        placement_columns = ("sequence_id", "offset")
        repacked = self.place(
            to_repack_df.withColumn("_copy", xxhash64(*placement_columns)).drop(
                *placement_columns
            )
        )
        (max_sequence_id,) = placed_df.agg(F.max("sequence_id")).first()
        renumbered_df = repacked.pieces.withColumn(
            "sequence_id", col("sequence_id") + (max_sequence_id or 0) + 1
        )
        unchanged_df = flagged_df.where("_opened IS NULL").select(
            *map(quoted, placed_df.columns)
        )
        return repacked._replace(pieces=unchanged_df.unionByName(renumbered_df))

    def certify(self, placed_df: DataFrame) -> PackingCertificate:
        """Compare a packing's sequence count with a lower bound for the whole corpus.

        Per-partition bounds can't be summed into this one, since pieces from different partitions
        could share a sequence. It needs only a length histogram, so one row per length is
        collected. Empty input returns zeros.
        """
        histogram = np.zeros(self.capacity + 1, np.int64)
        n_sequences = 0
        counts_df = placed_df.groupBy("length").agg(
            count("*"), count_if(col("offset") == 0)
        )
        for length, n_pieces, n_sequence_starts in counts_df.collect():
            histogram[length], n_sequences = n_pieces, n_sequences + n_sequence_starts
        n_tokens = int(histogram @ np.arange(len(histogram)))
        return PackingCertificate(
            n_sequences,
            histogram_lower_bound(histogram),
            n_sequences * self.capacity - n_tokens,
        )

    def sequences(self, placed_df: DataFrame, padding_id: int = 0) -> DataFrame:
        """Concatenate placed pieces into training rows. Each group holds at most one sequence.

        Each ``sequence_id`` gets ``capacity`` packed ``ids`` and ``n_tokens``, the number of
        non-padding tokens. ``pieces`` lists, in order, each piece's ``offset`` and ``length`` for
        attention masks, and its ``doc_id`` and ``start`` for lineage back to the source text.
        """
        source = struct("offset", "length", "doc_id", "start").alias("source")
        parts = sort_array(collect_list(struct(source, "ids"))).alias("parts")
        grouped_df = placed_df.groupBy("sequence_id").agg(
            parts, F.sum("length").alias("n_tokens")
        )
        token_ids = aggregate(
            "parts.ids", lit(b""), lambda acc, part: concat(acc, part)
        )
        padding = lit(padding_id.to_bytes(bpe.ID_BYTES, "little"))
        padded_ids = rpad(token_ids, self.capacity * bpe.ID_BYTES, padding).alias("ids")
        return grouped_df.select(
            "sequence_id", padded_ids, "n_tokens", expr("parts.source AS pieces")
        )

    def _exchanged(
        self, pending_df: DataFrame, exchange: int, n_partitions: int
    ) -> DataFrame:
        """Hash-partition pieces by ``sequence_id`` and repack each partition."""
        schema = StructType(
            [*pending_df.schema.fields, *StructType.fromDDL(_CERTIFICATE_SCHEMA).fields]
        )
        partition_id = pmod(xxhash64("sequence_id"), lit(n_partitions)).cast("int")
        keyed_df = pending_df.withColumn("_partition", partition_id)
        groups = keyed_df.repartitionById(n_partitions, "_partition").groupBy(
            "_partition"
        )
        return groups.applyInArrow(
            lambda pieces: self._repacked(pieces, exchange), schema
        )

    def _repacked(self, pieces: pa.Table, exchange: int) -> pa.Table:
        """Repack one partition's pieces and attach its certificate to the first row."""
        partition_id = pieces["_partition"][0].as_py()
        pieces = pieces.sort_by([(name, "ascending") for name in pieces.column_names])
        lengths = pieces["length"].to_numpy()
        offsets = pieces["offset"].to_numpy()
        bins = np.arange(len(pieces))
        if exchange:
            _, bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)
        n_initial_bins = bins.max() + 1
        bound = lower_bound(lengths, self.capacity)
        if n_initial_bins > bound:
            candidate = best_fit_decreasing(lengths, self.capacity)
            bins, offsets = min(
                (bins, offsets), candidate, key=lambda packing: packing[0].max()
            )
        loads = np.bincount(bins, lengths)
        exchange_mask = loads < self.capacity
        if len(loads) == bound:
            exchange_mask &= np.arange(len(loads)) == loads.argmin()
        new_columns = {
            "sequence_id": (partition_id << EXCHANGE_BITS | exchange) << SEQUENCE_BITS
            | bins,
            "offset": offsets,
            "_offered": exchange_mask[bins],
        }
        certificate = {
            "_sequences": len(loads),
            "_bound": bound,
            "_saved": n_initial_bins - len(loads),
        }
        for name, value in certificate.items():
            new_columns[name] = pa.array(
                np.full(len(bins), value), mask=np.arange(len(bins)) > 0
            )
        passthrough = pieces.drop_columns(["sequence_id", "offset", "_partition"])
        return pa.table(
            [*passthrough.columns, *new_columns.values()],
            [*passthrough.column_names, *new_columns],
        )


def _extract_certificates(packed_df: DataFrame, exchange: int) -> DataFrame:
    return packed_df.where("_bound IS NOT NULL").selectExpr(
        f"{exchange} AS exchange",
        f"shiftright(sequence_id, {EXCHANGE_BITS + SEQUENCE_BITS}) AS partition",
        "_sequences AS sequences",
        "_bound AS lower_bound",
        f"if({exchange} = 0, NULL, _saved) AS saved",
    )
