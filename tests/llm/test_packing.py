import random
import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldsmith.llm import jobs
from foldsmith.llm.packing import SEQUENCE_BITS, HarmonicPacker
from foldsmith.sources.tables import create_local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    add_conflicting_columns,
)


def validate_group_lengths(pieces, group_col, position_col):
    """Assert that each group's pieces are contiguous from position 0 and return the total length per group."""
    group_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert (
            piece[position_col] == group_lengths[piece[group_col]] and piece.length > 0
        )
        group_lengths[piece[group_col]] += piece.length
    return group_lengths


@given(
    st.integers(1, 10_000),
    st.integers(1, 3000),
    st.integers(1, 40),
    st.integers(0, 100),
)
def test_piece_lengths_preserve_token_count_and_respect_slack(
    length, capacity, classes, slack
):
    lengths = HarmonicPacker(capacity, classes, slack).piece_lengths(length)
    assert sum(lengths) == length and 0 < min(lengths) <= max(lengths) <= capacity
    for piece_length in lengths:
        size_class = capacity // piece_length
        assert size_class >= classes or capacity // size_class - piece_length <= slack


def test_job_packs_every_token_once_with_little_padding(
    spark, data_dir, texts, vocabulary
):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    assert validate_group_lengths(pieces, "doc_id", "start") == {
        n: len(ids) for n, ids in ids_by_doc.items()
    }
    for piece in pieces:
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{len(piece_ids)}I", *piece_ids)
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
    sequence_lengths = validate_group_lengths(pieces, "sequence_id", "offset").values()
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.97 * 2048 * len(
        sequence_lengths
    )


def test_size_class_bins_hold_fixed_count_regardless_of_partitioning(spark, vocabulary):
    rows = [(n, " ".join(random_words(n, n % 23))) for n in range(600)]
    packer = HarmonicPacker(capacity=96, classes=6, slack=96, shard_documents=300)
    pieces = sorted(packer.pack(make_documents(spark, rows), vocabulary).collect())
    assert pieces == sorted(
        packer.pack(make_documents(spark, rows[::-1], 7), vocabulary).collect()
    )
    assert all(piece.length == piece.doc_tokens for piece in pieces)
    counts = Counter((piece.sequence_id, piece.size_class) for piece in pieces)
    partial_bins = Counter(
        k for (_, k), count in counts.items() if k < 6 and count != k
    )
    assert max(partial_bins.values()) <= 4 and len(counts) > 200


def reference_harmonic_packing(lengths, capacity, classes):
    """Return bins of document IDs, forming full bins per size class and packing the rest with next-fit."""
    longest_first = sorted(lengths, key=lambda doc_id: (-lengths[doc_id], doc_id))
    bins, open_bins = [], defaultdict(list)
    for doc_id in longest_first:
        size_class = capacity // lengths[doc_id]
        open_bins[size_class].append(doc_id)
        if len(open_bins[size_class]) == size_class < classes:
            bins.append(open_bins.pop(size_class))
    unplaced_ids = {doc_id for doc_ids in open_bins.values() for doc_id in doc_ids}
    remaining_capacity = 0
    for doc_id in filter(unplaced_ids.__contains__, longest_first):
        if lengths[doc_id] > remaining_capacity:
            bins.append([])
            remaining_capacity = capacity
        bins[-1].append(doc_id)
        remaining_capacity -= lengths[doc_id]
    return sorted(bins)


def test_placement_matches_reference_harmonic_packing(spark):
    rng, bins = random.Random(0), defaultdict(list)
    lengths = {
        doc_id: rng.randint(1, rng.choice([12, 40, 96])) for doc_id in range(1000)
    }
    pieces_df = create_local_frame(
        spark, lengths.items(), "doc_id bigint, length bigint"
    )
    placed_df = HarmonicPacker(capacity=96, classes=8).place(pieces_df, shards=1)
    for piece in placed_df.orderBy("offset").collect():
        bins[piece.sequence_id].append(piece.doc_id)
    assert sorted(bins.values()) == reference_harmonic_packing(lengths, 96, 8)


def test_heavily_duplicated_row_is_distributed_across_shards(spark, vocabulary):
    rows = [(7, "the same row")] * 1001 + [(n, f"row {n}") for n in range(10, 1010)]
    packer = HarmonicPacker(capacity=64, shard_documents=100)
    pieces = packer.pack(make_documents(spark, rows), vocabulary).collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(n for n, _ in rows)
    assert max(validate_group_lengths(pieces, "sequence_id", "offset").values()) <= 64
    assert (
        max(Counter(piece.sequence_id >> SEQUENCE_BITS for piece in pieces).values())
        <= 200
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (None, "nameless"),
    ]
    rows.append((60, "z " * 50_000))
    docs = add_conflicting_columns(
        make_documents(spark, rows), "ids", "shard", "length", "start"
    )
    packer = HarmonicPacker(capacity=128)
    packed_df = packer.pack(docs, vocabulary)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packer.sequences(packed_df, padding_id=7).collect()
    }
    assert validate_group_lengths(pieces, "sequence_id", "offset") == {
        n: s.n_tokens for n, s in sequences.items()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset in sequence.boundaries
        assert sequence.ids[4 * sequence.n_tokens :] == b"\7\0\0\0" * (
            128 - sequence.n_tokens
        )
    assert [piece.ids for piece in pieces if piece.doc_id in (0, 1)] == [
        b"\1\0\0\0"
    ] * 2
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        n for n, _ in rows
    )
    assert packer.pack(make_documents(spark, []), vocabulary).collect() == []
