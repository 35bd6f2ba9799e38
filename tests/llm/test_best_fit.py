import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldsmith.llm import jobs
from foldsmith.llm.best_fit import BestFitPacker
from foldsmith.llm.bin_packing import best_fit_decreasing, lower_bound
from foldsmith.llm.tokenizing import TokenizerFile
from foldsmith.sources.tables import create_local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, add_conflicting_columns
from tests.support import to_sorted_rows

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@cache
def tokenizers(name=jobs.WORD_TOKENIZER_FILE):
    hf_tokenizer = Tokenizer.from_file(jobs.tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return TokenizerFile.read(jobs.tokenizer_path(name)), hf_tokenizer


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = tokenizers()[1].encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk_ids), np.array(
                chunk_ids, "<u4"
            ).tobytes()


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {tuple(sorted([*loads, first]))} | {
        tuple(sorted([*loads[:i], load + first, *loads[i + 1 :]]))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def validate_sequence_lengths(placements, capacity):
    """Assert that no sequence has gaps or exceeds ``capacity``, and return the sorted token counts."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert all(load <= capacity for load in loads.values())
    return sorted(loads.values())


def places(rows):
    return [(row.sequence_id, row.offset, row.length) for row in rows]


@deterministic_settings
@given(st.lists(st.integers(1, 24), max_size=80))
def test_best_fit_decreasing_matches_reference(lengths):
    bins, offsets = best_fit_decreasing(np.array(lengths, int), 24)
    assert validate_sequence_lengths(
        zip(bins, offsets, lengths), 24
    ) == reference_best_fit(lengths, 24)


@deterministic_settings
@given(st.lists(st.integers(1, 23), max_size=8), st.integers(23, 30))
def test_lower_bound_is_between_trivial_bound_and_optimum(lengths, capacity):
    bound = lower_bound(np.array(lengths, int), capacity)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bound
        <= optimal_bin_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    "lengths, bins",
    [([51] * 10, 10), ([34] * 10, 5), ([26] * 12, 4), ([80] * 6 + [25] * 8, 8)],
)
def test_dual_feasible_functions_tighten_trivial_bound(lengths, bins):
    assert (
        lower_bound(np.array(lengths), 100)
        == bins
        == len(reference_best_fit(lengths, 100))
    )
    assert sum(lengths) / 100 <= bins - 0.8


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER_FILE, jobs.TOKENIZER_FILE])
@deterministic_settings
@given(st.lists(st.text("aeSΣİ'sl1 \n\x1c\x85 ̸́<=.é日") | st.text(), max_size=5))
def test_token_ids_match_hf_tokenizer(name, texts):
    tokenizer, hf_tokenizer = tokenizers(name)
    assert tokenizer.word_by_word == (name == jobs.WORD_TOKENIZER_FILE)
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_packs_edge_case_and_duplicate_rows_across_partitions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
        *[(77, "much repeated")] * 600,
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, rows), "length", "piece", "sequence_id", "_copy"
    )
    packer = BestFitPacker(capacity=32, partition_pieces=100)
    packing = packer.pack(docs_df, tokenizers()[0])
    actual = packing.pieces.collect()
    assert Counter(tuple(row[:5]) for row in actual) == Counter(
        reference_chunks(rows, 32)
    )
    loads = validate_sequence_lengths(places(actual), 32)
    initial_counts = [
        row.sequences for row in packing.certificates.where("exchange = 0").collect()
    ]
    assert len(initial_counts) >= 7 and max(initial_counts) < len(loads) / 3
    assert packer.pack(docs_df.limit(0), tokenizers()[0]).pieces.collect() == []


def test_exchanges_reduce_sequence_count_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(0).integers(10, 80, 3000).tolist()
    chunks_df = create_local_frame(
        spark, enumerate(lengths), "doc_id bigint, length bigint"
    )
    packer = BestFitPacker(capacity=100, partition_pieces=60, exchanges=3)
    packing = packer.place(chunks_df)
    certificates = packing.certificates.toPandas()
    initial_round = certificates[certificates.exchange == 0]
    assert (certificates.lower_bound <= certificates.sequences).all()
    assert 0 < np.mean(initial_round.lower_bound == initial_round.sequences) < 1
    num_sequences = len(
        validate_sequence_lengths(places(packing.pieces.collect()), 100)
    )
    assert num_sequences == initial_round.sequences.sum() - certificates.saved.sum()
    assert certificates.saved.sum() >= 10
    assert to_sorted_rows(
        packer.place(chunks_df.repartition(7)).pieces
    ) == to_sorted_rows(packing.pieces)


def test_job_packs_all_tokens_near_optimally(spark, data_dir, texts):
    actual = jobs.best_fit_pieces(spark, data_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(texts.items(), 2048)
    ]
    assert sorted(tuple(row[:5]) for row in actual) == sorted(expected)
    loads = validate_sequence_lengths(places(actual), 2048)
    assert len(loads) <= 1.002 * sum(loads) / 2048 + 1


def test_sequences_contain_all_chunks_and_match_certificate(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "long " * 70),
        *[(4, "repeated row")] * 3,
    ]
    packer = BestFitPacker(capacity=16)
    packed_df = packer.pack(make_documents(spark, rows), tokenizers()[0]).pieces
    sequences = packer.sequences(packed_df, padding_id=7).collect()
    recovered = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert ids[sequence.n_tokens :].tolist() == [7] * (16 - sequence.n_tokens)
        for offset, length, doc_id, start in sequence.pieces:
            chunk_bytes = ids[offset : offset + length].tobytes()
            recovered[doc_id, start // 16, start, length, chunk_bytes] += 1
    assert recovered == Counter(reference_chunks(rows, 16))
    lengths = np.array([chunk[3] for chunk in recovered.elements()])
    padding = 16 * len(sequences) - lengths.sum()
    assert packer.certify(packed_df) == (
        len(sequences),
        lower_bound(lengths, 16),
        padding,
    )
    assert packer.certify(packed_df.limit(0)) == (0, 0, 0)
    assert packer.sequences(packed_df.limit(0)).collect() == []


@pytest.mark.parametrize("gone", [[*range(0, 200, 9), 9, None, 999], []])
def test_removing_documents_repacks_only_affected_sequences(spark, gone):
    def group_by_sequence(rows):
        grouped = defaultdict(list)
        for doc_id, length, sequence_id, offset in sorted(
            rows, key=lambda row: row[2:]
        ):
            assert (
                offset == sum(size for _, size in grouped[sequence_id]) <= 64 - length
            )
            grouped[sequence_id].append((doc_id, length))
        return grouped

    rows = [
        *enumerate(np.random.default_rng(1).integers(1, 50, 200).tolist()),
        *[(5, 7)] * 20,
    ]
    packer = BestFitPacker(capacity=64)
    packed_df = packer.place(
        create_local_frame(spark, rows, "doc_id bigint, length bigint")
    ).pieces
    removed_df = create_local_frame(
        spark, [(doc_id,) for doc_id in gone], "doc_id bigint"
    )
    updated_df = packer.withdraw(
        packed_df, add_conflicting_columns(removed_df, "length", "_gone")
    ).pieces
    before = group_by_sequence(to_sorted_rows(packed_df))
    after = group_by_sequence(to_sorted_rows(updated_df))
    unaffected = {
        n: chunks
        for n, chunks in before.items()
        if not any(doc_id in gone for doc_id, _ in chunks)
    }
    assert {n: chunks for n, chunks in after.items() if n <= max(before)} == unaffected
    to_repack = [
        chunk
        for n in before.keys() - unaffected
        for chunk in before[n]
        if chunk[0] not in gone
    ]
    repacked = [after[n] for n in after.keys() - unaffected]
    assert sorted(sum(repacked, [])) == sorted(to_repack)
    loads = sorted(sum(length for _, length in chunks) for chunks in repacked)
    assert loads == reference_best_fit([length for _, length in to_repack], 64)
