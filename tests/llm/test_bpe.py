import base64
import hashlib
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from foldsmith.llm import bpe, jobs
from foldsmith.sources.tables import create_local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    add_conflicting_columns,
)

ALPHABET = [
    *"ab sS't1.,!\n\t\r",
    *"é日😀\u00a0\u2003\u3000\x85\x1c\u0301",
    "  ",
    "'ll",
    " the",
]


def reference_encoder(name):
    lines = Path(jobs.tokenizer_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def random_strings(count):
    rng = random.Random(1)
    return ["".join(rng.choices(ALPHABET, k=rng.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_rank_file_encoding_matches_tiktoken_and_round_trips(spark, name):
    texts = [*EDGE_CASE_TEXTS, "long text, " * 300_000, *random_strings(3000)]
    vocabulary = bpe.Vocabulary.from_rank_file(jobs.tokenizer_path(name))
    tokens_df = bpe.encode(make_documents(spark, enumerate(texts)), vocabulary)
    rows = collect_by_id(
        bpe.decode(tokens_df.withColumn("listed", tokens_df.ids), vocabulary)
    )
    reference_encode = reference_encoder(name)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].listed == reference_encode(text or "")
        assert rows[doc_id].text == (text or "")


def test_token_ids_and_offsets_match_hf_tokenizer(spark, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    texts = EDGE_CASE_TEXTS + random_strings(1000)
    rows = collect_by_id(
        bpe.encode(make_documents(spark, enumerate(texts)), vocabulary, offsets=True)
    )
    for doc_id, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        assert rows[doc_id].ids == expected.ids
        assert list(zip(rows[doc_id].starts, rows[doc_id].stops)) == expected.offsets


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary
):
    ids = Tokenizer.from_str(vocabulary.definition).encode("a😀").ids
    id_lists = [ids, ids[:-1], [ids[0], 10**6, -5, None], [], None, [50256]]
    tokens_df = create_local_frame(
        spark, enumerate(id_lists), "doc_id int, ids array<int>"
    )
    rows = collect_by_id(bpe.decode(tokens_df, vocabulary))
    expected = ["a😀", "a�", "a" + "�" * 3, "", "", "<|endoftext|>"]
    assert [rows[n].text for n in range(6)] == expected
    assert "a😀".encode().startswith(rows[1].decoded) and len(rows[1].decoded) > 1


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, vocabulary
):
    docs_df = add_conflicting_columns(
        make_documents(spark, [(1, "a"), (1, "a"), (None, "a")]), "IDS", "source", "a.b"
    )
    tokens_df = bpe.encode(docs_df, vocabulary)
    assert tokens_df.columns == ["doc_id", "source", "a.b", "ids", "n_tokens"]
    assert [tuple(row)[1:] for row in tokens_df.collect()] == [
        ("source", "a.b", [64], 1)
    ] * 3
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_tokenizer_file(jobs.tokenizer_path("word_bpe_49k.json"))


def test_round_trip_job_hashes_every_document(spark, data_dir, texts):
    rows = collect_by_id(jobs.token_round_trip(spark, data_dir))
    reference_encode = reference_encoder(jobs.RANK_FILE)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = reference_encode(text or "")
        assert tuple(rows[doc_id])[1:] == (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
            len(text or ""),
        )
