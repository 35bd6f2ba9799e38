"""Byte-level byte-pair encoding and decoding with the ``tokenizers`` library.

The library's BPE model operates on characters, so each byte is mapped to one printable character.
Each Arrow batch is split into segments at guaranteed boundaries of the split pattern, and the
segments are deduplicated before tokenization. Decoding applies the inverse mapping and concatenates
the token bytes before reading them as UTF-8, so characters that span tokens are preserved.
"""

from __future__ import annotations

import base64
import json
import struct
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE

from foldsmith.llm.batches import (
    build_binary_array,
    build_list_array,
    flatten_bytes,
    is_space,
    lengths_to_offsets,
)
from foldsmith.llm.frames import convert_column

# Pre-tokenization pattern for byte-level BPE; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Non-ASCII whitespace code points.
UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Bytes that map to themselves. All others map to consecutive code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

BYTE_TO_CHARACTER = {byte: byte for byte in PRINTABLE_BYTES} | {
    byte: 256 + position
    for position, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:]) for code in UNICODE_SPACES
]

ID_BYTES = 4
SEGMENT_CACHE_SIZE = 400_000
ENCODING_SLICE_BYTES = 1 << 21


def to_characters(data: bytes) -> str:
    """Map each byte to the printable character that represents it."""
    return data.decode("latin-1").translate(BYTE_TO_CHARACTER)


def to_bytes(token: str) -> bytes:
    """Convert a token back to bytes; the inverse of :func:`to_characters`."""
    return token.translate(CHARACTER_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model, serialized in the ``tokenizers`` JSON format."""

    definition: str

    @classmethod
    def from_tokenizer_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` file, which must define a plain byte-level BPE tokenizer."""
        definition = Tokenizer.from_file(path).to_str()
        config = json.loads(definition)
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        is_plain_byte_level = (
            expected.items() <= (config["pre_tokenizer"] or {}).items()
        )
        if (
            config["normalizer"]
            or config["model"]["type"] != "BPE"
            or not is_plain_byte_level
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(definition)

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a ``tiktoken`` rank file, which has one base64 token and its rank per line."""
        with open(path, "rb") as rank_file:
            fields = [line.split() for line in rank_file if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
        last_merges = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            tuple(map(to_characters, pair)) for pair in last_merges if len(pair) == 2
        ]
        token_to_id = {to_characters(token): rank for token, rank in ranks.items()}
        return cls(Tokenizer(BPE(token_to_id, merges, ignore_merges=True)).to_str())


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the pair that lowest-rank merging joins into ``token``; more parts if unreachable."""
    parts = [token[position : position + 1] for position in range(len(token))]
    while len(parts) > 2:
        pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        candidates = [
            (ranks[pair], position, pair) for position, pair in pairs if pair in ranks
        ]
        if not candidates:
            break
        _, position, pair = min(candidates)
        parts[position : position + 2] = [pair]
    return parts


def pack_token_ids(ids: np.ndarray, id_offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the ids between each pair of consecutive ``id_offsets`` into one binary value."""
    return build_binary_array(ids.view(np.uint8), id_offsets * ID_BYTES)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    offsets: bool = False,
    packed: bool = False,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with its token ``ids`` and the token count ``n_tokens``.

    ``packed`` returns the ids as little-endian unsigned 32-bit integers in one binary value instead
    of an array. ``offsets`` adds ``starts`` and ``stops``, each token's half-open range of code
    points; a token containing part of a character spans the whole character. ``round_trip`` adds
    the ``decoded`` bytes, as :func:`decode` would but without a second Python worker per task.

    Null and empty texts produce no tokens, long texts are not truncated, and special token strings
    are encoded as ordinary text. Rows are processed independently, so duplicates and null ids are
    preserved. Input columns with the same name as an output column are overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        codec = codec_of(broadcast_vocab.value)
        data, text_offsets = flatten_bytes(texts)
        ids, id_offsets = codec.encode(data, text_offsets)
        ids_array = (
            pack_token_ids(ids, id_offsets)
            if packed
            else build_list_array(ids, id_offsets)
        )
        spans = (
            codec.character_spans(data, text_offsets, ids, id_offsets)
            if offsets
            else ()
        )
        columns = [
            ids_array,
            pa.array(np.diff(id_offsets)),
            *(build_list_array(bounds, id_offsets) for bounds in spans),
        ]
        return [*columns, codec.decode(ids, id_offsets)] if round_trip else columns

    output_ddl = f"ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    output_ddl += ", starts array<int>, stops array<int>" if offsets else ""
    output_ddl += ", decoded binary" if round_trip else ""
    return convert_column(
        docs, text_column, encode_batch, output_ddl, ENCODING_SLICE_BYTES
    )


def decode(
    tokens: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "ids"
) -> DataFrame:
    """Replace the ids column (array or packed) with the exact ``decoded`` bytes and their ``text``.

    A truncated UTF-8 character becomes U+FFFD in ``text``. A null or unknown id becomes U+FFFD in
    both columns. A null or empty list decodes to an empty string.
    """
    broadcast_vocab = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids_array: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(ids_array.type):
            ids = ids_array.flatten().fill_null(-1).to_numpy()
            id_offsets = lengths_to_offsets(
                pc.list_value_length(ids_array).fill_null(0).to_numpy()
            )
        else:
            data, byte_offsets = flatten_bytes(ids_array)
            ids = data.view("<i4")
            id_offsets = byte_offsets // ID_BYTES
        return [codec_of(broadcast_vocab.value).decode(ids, id_offsets)]

    decoded_df = convert_column(
        tokens, ids_column, decode_batch, "decoded binary"
    ).drop("text")
    return decoded_df.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a split pattern match ends regardless of context.

    These are the end of a text, the start of a whitespace run, and the transition from an ASCII
    letter to an ASCII non-letter.
    """
    space_mask = is_space(data)
    letter_mask = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    boundary_mask = np.zeros(len(data) + 1, bool)
    boundary_mask[1:-1] = (space_mask[1:] & ~space_mask[:-1]) | (
        letter_mask[:-1] & ~letter_mask[1:] & (data[1:] < 128)
    )
    after_multibyte = np.flatnonzero(boundary_mask[2:] & (data[1:] >= 128)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int64) << 8 | data[after_multibyte - 1]
    )
    boundary_mask[after_multibyte[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)]] = False
    boundary_mask[text_offsets] = True
    return np.flatnonzero(boundary_mask)


class Codec:
    """Encoder and decoder for a vocabulary, local to one Python worker."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._merge = self._tokenizer.model.tokenize
        self._cached_ids = lru_cache(SEGMENT_CACHE_SIZE)(self._segment_ids)

    def _segment_ids(self, segment: bytes) -> bytes:
        if segment.removeprefix(b" ").isalpha():
            pieces = [segment]
        else:
            matches = self._split(segment.decode("utf-8", "surrogateescape"))
            pieces = [match.encode("utf-8", "surrogateescape") for match in matches]
        ids = [
            token.id for piece in pieces for token in self._merge(to_characters(piece))
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        """Lookup table from token id to bytes, with a final entry for unknown ids."""
        token_to_id = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        table = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            table[token_id] = (
                token.encode() if token_id in added_tokens else to_bytes(token)
            )
        return pa.array(table, pa.binary())

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        boundaries = _segment_offsets(data, text_offsets)
        segments = build_binary_array(data, boundaries).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self._cached_ids, distinct_segments)), pa.binary())
        id_bytes, byte_offsets = flatten_bytes(encoded.take(segments.indices))
        return (
            id_bytes.view("<i4"),
            byte_offsets[np.searchsorted(boundaries, text_offsets)] // ID_BYTES,
        )

    def character_spans(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        ids: np.ndarray,
        id_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and stop offsets within its text, in code points."""
        token_offsets = lengths_to_offsets(
            pc.binary_length(self._token_bytes).to_numpy()[ids]
        )
        char_counts = np.zeros(len(data) + 1, np.int32)
        np.cumsum((data & 0xC0) != 0x80, dtype=np.int32, out=char_counts[1:])
        text_starts = np.repeat(char_counts[text_offsets[:-1]], np.diff(id_offsets))
        return (
            char_counts[token_offsets[:-1] + 1] - 1 - text_starts,
            char_counts[token_offsets[1:]] - text_starts,
        )

    def decode(self, ids: np.ndarray, id_offsets: np.ndarray) -> pa.BinaryArray:
        """Decode ``ids`` to one binary value per text, as delimited by ``id_offsets``."""
        unknown_id = len(self._token_bytes) - 1
        tokens = self._token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, token_offsets = flatten_bytes(tokens)
        return build_binary_array(data, token_offsets[id_offsets])


@lru_cache(maxsize=1)
def codec_of(vocabulary: Vocabulary) -> Codec:
    """Return this worker's cached codec, so that its segment cache is reused across tasks."""
    return Codec(vocabulary)
