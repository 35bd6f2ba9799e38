"""Batch encoding of texts to token IDs using any Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from foldsmith.llm.batches import as_binary, flatten_bytes
from foldsmith.llm.bpe import ID_BYTES, Codec, Vocabulary

# Normalizers and pre-tokenizers for word-level BPE. None looks across whitespace or word boundaries.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer serialized as JSON. Special tokens in the input are encoded as ordinary text.

    If the tokenizer is known to process words independently (``word_by_word``), each distinct word
    is encoded only once, which is several times faster. Otherwise, texts are encoded in full.
    """

    definition: str
    word_by_word: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Load the tokenizer at ``path`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(definition := tokenizer.to_str())
        word_by_word = (
            (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == WORD_PRE_TOKENIZERS
            and all(token["special"] for token in config["added_tokens"])
        )
        return cls(definition, word_by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        codec = _load_codec(self.definition)
        return (
            codec.encode(*flatten_bytes(texts))
            if self.word_by_word
            else codec.whole(texts)
        )


class _PipelineCodec(Codec):
    """A codec that runs each segment through the full tokenizer pipeline."""

    def __init__(self, definition: str):
        super().__init__(Vocabulary(definition))
        self._tokenizer.encode_special_tokens = True

    def _segment_ids(self, segment: bytes) -> bytes:
        """Encode a segment. ASCII-letter words skip preprocessing, which would only lowercase them."""
        if not (word := segment.lstrip()).isalpha():
            return self._text_ids(segment)
        return _pack_ids([token.id for token in self._merge(word.lower().decode())])

    def _text_ids(self, text: bytes) -> bytes:
        decoded = text.decode("utf-8", "replace")
        return _pack_ids(self._tokenizer.encode(decoded, add_special_tokens=False).ids)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._text_ids(text) for text in as_binary(texts).to_pylist()]
        id_bytes, offsets = flatten_bytes(pa.array(encoded, pa.binary()))
        return id_bytes.view("<i4"), offsets // ID_BYTES


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> _PipelineCodec:
    return _PipelineCodec(definition)
