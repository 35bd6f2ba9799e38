"""Text scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

The model is a trie of byte contexts, stored as tables. A byte is coded in the longest context in
which it was observed. Each longer context incurs an escape, whose count is the number of distinct
bytes in that context (method C), and those bytes are excluded from the next shorter context. Below
the empty context, the model backs off to a uniform distribution over the remaining bytes.

The bytes observed in a context are a subset of those in the next shorter one, so exclusion only
rescales the shorter context. That factor is included in the escape probability, so a byte's code
length can be computed with a few joins.

Neither the trie nor the vocabulary is collected or broadcast. Documents are hash-partitioned into
blocks; each block looks up its distinct n-grams and words with a join and sums the results per
document. A smoothed word unigram model is trained and scored alongside as a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log10,
    max_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from foldsmith.functions.names import quoted
from foldsmith.llm.batches import (
    GOLDEN_GAMMA,
    WordBatch,
    as_binary,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    slice_batches,
)
from foldsmith.llm.frames import (
    Corpus,
    count_rows_and_id_frequency,
    map_batches,
    stored,
)
from foldsmith.sources.tables import create_local_frame

# Start-of-text padding and end-of-text symbol. Neither byte occurs in valid UTF-8.
BEFORE_TEXT, END_OF_TEXT = b"\xff", b"\xfe"
ALPHABET_SIZE = 256
MAX_CONTEXT_LENGTH = 6
END_TOKEN = 0
WORD_SMOOTHING = 0.5
GRAM, WORD = 0, 1
BLOCK_BYTES = 32 << 20
MAX_BUFFERED_KEYS = 1 << 20
MAX_DUPLICATES_PER_BLOCK = 64
SCORES_SCHEMA = (
    "n_bytes bigint, score double, n_tokens bigint, n_known bigint, base_score double"
)
MODEL_TABLES = ("symbols", "escapes", "words")
SUMMARY_SCHEMA = "order int, n_tokens bigint, n_distinct bigint"

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A trained PPM language model over ASCII-lowercased text.

    ``symbols`` holds the ``log_probability`` of each observed ``gram``: a context of ``depth``
    bytes plus the next byte, packed into a big-endian integer. ``escapes`` holds the ``log_escape``
    of each ``context``. ``words`` holds the ``count`` for each word's 64-bit ``key``, with
    end-of-text counted as a word. ``n_tokens`` is the total word count and ``n_distinct`` is the
    vocabulary size. Logarithms are base 10.
    """

    order: int
    n_tokens: int
    n_distinct: int
    symbols: DataFrame
    escapes: DataFrame
    words: DataFrame

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 4, *, text_column: str = "text"
    ) -> LanguageModel:
        """Train a model by counting all words and contexts of up to ``order`` bytes in ``docs``.

        Null texts are treated as empty and rows are not deduplicated. Empty input produces a
        uniform model.
        """
        if not 0 <= order <= MAX_CONTEXT_LENGTH:
            raise ValueError(f"order must be from 0 to {MAX_CONTEXT_LENGTH}")
        texts = docs.select(col(quoted(text_column)).cast("string").alias("text"))
        counts = _count_keys(
            texts,
            {GRAM: partial(_extract_ngram_keys, order=order), WORD: _extract_word_keys},
        )
        words = counts.where(col("kind") == WORD).select("key", "count")
        n_tokens, n_distinct = words.agg(F.sum("count"), count("*")).first()

        context_window = Window.partitionBy("depth", "context")
        trie = (
            _explode_suffixes(counts.where(col("kind") == GRAM), order)
            .groupBy("depth", "context", "gram")
            .agg(F.sum("count").alias("count"))
            .withColumn("escape", count("*").over(context_window))
            .withColumn("mass", F.sum("count").over(context_window) + col("escape"))
        )
        trie = stored(trie, "trie")
        log_probability = log10(col("count") / col("mass")).alias("log_probability")
        symbols = trie.select("depth", "gram", log_probability)
        return cls(
            order,
            n_tokens or 0,
            n_distinct,
            symbols,
            _compute_escape_probabilities(trie),
            words,
        )

    def save(self, folder: str) -> None:
        """Write the model as Parquet under ``folder``, which must not already contain a model."""
        summary_rows = [(self.order, self.n_tokens, self.n_distinct)]
        for name in MODEL_TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        create_local_frame(
            self.words.sparkSession, summary_rows, SUMMARY_SCHEMA
        ).write.parquet(f"{folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        tables = (spark.read.parquet(f"{folder}/{name}") for name in MODEL_TABLES)
        return cls(*spark.read.parquet(f"{folder}/summary").first(), *tables)

    def score(
        self,
        docs: DataFrame,
        *,
        block_bytes: int = BLOCK_BYTES,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Score each document, replacing the text column with score columns.

        ``score`` is the log10 probability of the text's ``n_bytes`` bytes plus end-of-text, and
        ``bits_per_byte`` is their mean code length. ``base_score`` is the unigram model's log10
        probability of the ``n_tokens`` tokens (words plus end-of-text), of which ``n_known``
        occurred in training.

        A null or empty text is scored as end-of-text only, and long texts are not truncated. Rows
        are scored independently, so identical texts get identical scores and ids may be null or
        duplicated. ``block_bytes`` limits the amount of text per task and does not affect the
        result. Empty input returns an empty DataFrame. Input columns with the same names as added
        columns are overwritten.
        """
        corpus = Corpus(docs, id_column, text_column)
        _, max_rows_per_id = count_rows_and_id_frequency(corpus.rows, "doc.id")
        if max_rows_per_id <= MAX_DUPLICATES_PER_BLOCK:
            scores = self._scores(corpus.rows, block_bytes)
        else:
            # Avoid skew: rows with the same id and text hash to one block, so score them only once.
            distinct_docs = corpus.rows.select("doc", "text").dropDuplicates(["doc"])
            scores = corpus.rows.drop("text").join(
                self._scores(distinct_docs, block_bytes), "doc"
            )
        bits_per_byte = -col("score") * math.log2(10) / (col("n_bytes") + 1)
        scores = scores.withColumn("bits_per_byte", bits_per_byte)
        return corpus.restore(
            scores, *StructType.fromDDL(SCORES_SCHEMA).names, "bits_per_byte"
        )

    def _scores(self, docs: DataFrame, block_bytes: int) -> DataFrame:
        """Return ``docs`` with the text column replaced by the ``SCORES_SCHEMA`` columns."""
        extractors = {
            GRAM: partial(_extract_ngram_keys, order=self.order),
            WORD: _extract_word_keys,
        }
        ngram_counts = _count_keys(docs.select("text"), {GRAM: extractors[GRAM]})
        lookup_df = self._code_lengths(ngram_counts.select("key")).withColumn(
            "kind", lit(GRAM)
        )
        lookup_df = lookup_df.unionByName(
            self.words.select(
                "key", col("count").alias("value"), lit(WORD).alias("kind")
            )
        )

        total_bytes = ngram_counts.agg(F.sum("count")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
        bucketed_df = docs.withColumn("block", pmod(F.hash("doc"), lit(n_blocks)))
        # Key extraction and scoring reuse this single shuffle of the texts, one block per task.
        blocks = bucketed_df.repartitionById(n_blocks, "block")
        lookup_keys = blocks.groupBy("block").applyInArrow(
            lambda block: _extract_lookup_keys(extractors, block),
            "block int, kind int, key bigint",
        )
        lookup_results = lookup_keys.join(lookup_df, ["kind", "key"]).repartitionById(
            n_blocks, "block"
        )

        schema = StructType(
            docs.drop("text").schema.fields + StructType.fromDDL(SCORES_SCHEMA).fields
        )
        word_mass = self.n_tokens + WORD_SMOOTHING * (self.n_distinct + 1)
        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
        return cogrouped.applyInArrow(
            partial(_score_block, self.order, word_mass), schema
        )

    def _code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Compute ``value``, the log probability of each ``key``'s last byte given its context."""
        max_order_symbols = self.symbols.where(col("depth") == self.order)
        max_order_symbols = max_order_symbols.selectExpr(
            "gram AS key", "log_probability AS value"
        )
        joined_df = ngrams.join(max_order_symbols, "key", "left")
        suffixes = _explode_suffixes(
            joined_df.where("value IS NULL").select("key"), self.order
        )
        # Deduplicate suffixes to limit join skew: each context then has at most 256 rows.
        suffix_log_probs = (
            suffixes.select("depth", "context", "gram")
            .distinct()
            .join(self.symbols, ["depth", "gram"], "left")
            .join(self.escapes, ["depth", "context"], "left")
        )
        backoff_steps = suffixes.drop("context").join(
            suffix_log_probs, ["depth", "gram"]
        )
        is_unseen = col("log_probability").isNull()
        match_log_prob = max_by("log_probability", when(~is_unseen, col("depth")))
        # Sum escapes in sorted order so floating-point rounding does not depend on partitioning.
        log_escapes = sort_array(collect_list(when(is_unseen, col("log_escape"))))
        base_log_prob = coalesce(match_log_prob, lit(-math.log10(ALPHABET_SIZE)))
        log_prob = aggregate(log_escapes, base_log_prob, lambda acc, x: acc + x)
        backoff_df = backoff_steps.groupBy("key").agg(log_prob.alias("value"))
        return joined_df.where("value IS NOT NULL").union(backoff_df)


def _last_bytes(value_expr: str, n_bytes_expr: str) -> Column:
    return expr(f"{value_expr} & (shiftleft(1L, 8 * ({n_bytes_expr})) - 1)")


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each row into one per ``depth``, truncating ``context`` to that many bytes."""
    return (
        ngrams.withColumn("depth", explode(sequence(lit(0), lit(order))))
        .withColumn("gram", _last_bytes("key", "depth + 1"))
        .withColumn("context", shiftright("gram", 8))
    )


def _compute_escape_probabilities(trie: DataFrame) -> DataFrame:
    """Compute each context's log escape probability, rescaled for exclusion at the next order."""
    lower_order_df = trie.selectExpr(
        "depth + 1 AS depth",
        "gram AS suffix",
        "count AS excluded",
        "mass AS shorter_mass",
    )
    lower_order_mass = coalesce(F.max("shorter_mass"), lit(ALPHABET_SIZE))
    exclusion_factor = lower_order_mass / (
        lower_order_mass - F.sum(coalesce("excluded", lit(1)))
    )
    return (
        trie.withColumn("suffix", _last_bytes("gram", "depth"))
        .join(lower_order_df, ["depth", "suffix"], "left")
        .groupBy("depth", "context")
        .agg(
            log10(F.max("escape") / F.max("mass") * exclusion_factor).alias(
                "log_escape"
            )
        )
    )


def _extract_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key of every byte and end-of-text, and each text's offset into the keys."""
    padded = pc.binary_join_element_wise(
        BEFORE_TEXT * order, as_binary(texts), END_OF_TEXT, b""
    )
    data, offsets = flatten_bytes(padded)
    valid_mask = np.ones(len(data), bool)
    valid_mask[concat_ranges(offsets[1:] - order, np.full(len(texts), order))] = False
    keys = (sliding_uint64(data, ">") >> 8 * (7 - order))[valid_mask]
    return keys.view(np.int64), offsets[:-1] - order * np.arange(len(texts))


def _extract_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of every word and end-of-text, and each text's offset into the keys."""
    words = WordBatch(texts)
    keys = np.insert(words.hashes().view(np.int64), words.first[1:], END_TOKEN)
    return keys, words.first[:-1] + np.arange(len(texts))


def _count_partition_keys(
    batches: Iterable[pa.RecordBatch], extractors: Mapping[int, KeyExtractor]
) -> Iterator[pa.RecordBatch]:
    """Count the keys of each kind, flushing partial counts whenever the buffer grows too large."""
    buffers: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {
        kind: [] for kind in extractors
    }

    def merge_counts(kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffers[kind], strict=True))
        sort_indices = np.argsort(keys, kind="stable")
        keys = keys[sort_indices]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[starts], np.add.reduceat(counts[sort_indices], starts)

    def to_record_batch(
        kind: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        kinds = np.full(len(keys), kind, np.int32)
        return pa.record_batch({"kind": kinds, "key": keys, "count": counts})

    for batch in slice_batches(batches, "text"):
        texts = pc.ascii_lower(batch["text"])
        for kind, extract_keys in extractors.items():
            buffers[kind].append(np.unique(extract_keys(texts)[0], return_counts=True))
            if sum(len(keys) for keys, _ in buffers[kind][1:]) > MAX_BUFFERED_KEYS:
                buffers[kind] = [merge_counts(kind)]
                if len(buffers[kind][0][0]) > MAX_BUFFERED_KEYS:
                    yield to_record_batch(kind, *buffers[kind].pop())
    yield from (
        to_record_batch(kind, *merge_counts(kind))
        for kind in extractors
        if buffers[kind]
    )


def _count_keys(texts: DataFrame, extractors: Mapping[int, KeyExtractor]) -> DataFrame:
    """Return the total ``count`` per ``kind`` and ``key`` across all texts."""
    count_partition = partial(_count_partition_keys, extractors=extractors)
    partial_counts = map_batches(
        texts, count_partition, "kind int, key bigint, count bigint"
    )
    return stored(
        partial_counts.groupBy("kind", "key").agg(F.sum("count").alias("count")),
        "counts",
    )


def _extract_lookup_keys(
    extractors: Mapping[int, KeyExtractor], block: pa.Table
) -> pa.Table:
    """Return the keys that occur in a block of documents, tagged with the block id."""
    keys = pa.Table.from_batches(
        _count_partition_keys(block.to_batches(), extractors)
    ).drop_columns("count")
    return keys.add_column(0, "block", pa.repeat(block["block"][0], len(keys)))


class _KeyIndex:
    """An index over sorted keys that probes a hash table once, then falls back to binary search."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._bits = (8 * len(keys) + 1).bit_length()
        self._table = np.zeros(1 << self._bits, np.int32)
        self._table[self._slots(keys)] = np.arange(len(keys))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)

    def positions(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key, or -1 if it is not found."""
        if not len(self._keys):
            return np.full(len(query_keys), -1)
        indices = self._table.take(self._slots(query_keys)).astype(np.int64)
        misses = np.flatnonzero(self._keys.take(indices) != query_keys)
        candidates = np.searchsorted(self._keys[:-1], query_keys[misses])
        indices[misses] = np.where(
            self._keys[candidates] == query_keys[misses], candidates, -1
        )
        return indices


def _score_block(
    order: int, word_mass: float, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Score each document in a block using the model lookup results in ``replies``."""

    def build_lookup(kind: int) -> tuple[_KeyIndex, np.ndarray]:
        entries = replies.filter(pc.equal(replies["kind"], kind))
        keys, first_indices = np.unique(entries["key"].to_numpy(), return_index=True)
        # Out-of-vocabulary words map to index -1, so append a count of 0 for them.
        return _KeyIndex(keys), np.append(entries["value"].to_numpy()[first_indices], 0)

    (ngram_index, ngram_scores), (word_index, word_counts) = build_lookup(
        GRAM
    ), build_lookup(WORD)
    word_scores = np.log10((word_counts + WORD_SMOOTHING) / word_mass)
    scored_tables = []
    for batch in slice_batches(block.to_batches(), "text"):
        texts = pc.ascii_lower(batch["text"])
        ngram_keys, ngram_starts = _extract_ngram_keys(texts, order)
        word_keys, word_starts = _extract_word_keys(texts)
        word_positions = word_index.positions(word_keys)
        scores = {
            "n_bytes": np.diff(ngram_starts, append=len(ngram_keys)) - 1,
            "score": np.add.reduceat(
                ngram_scores[ngram_index.positions(ngram_keys)], ngram_starts
            ),
            "n_tokens": np.diff(word_starts, append=len(word_keys)),
            "n_known": np.add.reduceat(
                word_positions >= 0, word_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(word_scores[word_positions], word_starts),
        }
        passthrough = batch.drop_columns(["text", "block"])
        columns = dict(zip(passthrough.schema.names, passthrough.columns, strict=True))
        scored_tables.append(pa.table(columns | scores))
    return pa.concat_tables(scored_tables)
