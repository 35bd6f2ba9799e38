"""Exact substring deduplication using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

The corpus serves as its own reference. It is partitioned into reference blocks, each indexed by a
suffix array, and every document is greedily factorized against every block that could contain a
long match:

1. A window's *anchor* is the minimum hash of its shorter word n-grams (a minimizer), so identical
   windows have the same anchor. Consecutive windows with the same anchor form a *passage*. A
   passage whose anchor occurs only once cannot match anything and is filtered out.
2. The text of each remaining passage is shuffled to its anchor's block. Identical passages are
   deduplicated during the shuffle, since they match each other in full. To limit skew, an anchor
   with too many passages is split by assigning each of its windows to a block by the window's hash.
3. Each passage is factorized against the rest of its block, comparing words rather than hashes.
   After a factor at least one window long, parsing resumes at the first window that crosses the
   factor's boundary, so that overlapping repeats from different locations are all found.

Only the literals (unmatched windows) are joined back to the documents, so a heavily duplicated
passage adds no rows to that join. Likewise, a text with exact duplicates is a single factor, and
only its first copy is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from foldsmith.llm.batches import (
    WordBatch,
    range_coverage_mask,
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    window_hashes,
)
from foldsmith.llm.frames import (
    DOC_KEY_TYPE,
    Corpus,
    join_document_aggregates,
    join_group_aggregates,
    map_batches,
    text_digest,
)

DOC_FIELD = f"doc {DOC_KEY_TYPE}"
RESULTS_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    passages_per_anchor: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document, so no tie-breaking is needed.
    Every row is returned with its remaining text plus ``n_words`` (before removal), ``n_removed``
    and ``removed_spans`` (half-open ranges of word positions). Whitespace outside the spans is
    preserved. ``passages_per_anchor`` is the threshold above which a skewed anchor is split; it
    does not affect the result.

    Null, empty and short texts are unchanged, and long texts are parsed in full. Duplicate rows
    count as copies of each other. IDs may be null or non-unique. Empty input produces empty output.
    Input columns with the same name as an added column are overwritten.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus(docs, id_column, text_column)
    parser = _Parser(window)

    distinct_texts = corpus.rows.groupBy(text_digest("text")).agg(
        F.min("doc").alias("doc"), count("*").alias("copies")
    )
    doc_aggregates = distinct_texts.select("doc", "copies")
    # Every consumer of corpus.rows reads all its columns, so the texts are shuffled only once.
    docs_with_counts = join_document_aggregates(corpus.rows, doc_aggregates)

    anchored_spans = map_batches(
        docs_with_counts,
        parser.anchor,
        f"{DOC_FIELD}, start int, stop int, anchor bigint",
    )
    shared_anchors = anchored_spans.groupBy("anchor").count().where("count > 1")
    block = when(col("count") <= passages_per_anchor, col("anchor")).alias("block")
    candidates = (
        join_group_aggregates(anchored_spans, shared_anchors, "anchor")
        .groupBy("doc")
        .agg(collect_set(struct("start", "stop", block)).alias("candidates"))
    )
    doc_aggregates = doc_aggregates.join(candidates, "doc", "left")
    docs_with_candidates = join_document_aggregates(corpus.rows, doc_aggregates)

    passages = map_batches(
        docs_with_candidates,
        parser.quote,
        f"{DOC_FIELD}, start int, block bigint, passage binary",
    )
    doc_key = struct(
        F.min("doc.id").alias("id"), F.min("doc.text_hash").alias("text_hash")
    )
    reference_blocks = (
        passages.groupBy(
            coalesce("block", xxhash64("passage")).alias("block"), "passage"
        )
        .agg(
            count("*").alias("copies"),
            doc_key.alias("doc"),
            F.min("start").alias("start"),
        )
        .repartition("block")
        .sortWithinPartitions("block")
    )
    literals = (
        map_batches(
            reference_blocks, parser.factor, f"{DOC_FIELD}, start int, stop int"
        )
        .groupBy("doc")
        .agg(collect_list(struct("start", "stop")).alias("literals"))
    )

    added_schema = StructType.fromDDL(RESULTS_SCHEMA)
    docs_with_literals = join_document_aggregates(
        corpus.rows, doc_aggregates.join(literals, "doc", "left")
    )
    output_schema = StructType(docs_with_counts.schema.fields + added_schema.fields)
    cleaned_docs = map_batches(docs_with_literals, parser.excise, output_schema)
    return corpus.restore(cleaned_docs, *added_schema.names)


def _flatten_ranges(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of ranges into arrays of row indices, starts and stops."""
    ranges = lists.flatten()
    starts, stops = (
        ranges.field(name).to_numpy().astype(np.int64) for name in ("start", "stop")
    )
    return pc.list_parent_indices(lists).to_numpy(), starts, stops


def _find_marked_runs(
    mask: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each run of true values, split at ``row_offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[row_offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return np.searchsorted(row_offsets, starts, "right") - 1, starts, stops


def _rebatch_by_block(batches: Batches) -> Batches:
    """Regroup rows sorted by ``block`` into small batches without splitting any block."""
    pending_block = None
    for batch in slice_batches(batches, "passage"):
        if pending_block is not None:
            batch = pa.concat_batches([pending_block, batch])
        block_ids = batch["block"].to_numpy()
        last_block_start = np.searchsorted(block_ids, block_ids[-1])
        if last_block_start:
            yield batch.slice(0, last_block_start)
        pending_block = batch.slice(last_block_start)
    if pending_block is not None:
        yield pending_block


@dataclass(frozen=True)
class _Parser:
    """Executor-side parsing steps. ``start`` and ``stop`` are window indices within a document."""

    window: int

    def anchor(self, batches: Batches) -> Batches:
        """Group each distinct text's consecutive windows into passages that share an anchor."""
        ngram_size = (self.window + 1) // 2
        ngrams_per_window = self.window - ngram_size + 1
        for batch in slice_batches(batches, "text"):
            batch = batch.filter(batch["copies"].is_valid())
            words = WordBatch(batch["text"])
            windows, window_counts = words.windows(self.window)
            if not len(windows):
                continue
            hashes = window_hashes(words.hashes(), ngram_size).view(np.int64)
            min_hashes, width = hashes, 1
            while width < ngrams_per_window:
                step = min(width, ngrams_per_window - width)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            anchors = min_hashes[windows]
            row_idx = np.repeat(np.arange(len(batch)), window_counts)
            is_run_start = np.r_[
                True, (anchors[1:] != anchors[:-1]) | (row_idx[1:] != row_idx[:-1])
            ]
            # Periodic text can keep the same anchor indefinitely, so split runs at fixed intervals.
            position_in_run = concat_ranges(
                0, np.diff(np.flatnonzero(is_run_start), append=len(windows))
            )
            passage_offsets = np.flatnonzero(position_in_run % ngrams_per_window == 0)
            starts = windows[passage_offsets] - words.first[row_idx[passage_offsets]]
            passages = pa.record_batch(
                {
                    "doc": batch["doc"].take(row_idx[passage_offsets]),
                    "start": starts.astype(np.int32),
                    "stop": (
                        starts + np.diff(passage_offsets, append=len(windows))
                    ).astype(np.int32),
                    "anchor": anchors[passage_offsets],
                }
            )
            yield passages
            # A passage that may overlap a copy of itself shares its anchor with that copy,
            # so emit it again to count the anchor as shared.
            repeats_nearby = np.zeros(len(hashes), bool)
            for period in range(1, ngrams_per_window):
                repeats_nearby[:-period] |= hashes[:-period] == hashes[period:]
            yield passages.filter(
                np.logical_or.reduceat(repeats_nearby[windows], passage_offsets)
            )

    def quote(self, batches: Batches) -> Batches:
        """Extract the text of each candidate passage, one row per window if its block is null."""
        for batch in slice_batches(batches, "text"):
            batch = batch.filter(batch["candidates"].is_valid())
            if not len(batch):
                continue
            words = WordBatch(batch["text"])
            row_idx, starts, stops = _flatten_ranges(batch["candidates"])
            block_ids = batch["candidates"].flatten().field("block")
            is_split = block_ids.is_null().to_numpy(zero_copy_only=False)
            part_counts = np.where(is_split, stops - starts, 1)
            candidate_idx = np.repeat(np.arange(len(part_counts)), part_counts)
            lengths = (
                np.where(is_split, 1, stops - starts)[candidate_idx] + self.window - 1
            )
            row_idx = row_idx[candidate_idx]
            starts = concat_ranges(starts, part_counts)
            passage_words = words.values().take(
                concat_ranges(words.first[row_idx] + starts, lengths)
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_idx),
                    "start": starts.astype(np.int32),
                    "block": block_ids.take(candidate_idx),
                    "passage": pc.binary_join(
                        build_list_array(passage_words, lengths_to_offsets(lengths)),
                        b" ",
                    ),
                }
            )

    def factor(self, batches: Batches) -> Batches:
        """Factorize each unique passage against its block and yield the unmatched window ranges."""
        for batch in _rebatch_by_block(batches):
            words = WordBatch(batch["passage"])
            window_offsets = lengths_to_offsets(words.counts - self.window + 1)
            match_lengths = self._longest_matches(words)
            is_literal = np.zeros(len(match_lengths), bool)
            is_unique = batch["copies"].to_numpy() == 1
            cursor = window_offsets[:-1][is_unique]
            end = window_offsets[1:][is_unique]
            while len(cursor):
                windows_in_factor = match_lengths[cursor] - self.window + 1
                is_literal[cursor[windows_in_factor < 1]] = True
                cursor = cursor + np.maximum(windows_in_factor, 1)
                cursor, end = cursor[cursor < end], end[cursor < end]
            row_idx, starts, stops = _find_marked_runs(is_literal, window_offsets)
            shift = batch["start"].to_numpy()[row_idx] - window_offsets[row_idx]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_idx),
                    "start": (starts + shift).astype(np.int32),
                    "stop": (stops + shift).astype(np.int32),
                }
            )

    def _longest_matches(self, words: WordBatch) -> np.ndarray:
        """Return the length in words of the longest match elsewhere for each window start."""
        passage_idx = np.arange(len(words.counts))
        width = int(words.counts.max()) + 1
        word_ids = words.values().dictionary_encode().indices.to_numpy()
        # End each passage with a unique sentinel so that matches cannot cross passage boundaries.
        reference = np.pad(
            np.insert(word_ids, words.first[1:], -1 - passage_idx), (0, width)
        )
        windows, window_counts = words.windows(self.window)
        suffixes = sliding_window_view(reference, width)[
            windows + np.repeat(passage_idx, window_counts)
        ]
        suffix_array = np.argsort(
            suffixes.view(f"S{suffixes.itemsize * width}").ravel()
        )
        sorted_suffixes = suffixes[suffix_array]
        lcp_array = (sorted_suffixes[1:] != sorted_suffixes[:-1]).argmax(axis=1)
        match_lengths = np.empty(len(windows), np.int64)
        match_lengths[suffix_array] = np.maximum(
            np.r_[0, lcp_array], np.r_[lcp_array, 0]
        )
        return match_lengths

    def excise(self, batches: Batches) -> Batches:
        """Remove non-literal candidate windows, and all windows of exact-duplicate texts."""
        for batch in slice_batches(batches, "text"):
            words = WordBatch(batch["text"])
            num_words = len(words.starts)
            is_candidate, is_literal = (
                range_coverage_mask(
                    words.first[row_idx] + starts,
                    words.first[row_idx] + stops,
                    num_words,
                )
                for row_idx, starts, stops in map(_flatten_ranges, batch.columns[-2:])
            )
            windows, window_counts = words.windows(self.window)
            in_duplicate_text = np.repeat(
                batch["copies"].fill_null(0).to_numpy() != 1, window_counts
            )
            repeated_windows = windows[
                in_duplicate_text | (is_candidate & ~is_literal)[windows]
            ]
            is_removed = range_coverage_mask(
                repeated_windows, repeated_windows + self.window, num_words
            )
            row_idx, starts, stops = _find_marked_runs(is_removed, words.first)
            span_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
            spans = pa.StructArray.from_arrays(
                [
                    (bounds - words.first[row_idx]).astype(np.int32)
                    for bounds in (starts, stops)
                ],
                ["start", "stop"],
            )
            cleaned_texts = _remove_word_spans(
                words, row_idx, starts, stops, span_offsets
            ).view(pa.string())
            columns = dict(
                zip(batch.schema.names[:-2], batch.columns[:-2], strict=True)
            )
            yield pa.record_batch(
                columns
                | {
                    "text": pc.if_else(
                        batch["text"].is_valid(), cleaned_texts, batch["text"]
                    ),
                    "n_words": words.counts,
                    "n_removed": np.diff(
                        lengths_to_offsets(stops - starts)[span_offsets]
                    ),
                    "removed_spans": build_list_array(spans, span_offsets),
                }
            )


def _remove_word_spans(
    words: WordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.BinaryArray:
    """Remove each span with its trailing whitespace, and its leading whitespace if it ends a text."""
    at_text_start = starts == words.first[row_idx]
    at_text_end = stops == words.first[row_idx + 1]
    whitespace_starts = np.where(
        at_text_start, words.offsets[row_idx], words.stops[starts - 1]
    )
    byte_starts = np.where(at_text_end, whitespace_starts, words.starts[starts])
    byte_stops = np.where(
        at_text_end, words.offsets[row_idx + 1], words.starts[stops - at_text_end]
    )
    remaining_bytes = np.delete(
        words.data, concat_ranges(byte_starts, byte_stops - byte_starts)
    )
    return build_binary_array(
        remaining_bytes,
        words.offsets - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
    )
