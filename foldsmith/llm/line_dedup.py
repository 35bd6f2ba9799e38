"""Deduplication of repeated line blocks by content-defined chunking, using only built-in functions.

A rolling hash is computed over the hashes of a document's non-blank lines (those that contain a
word), and a chunk ends at each local minimum. Boundaries therefore depend only on a few nearby
lines: a block copied to another position or document is chunked the same way, except at its edges.
Chunks with a duplicate fingerprint are then compared byte for byte, and only the first occurrence
of each is kept.

To chunk the edges consistently too, the rolling hash resets wherever the corpus-wide line frequency
changes, as it does at both ends of a copied block.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from foldsmith.llm.frames import (
    WORD_PATTERN,
    Corpus,
    join_document_aggregates,
    join_group_aggregates,
    let,
    stored,
    split_words,
)

MIN_CHUNK_LINES = 2
# Texts count as near-duplicates if their bottom-k sketches of word bigrams overlap by this fraction.
SKETCH_SIZE, NEAR_COPY_SHARE = 64, 0.8


def split_into_chunks(hashes: Column, window: int = 2, radius: int = 1) -> Column:
    """Split an array of line hashes into chunks, as structs of ``start`` (0-based) and ``stop``.

    The rolling hash is a cyclic polynomial over ``window`` lines. A chunk ends at a line whose hash
    is lower than all others within ``radius`` lines, so chunks average ``2 * radius + 1`` lines. A
    run of identical lines has no local minimum, so it is split every two lines from its start.
    """

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(acc: Column, index: Column) -> Column:
            for lag in range(1, window):
                previous = coalesce(get(hashes, index - lag), lit(0))
                wrapped = shiftrightunsigned(previous, 64 - lag)
                rotated = shiftleft(previous, lag).bitwiseOR(wrapped)
                acc = acc.bitwiseXOR(rotated)
            return acc

        return transform(hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def mark_local_minimum(value: Column, index: Column) -> Column:
            offsets = [offset for offset in range(-radius, radius + 1) if offset]
            return when(
                reduce(and_, (value < get(rolling_hashes, index + d) for d in offsets)),
                index + 1,
            )

        return array_compact(transform(rolling_hashes, mark_local_minimum))

    def build_chunks(hashes: Column) -> Column:
        boundaries = sort_array(
            array_union(
                let(compute_rolling_hashes(hashes), find_boundaries),
                _cuts_in_runs(hashes),
            )
        )
        return let(
            boundaries,
            lambda bounds: _complement_ranges(bounds, bounds, F.size(hashes)),
        )

    return let(hashes, build_chunks)


def _find_equal_runs(values: Column) -> Column:
    """Return the index ranges of runs of consecutive equal ``values``."""
    boundaries = transform(
        values, lambda value, i: when(value != get(values, i - 1), i)
    )
    return let(
        array_compact(boundaries),
        lambda bounds: _complement_ranges(bounds, bounds, F.size(values)),
    )


def _cuts_in_runs(values: Column) -> Column:
    def split_run(run: Column) -> Column:
        return sequence(
            run["start"] + MIN_CHUNK_LINES, run["stop"] - 1, lit(MIN_CHUNK_LINES)
        )

    long_runs = F.filter(
        _find_equal_runs(values),
        lambda run: run["stop"] - run["start"] > MIN_CHUNK_LINES,
    )
    return flatten(transform(long_runs, split_run))


def _complement_ranges(stops: Column, starts: Column, size: Column) -> Column:
    """Return the ranges from 0 to ``size`` that end at each of ``stops`` and resume at ``starts``."""
    return zip_with(
        concat(array(lit(0)), starts),
        concat(stops, array(size)),
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )


def _slice_chunk_lines(lines: Column, chunk: Column) -> Column:
    return F.slice(lines, chunk["start"] + 1, chunk["stop"] - chunk["start"])


def _pack_span(start: Column, stop: Column) -> Column:
    """Pack a range into a bigint that sorts by start. Set operations on structs are quadratic."""
    return shiftleft(start.cast("bigint"), 32) + stop


def _unpack_span(span: Column) -> Column:
    start = shiftright(span, 32)
    stop = span.bitwiseAND(0xFFFFFFFF)
    return struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def _fingerprint_chunks(lines: Column, window: int, radius: int) -> Column:
    """Return the ``span`` and ``fingerprint`` of each chunk of a document's repeated ``lines``.

    Each line is a struct of ``place`` (its position), ``hash`` and ``count``. Lines that occur once
    are excluded from the input, since a chunk containing one cannot be a duplicate. A single-line
    chunk is extended to include its more frequent neighbour.
    """

    def make_chunk(start: Column, stop: Column) -> Column:
        return struct(start.alias("start"), stop.alias("stop"))

    def chunk_segment(segment: Column) -> Column:
        offset = segment["start"]
        local_chunks = split_into_chunks(
            _slice_chunk_lines(lines, segment)["hash"], window, radius
        )
        return transform(
            local_chunks,
            lambda chunk: make_chunk(offset + chunk["start"], offset + chunk["stop"]),
        )

    def extend_short_chunk(chunk: Column) -> Column:
        start, stop = chunk["start"], chunk["stop"]

        def get_neighbour_count(offset: int) -> Column:
            neighbour = get(lines, start + offset)
            is_adjacent = neighbour["place"] - lines[start]["place"] == offset
            return when(is_adjacent, neighbour["count"]).otherwise(0)

        return (
            when(stop - start >= MIN_CHUNK_LINES, chunk)
            .when(
                get_neighbour_count(1) > get_neighbour_count(-1),
                make_chunk(start, stop + 1),
            )
            .when(get_neighbour_count(-1) > 0, make_chunk(start - 1, stop))
        )

    def fingerprint_chunk(chunk: Column) -> Column:
        span = _pack_span(
            lines[chunk["start"]]["place"], lines[chunk["stop"] - 1]["place"] + 1
        )
        fingerprint = xxhash64(_slice_chunk_lines(lines, chunk)["hash"])
        return struct(span.alias("span"), fingerprint.alias("fingerprint"))

    segment_keys = transform(
        lines, lambda line, i: array(line["place"] - i, line["count"])
    )
    chunks = flatten(transform(let(segment_keys, _find_equal_runs), chunk_segment))
    return transform(
        let(
            array_compact(transform(chunks, extend_short_chunk)),
            _drop_consecutive_duplicates,
        ),
        fingerprint_chunk,
    )


def _drop_consecutive_duplicates(values: Column) -> Column:
    return F.filter(values, lambda value, i: ~value.eqNullSafe(get(values, i - 1)))


def _build_chunk_table(hashed_docs: DataFrame, window: int, radius: int) -> DataFrame:
    """Return one row per chunk of each ``doc``, given the ``hashes`` of its non-blank lines."""
    distinct_docs = stored(hashed_docs.distinct(), "line-hashes")
    lines = distinct_docs.select("doc", posexplode("hashes").alias("place", "hash"))
    repeated_lines = join_group_aggregates(
        lines, lines.groupBy("hash").count().where("count > 1"), "hash"
    )
    sorted_lines = sort_array(collect_list(struct("place", "hash", "count"))).alias(
        "lines"
    )
    chunks = inline(_fingerprint_chunks(col("lines"), window, radius))
    return stored(
        repeated_lines.groupBy("doc").agg(sorted_lines).select("doc", chunks),
        "line-chunks",
    )


def _compute_sketch(text: Column) -> Column:
    def hash_bigrams(words: Column) -> Column:
        return transform(words, lambda word, i: F.hash(word, get(words, i + 1)))

    return F.slice(
        sort_array(array_distinct(let(split_words(text), hash_bigrams))), 1, SKETCH_SIZE
    )


def _filter_near_duplicate_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return chunk occurrences in near-duplicates of the document where the chunk first occurs."""
    keyed_dfs = (
        df.withColumn("content", xxhash64("content"))
        for df in (occurrences, first_occurrences)
    )
    sketch_columns = ("sketch", "first.sketch")
    overlap = F.size(array_intersect(*sketch_columns)) / greatest(
        *map(F.size, sketch_columns)
    )
    near_duplicates = join_group_aggregates(*keyed_dfs, "content").where(
        overlap >= NEAR_COPY_SHARE
    )
    return near_duplicates.where("doc != first.doc").select("doc", "chunk")


def _select_gap_lines(lines: Column, gaps: Column) -> Column:
    """Return the lines in ``gaps`` (ranges of non-blank lines), including adjacent blank lines."""
    positions = transform(lines, lambda line, i: when(line.rlike(WORD_PATTERN), i))
    padded_positions = concat(
        array(lit(-1)), array_compact(positions), array(F.size(lines))
    )

    def slice_gap(positions: Column, gap: Column) -> Column:
        start = positions[gap["start"]] + 1
        stop = positions[gap["stop"] + 1]
        return F.slice(lines, start + 1, stop - start)

    return let(
        padded_positions,
        lambda positions: flatten(transform(gaps, lambda g: slice_gap(positions, g))),
    )


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    window: int = 2,
    radius: int = 1,
    spare_near_copies: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every chunk of two or more lines that duplicates an earlier chunk in the corpus.

    Every row is returned with its text reduced to the remaining lines, plus ``n_lines`` (before
    removal), ``n_removed_lines`` and ``n_removed_chunks``, which overwrite input columns of the
    same names. See :func:`split_into_chunks` for ``window`` and ``radius``. Only lines containing a
    word are chunked and compared; all others count as blank. A blank line is removed if the
    non-blank lines around it are removed, so an exact duplicate of a text with two or more
    non-blank lines becomes empty. The edge of a copied block may remain if the adjacent line has
    exactly the same frequency as the block's lines.

    Removing the unedited lines of a near-duplicate destroys its similarity to the original. If
    near-duplicate detection runs downstream, set ``spare_near_copies`` to keep a chunk in documents
    that share most of their word bigrams with the document where the chunk first occurs.

    Occurrences are ordered by id (nulls first), then by position. The first occurrence of a
    non-blank line is always kept, and a run of identical lines is reduced to its first chunk. Rows
    with the same id and text are treated as one document and get the same result. A null text stays
    null and has zero lines, an empty text has one line, and long texts are not truncated. Empty
    input produces empty output.
    """
    if not 1 <= window <= 64 or radius < 1:
        raise ValueError("window must be from 1 to 64 and radius at least 1")
    corpus = Corpus(docs, id_column, text_column)
    all_lines = split("text", "\n")
    non_blank_lines = F.filter(all_lines, lambda line: line.rlike(WORD_PATTERN))

    def extract_candidate_contents(lines: Column) -> Column:
        def with_content(span: Column) -> Column:
            content = array_join(
                _slice_chunk_lines(lines, _unpack_span(span)), "\n"
            ).cast("binary")
            return struct(span.alias("chunk"), content.alias("content"))

        return transform("suspects", with_content)

    def select_remaining_lines(lines: Column) -> Column:
        size = F.size(F.filter(lines, lambda line: line.rlike(WORD_PATTERN)))
        # Starts and stops are sorted independently, so overlapping ranges yield gaps of size <= 0.
        gaps = _complement_ranges(
            sort_array("removed.start"), sort_array("removed.stop"), size
        )
        return _select_gap_lines(
            lines, F.filter(gaps, lambda gap: gap["start"] < gap["stop"])
        )

    hashes = transform(non_blank_lines, lambda line: xxhash64(line)).alias("hashes")
    chunks = _build_chunk_table(corpus.rows.select("doc", hashes), window, radius)
    duplicate_fingerprints = chunks.groupBy("fingerprint").count().where("count > 1")
    candidates = (
        join_group_aggregates(
            chunks, duplicate_fingerprints, "fingerprint", "left_semi"
        )
        .groupBy("doc")
        .agg(collect_set("span").alias("suspects"))
    )
    contents = when(
        F.size("suspects") > 0, let(non_blank_lines, extract_candidate_contents)
    )
    sketch = when(
        lit(spare_near_copies) & (F.size("suspects") > 0), _compute_sketch(col("text"))
    )
    docs_with_candidates = join_document_aggregates(corpus.rows, candidates).withColumn(
        "sketch", sketch
    )
    occurrences = docs_with_candidates.select("doc", "sketch", inline(contents))
    first = F.min(struct("doc", "chunk", "sketch")).alias("first")
    first_occurrences = occurrences.groupBy("content").agg(first)
    # Join only the retained chunks back to the texts, so that a frequent chunk cannot cause skew.
    retained_chunks = first_occurrences.select("first.doc", "first.chunk")
    if spare_near_copies:
        retained_chunks = retained_chunks.union(
            _filter_near_duplicate_occurrences(occurrences, first_occurrences)
        )
    retained_by_doc = retained_chunks.groupBy("doc").agg(
        collect_list("chunk").alias("firsts")
    )
    duplicate_spans = array_except(
        *(coalesce(spans, array()) for spans in ("suspects", "firsts"))
    )
    annotated = join_document_aggregates(
        corpus.rows, candidates.join(retained_by_doc, "doc", "left")
    )
    annotated = annotated.withColumn(
        "removed", transform(duplicate_spans, _unpack_span)
    )
    annotated = annotated.withColumn(
        "kept", when(F.size("removed") > 0, let(all_lines, select_remaining_lines))
    )
    n_lines = coalesce(regexp_count("text", lit("\n")) + 1, lit(0))
    counts = {
        "n_lines": n_lines,
        "n_removed_lines": coalesce(n_lines - array_size("kept"), lit(0)),
        "n_removed_chunks": F.size("removed"),
    }
    cleaned = annotated.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
        | {"text": coalesce(array_join("kept", "\n"), "text")}
    )
    return corpus.restore(cleaned, *counts)
