from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
import xxhash
from pyspark.sql.functions import lit

from foldsmith.llm import jobs, line_dedup
from foldsmith.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_joins_on_skewed_input,
    random_words,
    add_conflicting_columns,
    words,
)
from tests.support import get_executed_plan


def remove_lines(text, removed_indices):
    """Remove the content lines at ``removed_indices`` and the blank lines between them.

    Indices count only content lines, meaning lines with at least one word.
    """
    lines = text.split("\n")
    removed_indices = removed_indices and {
        -1,
        *removed_indices,
        sum(bool(words(line)) for line in lines),
    }
    output_lines, index = [], 0
    for line in lines:
        if not ({index} if words(line) else {index - 1, index}) <= removed_indices:
            output_lines.append(line)
        index += bool(words(line))
    return "\n".join(output_lines)


def find_equal_runs(values):
    for _, group in groupby(range(len(values)), values.__getitem__):
        indices = list(group)
        yield indices[0], indices[-1] + 1


def reference_chunk_boundaries(lines, window, radius):
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        value = 0
        for lag in range(min(window, i + 1)):
            value ^= (hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag) % 2**64
        rolling_hashes.append((value + 2**63) % 2**64)
    boundaries = {
        boundary
        for start, stop in find_equal_runs(lines)
        for boundary in range(start + 2, stop, 2)
    }
    for i in range(radius, len(lines) - radius):
        if rolling_hashes[i] < min(
            rolling_hashes[i - radius : i] + rolling_hashes[i + 1 : i + radius + 1]
        ):
            boundaries.add(i + 1)
    return sorted({0, *boundaries, len(lines)})


def reference_chunks(lines, line_counts, window, radius):
    counts = [line_counts[line] for line in lines] + [0]
    for run_start, run_stop in find_equal_runs(counts[:-1]):
        boundaries = reference_chunk_boundaries(
            lines[run_start:run_stop], window, radius
        )
        for start, stop in pairwise(run_start + boundary for boundary in boundaries):
            if stop - start > 1:
                yield start, stop
            elif counts[stop] > counts[start - 1]:
                yield start, stop + 1
            elif start:
                yield start - 1, stop


def reference_dedup(texts, window=2, radius=1):
    content_lines = {
        doc_id: [*filter(words, (text or "").split("\n"))]
        for doc_id, text in texts.items()
    }
    line_counts = Counter(line for lines in content_lines.values() for line in lines)
    chunk_occurrences = defaultdict(list)
    removed_indices = defaultdict(set)
    for doc_id, lines in sorted(content_lines.items()):
        for start, stop in sorted(
            set(reference_chunks(lines, line_counts, window, radius))
        ):
            chunk_occurrences[tuple(lines[start:stop])].append(
                (doc_id, range(start, stop))
            )
    for occurrences in chunk_occurrences.values():
        for doc_id, span in occurrences[1:]:
            removed_indices[doc_id].update(span)
    return {
        doc_id: text and remove_lines(text, removed_indices[doc_id])
        for doc_id, text in texts.items()
    }


def sample_texts():
    block = random_words("block", 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(random_words("long", 30_000, 6)),
        "same\n" * 50,
    ]
    texts += [
        "\n".join(random_words(n, n) + block + random_words(-n - 100, 5))
        for n in range(12)
    ]
    return dict(enumerate(texts))


@pytest.mark.parametrize("settings", [{}, {"window": 3, "radius": 4}])
def test_results_match_reference_implementation(spark, settings):
    texts = sample_texts()
    rows = collect_by_id(
        remove_repeated_chunks(make_documents(spark, texts.items()), **settings)
    )
    assert {doc_id: row.text for doc_id, row in rows.items()} == reference_dedup(
        texts, **settings
    )
    assert [rows[n].n_lines for n in (0, 1, 5)] == [0, 1, 5]
    assert sum(row.n_removed_chunks for row in rows.values()) > 1000


def test_rolling_hash_detects_moved_block_among_equally_frequent_lines(spark):
    lines = [f"line {n}" for n in range(200)]
    texts = {1: "\n".join(lines), 2: "\n".join(lines[77:] + lines[:77])}
    remaining_counts = []
    for radius in (1, 8):
        rows = collect_by_id(
            remove_repeated_chunks(make_documents(spark, texts.items()), radius=radius)
        )
        assert rows[2].text == reference_dedup(texts, radius=radius)[2]
        remaining_counts.append(200 - rows[2].n_removed_lines)
    assert remaining_counts[0] < 15 and remaining_counts[0] < remaining_counts[1] < 100


def test_hot_key_triggers_skew_join_handling(spark, no_broadcasts):
    joins = get_joins_on_skewed_input(spark, remove_repeated_chunks)
    assert len(joins) == 2 and all("skew=true" in join for join in joins)


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def force_collisions(chunks, purpose):
        return chunks.withColumn("fingerprint", lit(0))

    monkeypatch.setattr(line_dedup, "stored", force_collisions)
    texts = sample_texts()
    rows = collect_by_id(remove_repeated_chunks(make_documents(spark, texts.items())))
    assert {doc_id: row.text for doc_id, row in rows.items()} == reference_dedup(texts)


def test_removes_shifted_blocks_but_keeps_single_repeated_lines(spark):
    block = [f"block line {n}" for n in range(60)]
    texts = [
        "\n".join([f"own {n} {m}" for m in range(n + 1)] + block) for n in range(6)
    ]
    texts += [f"first {n}\nshared line\nlast {n}" for n in range(6)]
    rows = collect_by_id(
        remove_repeated_chunks(make_documents(spark, enumerate(texts)))
    )
    for n in range(1, 6):
        assert rows[n].n_removed_lines >= 52 and f"own {n} {n}" in rows[n].text
    assert all(rows[n].text == texts[n] for n in (0, *range(6, 12)))


def test_exact_duplicates_become_empty_regardless_of_blank_lines(spark):
    texts = [
        padding
        + separator.join(f"line {n} of {size} in layout {layout}" for n in range(size))
        + padding
        for layout, (separator, padding) in enumerate(
            [("\n", ""), ("\n\n", ""), ("\n \n\r\n", "\n\n")]
        )
        for size in range(2, 30)
    ]
    rows = collect_by_id(
        remove_repeated_chunks(make_documents(spark, enumerate(texts * 2)))
    )
    assert [rows[n].text for n in sorted(rows)] == texts + [""] * len(texts)
    assert all(
        row.n_removed_lines == (0 if row.text else row.n_lines) for row in rows.values()
    )


def test_collapses_runs_of_identical_lines_of_any_length(spark):
    texts = {size: "\n".join([f"one of {size}"] * size) for size in (10, 181, 30_001)}
    rows = collect_by_id(remove_repeated_chunks(make_documents(spark, texts.items())))
    assert all(rows[size].text == f"one of {size}\none of {size}" for size in texts)


def test_keeps_only_first_occurrence_of_short_blocks_regardless_of_context(spark):
    texts, expected = [], []
    for size in range(2, 9):
        block = [f"line {n} of block {size}" for n in range(size)]
        for copy in range(100):
            unique_lines = [f"own {size} {copy} {n}" for n in range(8)]
            texts.append(
                "\n".join(unique_lines[: copy % 9] + block + unique_lines[copy % 9 :])
            )
            expected.append("\n".join(unique_lines) if copy else texts[-1])
    # Duplicate some documents so that the lines around their blocks are repeated too.
    duplicates = texts[::3]
    rows = collect_by_id(
        remove_repeated_chunks(make_documents(spark, enumerate(texts + duplicates)))
    )
    assert [rows[n].text for n in sorted(rows)] == expected + [""] * len(duplicates)


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    rows = [*((n, "a\nb") for n in (1, 1, *range(5, 900))), (None, "c\nd"), (2, "c\nd")]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "doc", "suspects", "removed", "n_lines"
    )
    result = remove_repeated_chunks(docs).collect()
    assert len(result) == len(rows)
    nonempty_rows = sorted((row.text, row.doc_id) for row in result if row.text)
    assert nonempty_rows == [("a\nb", 1), ("a\nb", 1), ("c\nd", None)]
    assert {(row.doc, row.removed, row.n_lines) for row in result} == {
        ("doc", "removed", 2)
    }
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []


def test_job_deduplicates_every_document_without_python_udfs(spark, data_dir, texts):
    result = jobs.repeated_line_chunks(spark, data_dir)
    plan = get_executed_plan(result)
    assert "Python" not in plan and "Arrow" not in plan and "cast(doc#" not in plan
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(result).items()
    } == reference_dedup(texts)
