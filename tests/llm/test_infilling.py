import hashlib
import re

import duckdb
import pytest

from foldsmith.llm import jobs
from foldsmith.llm.infilling import FillInMiddle
from foldsmith.sources.tables import create_local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, add_conflicting_columns
from tests.support import get_executed_plan, to_sorted_rows

UNIT_PATTERNS = {
    "character": r"(?s:.)",
    "word": r"\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_example(infilling, doc_id, text):
    """Compute a document's expected (form, prefix_chars, middle_chars, output) by string slicing."""
    digest = sha256_hex(f"{infilling.seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    has_sentinel = any(sentinel in text for sentinel in infilling.sentinels)
    if not text or has_sentinel or draws[2] % 100 >= infilling.percent:
        return "plain", None, None, text
    units = re.findall(UNIT_PATTERNS[infilling.unit], text, re.ASCII)
    start, end = sorted(
        len("".join(units[: draw % (len(units) + 1)])) for draw in draws[:2]
    )
    prefix = infilling.prefix_sentinel + text[:start]
    middle = infilling.middle_sentinel + text[start:end]
    suffix = infilling.suffix_sentinel + text[end:]
    if draws[3] % 100 < infilling.spm_percent:
        return "spm", start, end - start, suffix + prefix + middle
    return "psm", start, end - start, prefix + suffix + middle


@pytest.mark.parametrize(
    "infilling",
    [
        FillInMiddle(),
        FillInMiddle(100, 50, 7, "«vor»", "«mitte»", "«日本»"),
        FillInMiddle(unit="word"),
        FillInMiddle(unit="line"),
    ],
)
def test_examples_match_reference_and_round_trip(spark, infilling):
    texts = [*EDGE_CASE_TEXTS, "a <M> b", "<P", "S><", "<<>>", "é", "😀é" * 150_000]
    rows = [(i - 20, text) for i, text in enumerate(texts * 6)]
    rows += [(None, "no id"), (5000, "twice"), (5000, "twice")]
    rows += [
        (6000 + repeats, "a 😀 line\r\n\n" * repeats) for repeats in (1, 2, 3, 40_000)
    ]
    examples = infilling.transform(make_documents(spark, rows))
    result = infilling.restore(examples.withColumnRenamed("text", "source")).collect()
    assert len(result) == len(rows) and {row.form for row in result} == {
        "plain",
        "psm",
        "spm",
    }
    assert any(row.middle_chars == 0 for row in result)
    for row in result:
        text = row.source or ""
        expected = reference_example(infilling, row.doc_id, text)
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert (row.n, row.output_sha256) == (len(text), sha256_hex(row.output))
        assert (row.restored, row.restored_sha256) == (text, sha256_hex(text))
        buffers = [text.encode(), "".join(infilling.sentinels).encode()]
        reassembled = b"".join(
            buffers[p.buffer][p.start :][: p.length] for p in row.pieces
        )
        assert reassembled.decode() == row.output


def test_restore_returns_null_for_malformed_outputs(spark):
    # Synthetic outputs; all but the first two are deliberately malformed.
    rows = [
        ("<S>c<P>a<M>b", "spm", "abc"),
        (None, "plain", ""),
        ("<S>c<P>a<M>b", "psm", None),
        ("<P>a<S>c", "psm", None),
        ("x<P>a<S>c<M>b", "psm", None),
        ("abc", "other", None),
        ("abc", None, None),
    ]
    examples = create_local_frame(
        spark, rows, "output string, form string, expected string"
    )
    for row in FillInMiddle().restore(examples).collect():
        assert row.restored == row.expected
        assert (row.restored_sha256 is None) == (row.expected is None)


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    infilling = FillInMiddle()
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    baseline = infilling.restore(infilling.transform(docs))
    conflicting_df = add_conflicting_columns(
        docs, "n", "FORM", "pieces", "output", "restored", "known", "a.b"
    )
    result = infilling.restore(infilling.transform(conflicting_df))
    assert to_sorted_rows(
        result.select(baseline.drop("pieces").columns)
    ) == to_sorted_rows(baseline.drop("pieces"))
    assert to_sorted_rows(result.select("known", "`a.b`").distinct()) == [
        ("known", "a.b")
    ]
    assert infilling.restore(infilling.transform(docs.limit(0))).collect() == []


@pytest.mark.parametrize(
    "sentinels", [("<", "<M>", "S"), ("ab", "ba", "c"), ("aa", "b", "c")]
)
def test_rejects_sentinels_that_could_overlap(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddle(90, 20, 1, *sentinels)


def test_rejects_unknown_unit():
    with pytest.raises(ValueError, match="unit"):
        FillInMiddle(unit="page")


def test_job_matches_reference_sql_and_transform_avoids_shuffle(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs.INFILLING_EXAMPLES_SQL).fetchall()
    assert to_sorted_rows(jobs.infilling_examples(spark, data_dir)) == sorted(expected)
    docs = jobs.read_table(spark, data_dir, "documents")
    plan = get_executed_plan(FillInMiddle().transform(docs).select("output"))
    assert "Exchange" not in plan and "Python" not in plan
