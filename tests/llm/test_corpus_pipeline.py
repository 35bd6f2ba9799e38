from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, random_words, words

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "n_removed": pa.string(),
    }
)


def make_sentence(seed, count):
    indexed_words = enumerate(random_words(seed, count))
    return " ".join(f"the {word}" if n % 4 == 1 else word for n, word in indexed_words)


def write_corpus_workspace(directory, rows):
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": text and len(text) or 0,
            "n_removed": "mine",
        }
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), directory / "documents.parquet"
    )
    return str(directory)


def test_each_stage_removes_its_targets_and_preserves_clean_documents(spark, tmp_path):
    block = "\n".join(make_sentence(f"line {n}", 6) for n in range(30))
    passage = make_sentence("passage", 48)
    texts = {doc_id: make_sentence(doc_id, 80) for doc_id in range(10)} | {
        10: f"{make_sentence(10, 80)}\n{block}",
        11: f"{make_sentence(11, 80)}\n{block}",
        12: make_sentence(0, 80) + " extra",
        13: make_sentence(1, 80),
        14: f"{make_sentence(14, 60)} {passage}",
        15: f"{passage} {make_sentence(15, 60)}",
        16: make_sentence(16, 50_000),
    }
    edge_case_rows = [
        (2, texts[2]),
        (None, make_sentence("nameless", 80)),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    rows = [*texts.items(), *edge_case_rows]
    pieces = corpus_pipeline.run(
        spark, write_corpus_workspace(tmp_path, rows), f"{tmp_path}/out"
    ).collect()

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:4]]
    stage_dfs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names]
    assert all(stage_df.columns == SCHEMA.names for stage_df in stage_dfs)
    assert {row.doc_id for row in stage_dfs[0].collect()} == {*texts, None}
    line_deduped = {row.doc_id: row.text for row in stage_dfs[1].collect()}
    assert line_deduped[10] == texts[10] and line_deduped[11].count("\n") < 8
    assert collect_by_id(stage_dfs[2]).keys() == {*texts, None} - {12, 13}
    final_rows = collect_by_id(stage_dfs[3])
    assert all(final_rows[doc_id].text == texts[doc_id] for doc_id in (*range(11), 16))
    assert [words(final_rows[n].text) for n in (14, 15)] == [
        words(make_sentence(n, 60)) for n in (14, 15)
    ]
    assert all(
        row.n_chars == len(row.text) and row.n_removed == "mine"
        for row in final_rows.values()
    )
    assert {piece.doc_id for piece in pieces} == final_rows.keys()


def test_multiline_near_duplicates_and_short_remainders_are_not_packed(spark, tmp_path):
    footer = f"{make_sentence('legal', 15)}\n{make_sentence('notice', 15)}"
    rows = []
    for doc_id in range(8):
        lines = [
            make_sentence(f"{doc_id} {line_index}", 16) for line_index in range(12)
        ]
        rows.append((doc_id, "\n".join([*lines, footer])))
        for line_index in (doc_id, doc_id + 1, doc_id + 3):
            lines[line_index] += " edited"
        rows.append((100 + doc_id, "\n".join([*lines, footer])))
    passage = make_sentence("passage", 60)
    rows += [
        (200, f"{make_sentence(200, 20)}\n{footer}"),
        (201, f"{make_sentence(201, 30)} {passage}"),
    ]
    rows.append((8, f"{passage} {make_sentence(8, 90)}"))
    pieces = corpus_pipeline.run(
        spark, write_corpus_workspace(tmp_path, rows), f"{tmp_path}/out"
    ).collect()
    assert spark.read.parquet(f"{tmp_path}/out/quality_rules").count() == len(rows)
    assert {piece.doc_id for piece in pieces} == set(range(9))
    final_rows = collect_by_id(spark.read.parquet(f"{tmp_path}/out/substring_dedup"))
    assert [final_rows[n].text.count("\n") for n in range(8)] == [13] + [11] * 7


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    extra_rows = [
        (None, make_sentence("nameless", 80)),
        *[(50, make_sentence("twice", 20))] * 2,
    ]
    directory = write_corpus_workspace(
        tmp_path, [*enumerate(EDGE_CASE_TEXTS), *extra_rows]
    )
    result = stage(
        spark, spark.read.parquet(f"{directory}/documents.parquet"), directory
    ).collect()
    input_counts = Counter([*range(len(EDGE_CASE_TEXTS)), None, 50, 50])
    dropped_by_stage = {
        "quality_rules": input_counts - Counter([None]),
        "near_dedup": Counter([50]),
        "substring_dedup": Counter([EDGE_CASE_TEXTS.index("la " * 400)]),
    }
    output_counts = Counter(
        row.doc_id for row in result if name != "packing" or row.start == 0
    )
    assert output_counts == input_counts - dropped_by_stage.get(name, Counter())


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_workspace(tmp_path, [])).collect() == []
    )
