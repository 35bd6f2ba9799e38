from collections import Counter

import pytest

from foldsmith.llm import jobs, quality
from foldsmith.sources.tables import create_local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    add_conflicting_columns,
    words,
)
from tests.support import get_executed_plan

CLEAN_TEXT = " ".join(f"the {word}" for word in random_words(0, 60))


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_python_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a\n\na\n \n \na \na", "a a a a", "<#> a|b"]
    texts.append(" ".join(random_words(0, 100_000, 60)))
    texts += [" ".join(random_words(seed, seed, 3)) for seed in range(40)]
    rows = collect_by_id(
        quality.assess_quality(make_documents(spark, enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= rows[doc_id].asDict().items()
    assert rows[0].failed_rules == rows[1].failed_rules == ["n_words"]


def test_each_rule_rejects_violating_text(spark):
    # Variants of one synthetic text, each built to fail exactly one rule.
    lines = [f"the {word}" for word in random_words(0, 60)]
    violations = {
        "n_words": "the short one",
        "repeated_word_share": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "mean_word_length": CLEAN_TEXT.replace("w", "w" * 40),
        "symbols_per_word": CLEAN_TEXT.replace("w", "#"),
        "capital_share": CLEAN_TEXT.replace("w", "WWWWWW"),
        "stop_word_share": CLEAN_TEXT.replace("the", "eht"),
        "duplicate_line_share": CLEAN_TEXT + "\nagain" * 5,
        "bullet_line_share": "\n".join(f"- {line}s" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}..." for line in lines),
    }
    rows = collect_by_id(
        quality.assess_quality(
            make_documents(spark, enumerate([*violations.values(), CLEAN_TEXT]))
        )
    )
    assert [rows[n].failed_rules for n in range(len(rows))] == [
        *([name] for name in violations),
        [],
    ]
    assert [rows[n].kept for n in range(len(rows))] == [False] * len(violations) + [
        True
    ]


def test_bounds_are_inclusive_and_unsupported_languages_skip_stop_word_rule(spark):
    rows = [(1, "x q", "fi"), (2, "x q", "en"), (3, "x q", None)]
    rows += [(4, "x", "fi"), (5, "x q z", "fi")]
    docs = create_local_frame(spark, rows, "doc_id int, text string, lang string")
    rules = [
        quality.QualityRule("n_words", 2, 2),
        quality.QualityRule("stop_word_share", at_least=0.1),
    ]
    assert list(
        collect_by_id(quality.filter_by_quality(docs, rules, language_column="lang"))
    ) == [1]
    assert quality.filter_by_quality(docs, []).count() == 5
    with pytest.raises(ValueError, match="unknown measure"):
        quality.QualityRule("beauty")


def test_handles_duplicates_null_ids_column_conflicts_and_empty_input(spark):
    rows = [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None)]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "kept", "n_words", "column_0"
    )
    filtered_df = quality.filter_by_quality(docs)
    expected_values = (CLEAN_TEXT, "kept", "n_words", "column_0")
    assert [tuple(row)[1:] for row in filtered_df.collect()] == [expected_values] * 3
    assert sorted(row.kept for row in quality.assess_quality(docs).collect()) == [
        False,
        True,
        True,
        True,
    ]
    assert quality.assess_quality(make_documents(spark, [])).collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_executed_plan(
        quality.filter_by_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_quality_job_matches_reference_counts_and_labels(
    spark, data_dir, texts, labels
):
    rows = collect_by_id(jobs.quality_verdicts(spark, data_dir))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        row = rows[doc_id]
        assert reference_counts(text).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        (rows[n], label["quality"]) for n, label in labels.items() if n in rows
    ]
    confusion_matrix = Counter(
        (quality_label, row.kept)
        for row, quality_label in labeled_rows
        if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
