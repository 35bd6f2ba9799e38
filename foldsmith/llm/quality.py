"""Heuristic quality rules: a table of thresholds, compiled into one Spark projection.

The rules use only built-in expressions, so they need no shuffle and no Python on the executors,
and they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from foldsmith.functions.names import quoted
from foldsmith.llm.frames import WORD_PATTERN, let, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
POSITION_BITS = 31

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was with on as by be this are at from have not",
    "de": "der die und in den von das zu sich mit auf des für im ist nicht dem ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par au pas sur avec",
    "es": "de la que el en y los las se del por un con no una es al para su lo",
}

# Measures a rule can check, derived from a text's counts. A ratio with a zero denominator is null.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda counts: counts["n_words"],
    "mean_word_length": lambda counts: try_divide(
        counts["word_chars"], counts["n_words"]
    ),
    "symbols_per_word": lambda counts: try_divide(
        counts["n_symbols"], counts["n_words"]
    ),
    "capital_share": lambda counts: try_divide(
        counts["n_capitals"], counts["word_chars"]
    ),
    "stop_word_share": lambda counts: try_divide(
        counts["n_stop_words"], counts["n_words"]
    ),
    "repeated_word_share": lambda counts: try_divide(
        counts["n_repeat_words"], counts["n_words"]
    ),
    "duplicate_line_share": lambda counts: try_divide(
        counts["n_dup_lines"], counts["n_lines"]
    ),
    "bullet_line_share": lambda counts: try_divide(
        counts["n_bullet_lines"], counts["n_lines"]
    ),
    "ellipsis_line_share": lambda counts: try_divide(
        counts["n_ellipsis_lines"], counts["n_lines"]
    ),
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """A document passes if ``measure`` is within the inclusive bounds or is null."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {sorted(MEASURES)}"
            )

    def fails(self, counts: Column) -> Column:
        """Return whether a text with these counts violates the rule."""
        value = MEASURES[self.measure](counts)
        out_of_bounds = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return coalesce(out_of_bounds, lit(False))


DEFAULT_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("repeated_word_share", at_most=0.5),
    QualityRule("mean_word_length", at_least=2.5, at_most=12),
    QualityRule("symbols_per_word", at_most=0.2),
    QualityRule("capital_share", at_most=0.3),
    QualityRule("stop_word_share", at_least=0.03),
    QualityRule("duplicate_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    stop_words: Mapping[str, str] = STOP_WORDS,
    text_column: str = "text",
    language_column: str | None = None,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``failed_rules`` (measure names) and a ``kept`` flag to each row.

    Lines are split on line feeds and counted only if they contain a word; a duplicate line equals
    an earlier one. Repeated words are those in a trigram that occurs more than once in the text.
    Stop words from all listed languages are counted, but the count is null for rows whose
    ``language_column`` holds an unlisted language.

    Null or empty text has zero counts and null ratios, so only a rule on ``n_words`` can reject it.
    Long texts are not truncated. Bounds are inclusive. Each row is evaluated independently,
    regardless of its id or any duplicates. Input columns with the same name as an output column
    are replaced.
    """
    has_stop_words = lit(True)
    if language_column:
        language = col(quoted(language_column))
        has_stop_words = language.isNull() | language.isin(list(stop_words))
    all_stop_words = {word for words in stop_words.values() for word in words.split()}
    case_variants = sorted(
        all_stop_words | {word.capitalize() for word in all_stop_words}
    )

    def evaluate_rules(counts: Column) -> Column:
        violations = [when(rule.fails(counts), rule.measure) for rule in rules]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    assessment = let(
        _compute_text_counts(col(quoted(text_column)), case_variants, has_stop_words),
        evaluate_rules,
    )
    base_df = docs.drop(*COUNT_COLUMNS, "failed_rules", "kept")
    # A generator evaluates the expression once per row, even when a filter uses several fields.
    return base_df.select("*", inline(array(assessment)))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES, **options
) -> DataFrame:
    """Return the rows that pass all ``rules``, unchanged. See :func:`assess_quality` for ``options``."""
    temp_columns = [f"column_{position}" for position in range(len(docs.columns))]
    column_mapping = dict(zip(map(str.lower, docs.columns), temp_columns, strict=True))
    resolved_options = {"text_column": "text"} | options
    for option in ("text_column", "language_column"):
        if resolved_options.get(option):
            resolved_options[option] = column_mapping[resolved_options[option].lower()]
    assessed_df = assess_quality(docs.toDF(*temp_columns), rules, **resolved_options)
    return assessed_df.where("kept").select(*temp_columns).toDF(*docs.columns)


def _compute_text_counts(
    text: Column, stop_words: Sequence[str], has_stop_words: Column
) -> Column:
    text = coalesce(text, lit(""))

    def count_if(items: Column, condition: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, condition))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": when(
                has_stop_words, count_if(words, lambda w: w.isin(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_if(
                lines, lambda line: left(line, lit(2)).rlike("[-*•] ")
            ),
            "n_ellipsis_lines": count_if(
                lines, lambda x: x.endswith("...") | x.endswith("…")
            ),
        }
        return struct(
            *(values[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    The first pass finds candidates by sorting integer keys, with the n-gram's hash in the high bits
    and its position in the low bits. Only those few candidates are then sorted by their text, which
    rules out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def encode_key(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), POSITION_BITS) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    candidates = _filter_duplicates(
        transform(start_words, encode_key), lambda key: shiftright(key, POSITION_BITS)
    )
    duplicates = _filter_duplicates(
        transform(candidates, decode_key), lambda ngram: ngram["words"]
    )
    positions = transform(
        duplicates,
        lambda ngram: array(
            *(ngram["start"] + offset for offset in range(REPEAT_WINDOW))
        ),
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep only the items whose ``key`` is duplicated. The key must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
