"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's full
output. All but the last preserve the schema of ``docs``: ``n_chars`` is updated to match the text,
and other columns pass through unchanged, whatever their names. Documents that deduplication
shortens to fewer than 50 words are dropped.

Every stage handles long texts without truncation and accepts an empty DataFrame. The first stage
drops null and empty texts; later stages leave them unchanged or pack them as a single end token.
IDs may be null, ties are broken by the lowest ID, and the third stage removes duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from foldsmith.llm import bpe, jobs, quality
from foldsmith.llm.frames import split_words
from foldsmith.llm.line_dedup import remove_repeated_chunks
from foldsmith.llm.near_dedup import NearDuplicateDetector
from foldsmith.llm.packing import HarmonicPacker
from foldsmith.llm.substring_dedup import remove_repeated_passages
from foldsmith.session import make_unique_path, repartition_if_small

MIN_WORDS = 50


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    language_column = "lang" if "lang" in docs.columns else None
    return quality.filter_by_quality(docs, language_column=language_column)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate blocks of lines, keeping the first; leave near-duplicates to the next stage."""
    dedup_fn = partial(remove_repeated_chunks, spare_near_copies=True)
    return _apply_text_dedup(docs, dedup_fn, "n_removed_lines")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of near-duplicates (80% overlap of 5-word shingles)."""
    return NearDuplicateDetector(shingle_words=5, percent=80).keep_one(
        repartition_if_small(docs)
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated passages of 50 or more words."""
    return _apply_text_dedup(
        repartition_if_small(docs), remove_repeated_passages, "n_removed"
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token IDs."""
    vocabulary = bpe.Vocabulary.from_tokenizer_file(
        jobs.tokenizer_path(jobs.TOKENIZER_FILE)
    )
    packed_df = HarmonicPacker().pack(repartition_if_small(docs), vocabulary)
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(
        *jobs.PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage is materialized as Parquet at ``<output>/<stage>`` and read back, so a failure loses
    at most one stage of work. ``output`` must be a new path; it defaults to a unique path in the
    session's shared directory.
    """
    output = output or make_unique_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{name}")
    return docs


def _apply_text_dedup(
    docs: DataFrame,
    dedup_fn: Callable[[DataFrame], DataFrame],
    removed_count_column: str,
) -> DataFrame:
    """Apply ``dedup_fn``, drop documents it shortens below ``MIN_WORDS`` and update ``n_chars``.

    ``removed_count_column`` is the column in which ``dedup_fn`` reports removals per document.
    """
    core_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in core_columns else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduped_df = dedup_fn(docs.toDF(*aliases))
    deduped_df = deduped_df.where(
        (col(removed_count_column) == 0) | (size(split_words(col("text"))) >= MIN_WORDS)
    )
    if "n_chars" in aliases:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col(removed_count_column) > 0, text_length).otherwise(
            col("n_chars")
        )
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.select(*aliases).toDF(*docs.columns)
