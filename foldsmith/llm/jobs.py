"""Jobs that run the corpus operators on full workspace tables. Each takes (spark, data_dir).

Jobs that tokenize read their vocabulary from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    length,
    lit,
    regexp_replace,
    sha2,
    try_element_at,
)

from foldsmith.llm import bpe, quality
from foldsmith.llm.best_fit import BestFitPacker
from foldsmith.llm.frames import stored, split_words
from foldsmith.llm.html_text import extract_main_text
from foldsmith.llm.infilling import FillInMiddle
from foldsmith.llm.language_model import LanguageModel
from foldsmith.llm.line_dedup import remove_repeated_chunks
from foldsmith.llm.near_dedup import NearDuplicateDetector
from foldsmith.llm.neighbours import TreeIndex
from foldsmith.llm.packing import HarmonicPacker
from foldsmith.llm.substring_dedup import remove_repeated_passages
from foldsmith.llm.tokenizing import TokenizerFile
from foldsmith.llm.url_filter import ALLOW, BLOCK, HostRule, judge_urls, mine_rules
from foldsmith.session import repartition_if_small

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
BASE_RULES = ("n_words", "repeated_word_share")
HOST_RULES = (
    HostRule(BLOCK, "net", "/"),
    HostRule(ALLOW, "example.net", "/en/"),
    HostRule(BLOCK, "example.com", "/de/"),
    HostRule(ALLOW, "org", "/fr/"),
)
# DuckDB SQL equivalent of :func:`infilling_examples`.
INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS t, length(t) AS n,
        [('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN n = 0 OR regexp_matches(t, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || t[:a] AS p, '<M>' || t[a + 1:b] AS m, '<S>' || t[b + 1:] AS s
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars,
    if(form = 'plain', NULL, b - a) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN t WHEN 'psm' THEN p || s || m ELSE s || p || m END)
        AS output_sha256,
    sha256(t) AS restored_sha256
FROM cut
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` from ``<data_dir>/<name>.parquet``, or all columns if none are given."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )


def _words_digest(text_column: str) -> Column:
    return sha2(concat_ws(" ", split_words(col(text_column))), 256)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning both digests and token and character counts."""
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    docs = _read_texts(spark, data_dir)
    return bpe.encode(
        docs, vocabulary, offsets=True, packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("stops", lit(-1)), lit(0))
        .cast("bigint")
        .alias("n_chars"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, with calibration metrics."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 50 == 0)
    index = TreeIndex.build(embeddings)
    calibration = index.calibrate(queries, k=5)
    return index.search(queries, 5, calibration.visits).withColumns(
        {
            "leaf_visits": lit(calibration.visits),
            "calibrated_recall": lit(calibration.recall),
        }
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a byte model and a unigram baseline trained on an 80% split."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = _read_texts(spark, data_dir).withColumn("held_out", is_held_out)
    model = LanguageModel.train(docs.where("NOT held_out"))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    return NearDuplicateDetector(shingle_words=4).components(
        _read_texts(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, data_dir), window=35)
    kept_sha256 = _words_digest("text").alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results; ``base_failed`` flags short or repetitive text."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    return quality.assess_quality(docs, language_column="lang").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    vocabulary = bpe.Vocabulary.from_tokenizer_file(
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    packed_df = HarmonicPacker().pack(
        _read_texts(spark, data_dir), vocabulary, per_piece=_with_checksums
    )
    return packed_df.select(*PIECE_COLUMNS, "size_class")


def best_fit_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return piece positions from best-fit packing, which splits only oversized documents."""
    tokenizer = TokenizerFile.read(tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir))
    packing = BestFitPacker().pack(
        _read_texts(spark, data_dir), tokenizer, per_piece=_with_checksums
    )
    return packing.pieces


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM form and splits, with digests of the output and restored text."""
    infilling = FillInMiddle()
    examples = infilling.transform(_read_texts(spark, data_dir)).drop("text", "pieces")
    return infilling.restore(examples).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = repartition_if_small(
        read_table(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def labelled_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs of pages matching a labelled document, ``blocked`` if it is toxic or low quality.

    Page and document ids are unrelated, so the join key is a digest of the words in the text,
    computed both with and without the page's headline.
    """
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    doc_digests = _read_texts(spark, data_dir).select(
        "doc_id", _words_digest("text").alias("digest")
    )
    is_blocked = F.max((col("toxic") == 1) | (col("quality") == 0)).alias("blocked")
    digest_labels = doc_digests.join(labels, "doc_id").groupBy("digest").agg(is_blocked)
    pages = page_texts(spark, data_dir).where("n_chars > 0")
    pages = pages.withColumn("body", regexp_replace("text", r"\A[^\n]*\n", ""))
    join_keys = array_distinct(array(_words_digest("text"), _words_digest("body")))
    page_digests = pages.select("url", explode(join_keys).alias("digest"))
    return page_digests.join(stored(digest_labels, "verdicts"), "digest").select(
        "url", "blocked"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by ``HOST_RULES``, falling back to rules mined from labels."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    classified_df = judge_urls(
        pages, HOST_RULES, mine_rules(labelled_urls(spark, data_dir))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )
