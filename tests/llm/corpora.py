"""Small corpora. All texts here are made up for the tests, the garbled ones included."""

import random
import re
import string

from pyspark.sql.functions import lit

from foldsmith.sources.tables import create_local_frame
from tests.support import configured, get_executed_plan

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tTHREE",
    "\n\nleading and trailing\n\n",
    "Ünïcödé\u00a0stays\u2003whole 日本語 😀😀 é e\u0301 \x85 \x1c \x00 nul",
    "x" * 3000,
    "la " * 400,
    "it's  they'RE\u3000 \n 'll 1234 <|endoftext|> a'b",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count, vocab_size=5000):
    """Return ``count`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs."""
    return create_local_frame(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(num_partitions)


def add_conflicting_columns(df, *names):
    """Add columns that collide with operators' internal column names, each set to its own name."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_joins_on_skewed_input(spark, operator):
    """Return the plan lines of ``operator``'s joins to the texts when one row is half of the input."""
    rows = [(n, "\n".join(random_words(n, 60))) for n in range(2000)]
    docs_df = make_documents(spark, rows + rows[:1] * 2000, 8)
    aqe_prefix = "spark.sql.adaptive"
    with (
        configured(
            spark, f"{aqe_prefix}.skewJoin.skewedPartitionThresholdInBytes", "1"
        ),
        configured(spark, f"{aqe_prefix}.skewJoin.skewedPartitionFactor", "1"),
        configured(spark, f"{aqe_prefix}.advisoryPartitionSizeInBytes", "40000"),
    ):
        plan = get_executed_plan(operator(docs_df))
    return [line for line in plan.split("\n") if "Join" in line and "_spread" in line]
