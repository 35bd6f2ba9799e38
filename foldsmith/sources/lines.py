"""Read text files as numbered lines, the input format of the dataset readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from foldsmith.operators.ranking import SLICE, number_slices
from foldsmith.session import checkpoint_frame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into ``file_name``, ``line_no`` (1-based) and ``line`` columns.

    Large files are read in parallel blocks, and per-block line counts determine each block's
    starting line number. Lines are split on LF only; carriage returns are left for the dataset
    readers to handle.
    """
    # File names are percent-encoded. Escape literal plus signs so they aren't decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines_df = spark.read.text(path, lineSep="\n").select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias(SLICE),
        monotonically_increasing_id().alias("_order"),
        col("value").alias("line"),
    )
    numbered_df = number_slices(lines_df, ["file_name"], ["_order"], "line_no", start=1)
    return checkpoint_frame(numbered_df.select("file_name", "line_no", "line"))
