"""Tests that Arrow batch size is capped for large rows and the session config is restored afterwards."""

import pyarrow as pa

from foldsmith.functions.records import (
    ARROW_MAX_BYTES_CONF,
    BATCH_BYTES,
    limit_arrow_batch_bytes,
)
from foldsmith.learning.keyed import KeyedBlocks
from foldsmith.learning.table import TrainingTable
from tests.support import configured

ROW_BYTES = 1 << 20


def max_batch_rows(spark):
    df = spark.range(0, 40, 1, 1).selectExpr(
        f"rpad(string(id), {ROW_BYTES}, 'x') AS content"
    )
    sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    return max(row.n for row in sizes_df.collect())


def test_batch_size_is_limited_in_keyed_blocks_context(spark):
    blocks_df = spark.range(1).selectExpr("id", "0 AS shard", "binary('') AS content")
    with KeyedBlocks(blocks_df, ["id"], list):
        with limit_arrow_batch_bytes(spark):
            pass
        assert max_batch_rows(spark) < BATCH_BYTES + 2 * ROW_BYTES
    assert spark.conf.get(ARROW_MAX_BYTES_CONF, None) is None


def test_existing_session_limit_is_preserved(spark):
    with configured(spark, ARROW_MAX_BYTES_CONF, "1000000"):
        original_limit = spark.conf.get(ARROW_MAX_BYTES_CONF)
        with limit_arrow_batch_bytes(spark):
            assert spark.conf.get(ARROW_MAX_BYTES_CONF) == original_limit
        assert spark.conf.get(ARROW_MAX_BYTES_CONF) == original_limit


def test_batch_size_is_limited_in_training_table_context(spark):
    df = spark.range(20).selectExpr("id AS row_id", "id / 2 AS x", "id % 2 AS y")
    with TrainingTable(df, "y", ["x"]):
        assert max_batch_rows(spark) < BATCH_BYTES + 2 * ROW_BYTES
    assert spark.conf.get(ARROW_MAX_BYTES_CONF, None) is None
