"""Tests for the skew-resistant window and join operators on groups that span many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    median,
    rank,
    row_number,
    spark_partition_id,
)

from foldsmith.operators.folds import stratified_folds
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.ranking import (
    exact_median,
    first_row_per_group,
    with_position,
    with_running_total,
)
from foldsmith.operators.snapping import snap_to_labels
from tests.support import assert_same_rows, get_executed_plan

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key."""
    return spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 7, id % 101) AS key",
        "double(pmod(hash(id), 900)) / 4 AS value",
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.usefixtures("no_broadcasts")
class TestWithoutBroadcasts:
    def test_positions_match_row_number(self, skewed):
        order_by = [desc("value"), col("id")]
        actual = with_position(skewed, ["key"], order_by, "n", start=1).select(
            *skewed.columns, "n"
        )
        expected_col = row_number().over(Window.partitionBy("key").orderBy(*order_by))
        assert_same_rows(actual, skewed.withColumn("n", expected_col))
        assert max_partition_rows(actual) < NUM_ROWS / 2

    def test_tied_positions_match_rank(self, skewed):
        actual = with_position(
            skewed, ["key"], [col("value")], "n", start=1, ties_share=True
        )
        expected_col = rank().over(Window.partitionBy("key").orderBy("value"))
        assert_same_rows(actual.select("id", "n"), skewed.select("id", expected_col))

    def test_running_totals(self, skewed):
        actual = with_running_total(skewed, ["key"], [col("value")], col("id"), "total")
        expected_col = F.sum("id").over(Window.partitionBy("key").orderBy("value"))
        assert_same_rows(
            actual.select("id", "total"), skewed.select("id", expected_col)
        )

    def test_medians_are_exact(self, skewed):
        actual = exact_median(
            skewed.groupBy("key", "value").count(), ["key"], "value", "median"
        )
        assert_same_rows(actual, skewed.groupBy("key").agg(median("value")))

    def test_median_across_partition_boundary(self, spark):
        counts_df = spark.range(8).selectExpr(
            "0 AS key", "double(id) AS value", "3L AS count"
        )
        assert exact_median(counts_df, ["key"], "value", "median").first().median == 3.5

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_regular_join(self, spark, skewed, how):
        df = skewed.withColumn("key", expr("nullif(key, 99)"))
        lookup_df = spark.range(160).selectExpr("int(id div 2) AS key", "id AS detail")
        joined_df = lookup_join(df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        assert max_partition_rows(joined_df) < joined_df.count() / 3

    def test_duplicate_hot_key_rows_are_spread_across_partitions(self, spark):
        df = spark.range(8000, numPartitions=2).selectExpr("greatest(id, 3999) AS key")
        joined_df = lookup_join(
            df, spark.range(8000).selectExpr("id AS key", "-id AS detail"), ["key"]
        )
        assert joined_df.count() == 8000 and max_partition_rows(joined_df) < 2000

    def test_stratified_folds_spread_large_class_across_partitions(self, skewed):
        folds_df = stratified_folds(skewed, ["key"], 4, key="id")
        window = Window.partitionBy("key").orderBy(expr("md5('42:1:' || id)"))
        expected = skewed.select("id", (row_number().over(window) - 1) % 4 + 1)
        assert_same_rows(folds_df.select("id", "fold"), expected)
        assert max_partition_rows(folds_df) < NUM_ROWS / 4


def test_small_lookup_table_is_broadcast(spark, skewed):
    plan = get_executed_plan(
        lookup_join(skewed, spark.range(50).selectExpr("id AS key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_first_row_per_group_reduces_before_shuffle(skewed):
    plan = get_executed_plan(first_row_per_group(skewed, ["key"], ["value", "id"]))
    assert plan.index("Exchange") < plan.index("Partial")


def test_snap_to_labels_is_consistent_for_high_cardinality_groups(spark, skewed):
    prediction_expr = "CASE id % 50 WHEN 0 THEN NULL WHEN 2 THEN double('nan') ELSE id % 1900 / 8 - 5 END"
    df = skewed.selectExpr(
        "key", "id", "value AS label", f"{prediction_expr} AS prediction"
    )
    groups_df = spark.range(20).selectExpr("id AS key")
    high_limit_df, low_limit_df = (
        snap_to_labels(df, groups_df, limit) for limit in (NUM_ROWS, 50)
    )
    assert_same_rows(
        low_limit_df.select("id", "snapped"), high_limit_df.select("id", "snapped")
    )
