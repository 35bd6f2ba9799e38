"""Tests for how passes over a training table scale, using lowered size limits to simulate large data."""

import numpy as np
import pytest
from pyspark import SparkContext, TaskContext

from foldsmith.learning import blocks
from foldsmith.learning.sides import AggregateRequest
from foldsmith.learning.table import TrainingTable


@pytest.fixture
def frame(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    return spark.range(600).selectExpr("id AS row_id", "id / 2 AS x", "id % 2 AS y")


def test_task_count_is_multiple_of_default_parallelism(frame, monkeypatch):
    monkeypatch.setattr(blocks, "PARTITION_BYTES", 6000)
    with TrainingTable(frame, "y", ["x"]) as table:
        assert table.tasks == 6


def test_aggregation_works_before_and_after_unpersist(frame):
    with TrainingTable(frame, "y", ["x"]) as table:
        assert table._blocks.is_cached
        for _ in range(2):
            assert table.totals(
                lambda rows, _: len(rows.y), [AggregateRequest(table.whole())]
            ) == [600]
            table._blocks.unpersist(blocking=True)


def test_large_aggregates_are_reduced_on_executors(frame):
    class ExecutorOnlyCount(int):
        def __add__(self, other):
            assert TaskContext.get(), "added on the client"
            return type(self)(np.add(int(self), int(other)))

    with TrainingTable(frame, "y", ["x"]) as table:
        requests = [
            AggregateRequest(table.whole(), factor, size=8 << 20) for factor in (1, 2)
        ]
        assert table.totals(
            lambda rows, factor: ExecutorOnlyCount(factor * len(rows.y)), requests
        ) == [600, 1200]
