"""Helpers for building small workspaces and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.learning.blocks import Block
from foldsmith.learning.passes import partial_sums, visits
from foldsmith.learning.table import FoldPlan
from foldsmith.operators.folds import DEFAULT_SEED
from foldsmith.sources.tables import SCHEMAS


def write_workspace(folder, **tables):
    """Write each table's row dicts to Parquet. Omitted columns are null and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


class ArrayTable(FoldPlan):
    """In-memory training table that needs no SparkSession. Labels must be zero-based class indices."""

    spark = None

    def __init__(self, x, y, blocks=1):
        feature_names = map(str, range(x.shape[1]))
        class_counts = np.bincount(y)
        super().__init__(
            feature_names,
            tuple(range(len(class_counts))),
            class_counts,
            1,
            DEFAULT_SEED,
        )
        block_row_ids = np.array_split(np.arange(len(y)), blocks)
        self.blocks = [
            Block.of(ids, x[ids], y[ids], ids[:, None]) for ids in block_row_ids
        ]

    def totals(self, statistic, requests, held_out=False):
        sums = partial_sums(statistic, visits(self.blocks, requests, held_out))
        return [sums.get(index) for index in range(len(requests))]


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(group_id, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def configured(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, round(value, 6) if isinstance(value, float) else value


def _values_match(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (a != a and b != b)
    return a == b


def to_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual, expected):
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _values_match(a, b)
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df):
    """Return the physical plan as text, executing the query first so that the AQE plan is final."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
