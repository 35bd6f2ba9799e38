"""A result store that ingests batches (deliveries) incrementally and writes a receipt per result.

Directory layout::

    fold_results/              keyed table with one row per result key
    receipts/<delivery>/       the outcome of each delivered result
    quarantine/<delivery>/     results whose split or learner isn't registered

Each stored row records its source delivery and the id of the result it replaced. Receipts are
derived from those rows, so retrying a delivery that was interrupted at any point produces the
same receipts.
"""

from __future__ import annotations

import math
import re
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StructType

from foldsmith.operators.ranking import first_row_per_group
from foldsmith.operators.registry import UNRESOLVED
from foldsmith.plans.result_store import RESULT_KEY, get_results_table
from foldsmith.session import run_in_parallel
from foldsmith.sources import files
from foldsmith.sources.keyed_table import ROWS_PER_BUCKET
from foldsmith.sources.outputs import Output
from foldsmith.sources.tables import create_local_frame

# Target number of rows per task, counting both incoming and stored rows.
ROWS_PER_TASK = 1 << 18
DELIVERY_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
RECEIPT_SCHEMA = """
    result_id bigint, delivery string, action string, previous_id bigint, stored_id bigint,
    roc_auc double, mse double, model_path string"""

_IS_REGISTERED = f"(sd_id != {UNRESOLVED} AND algo_id != {UNRESOLVED}) IS TRUE"
_ACTION_EXPR = """CASE
    WHEN stored_id IS NULL THEN 'set_aside'
    WHEN stored_id != result_id THEN 'stale'
    WHEN previous_id IS NULL THEN 'inserted'
    ELSE 'replaced'
END"""


class ResultStore:
    """A store in ``folder`` that keeps the row with the highest ``result_id`` for each key."""

    def __init__(
        self, spark: SparkSession, folder: str, bucket_rows: int = ROWS_PER_BUCKET
    ):
        self.spark = spark
        self.folder = files.to_absolute_path(spark, folder)
        self.results = get_results_table(spark, self.folder, bucket_rows)

    def deliver(self, results: DataFrame, name: str) -> DataFrame:
        """Upsert a batch of any size with the ``fold_results`` schema and return its receipts.

        Only buckets for the incoming keys are read, and only those with a newer result are
        written. A receipt has the result ids stored for its key before and after the upsert,
        selected columns of the current row, and the ``action``: ``inserted``, ``replaced``,
        ``stale`` or ``set_aside``. Redelivery under the same ``name`` is idempotent: it changes
        neither the store nor existing receipts. ``results`` is scanned several times, so it
        should be a materialized table.
        """
        if not DELIVERY_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a delivery's name must match {DELIVERY_NAME_PATTERN.pattern}, not {name!r}"
            )
        num_tasks = self._tasks_for(results.count())
        results = results.coalesce(num_tasks).withColumn("delivery", lit(name))
        valid_df = results.where(_IS_REGISTERED)
        unregistered_df = results.where(f"NOT ({_IS_REGISTERED})")

        def upsert_and_write_receipts() -> DataFrame:
            self.results.upsert(self._newer(valid_df, num_tasks))
            unregistered_ids = unregistered_df.select("result_id", "delivery")
            outcomes = self._read_back(valid_df, num_tasks).unionByName(
                unregistered_ids, allowMissingColumns=True
            )
            receipts = outcomes.coalesce(num_tasks).withColumn(
                "action", expr(_ACTION_EXPR)
            )
            return self._record(
                f"receipts/{name}", receipts.to(StructType.fromDDL(RECEIPT_SCHEMA))
            )

        write_quarantine = partial(self._record, f"quarantine/{name}", unregistered_df)
        return run_in_parallel(self.spark, upsert_and_write_receipts, write_quarantine)[
            0
        ]

    def receipts(self) -> DataFrame:
        """Read the receipts of all deliveries."""
        folder = f"{self.folder}/receipts"
        if not files.exists(self.spark, folder):
            return create_local_frame(self.spark, [], RECEIPT_SCHEMA)
        return self.spark.read.schema(RECEIPT_SCHEMA).parquet(
            folder, recursiveFileLookup=True
        )

    def _tasks_for(self, num_rows: int) -> int:
        """Scale the task count with the rows read, so small batches stay cheap on large clusters."""
        return max(
            math.ceil((num_rows + self.results.rows_around(num_rows)) / ROWS_PER_TASK),
            1,
        )

    def _beside_stored(self, results: DataFrame, num_tasks: int) -> DataFrame:
        """Left join incoming results (alias ``own``) to stored rows (alias ``held``) by key."""
        empty_df = results.selectExpr("*", "bigint(NULL) AS previous_id").limit(0)
        join_condition = reduce(
            and_, (expr(f"own.{name} <=> held.{name}") for name in RESULT_KEY)
        )
        stored = self.results.around(results, default=empty_df)
        # Rows written by a merge rather than a delivery lack the delivery and previous_id columns.
        existing = stored.unionByName(empty_df, allowMissingColumns=True).coalesce(
            num_tasks
        )
        return results.alias("own").join(existing.alias("held"), join_condition, "left")

    def _newer(self, results: DataFrame, num_tasks: int) -> DataFrame:
        latest = self._beside_stored(
            first_row_per_group(results, RESULT_KEY, [desc("result_id")]), num_tasks
        )
        changes = latest.where(
            "held.result_id IS NULL OR own.result_id > held.result_id"
        )
        return changes.selectExpr("own.*", "held.result_id AS previous_id")

    def _read_back(self, results: DataFrame, num_tasks: int) -> DataFrame:
        return self._beside_stored(results, num_tasks).selectExpr(
            "own.result_id",
            "own.delivery",
            "if(held.delivery = own.delivery, held.previous_id, held.result_id) AS previous_id",
            "held.result_id AS stored_id",
            "held.roc_auc",
            "held.mse",
            "held.model_path",
        )

    def _record(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows whose ``result_id`` isn't in ``table`` yet, and return the full table."""
        output = Output(self.spark, f"{self.folder}/{table}")
        if not output.exists():
            return output.replace(df)
        if not (new_rows := df.join(output.read(), "result_id", "left_anti")).isEmpty():
            output.append(new_rows)
        return output.read()
