"""Iterative training for any number of keys at once, with fit state stored in a DataFrame.

The rows of each key, such as a dataset in a folder or a tree node, are split into one or more
*shards* of bounded size, which stay cached on the executors. Its fits are rows of a second
DataFrame. Each pass joins the fits to their key's shards, aggregates the per-shard partial sums,
advances every fit and checkpoints the result. The driver collects only progress counts, so the
number of Spark jobs depends on the longest fit rather than on the number of keys. Sharding also
handles skew: a key with a third of all rows simply has more shards. Once few keys remain active,
only their shards are scanned, so a straggler doesn't force repeated scans of all the data.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from operator import itemgetter
from typing import Any, Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.functions.records import (
    Record,
    map_records,
    limit_arrow_batch_bytes,
    to_batches,
    extend_schema,
)
from foldsmith.learning.passes import (
    PendingWork,
    Work,
    as_requested,
    merged,
    partial_sums,
    visits,
)
from foldsmith.session import (
    checkpoint_frame,
    checkpoint_with_metrics,
    ship_package,
    get_shuffle_partitions,
)

FAN_IN = 64
# Fits that run entirely in one task vary widely in cost, so use more partitions than task slots.
WHOLE_FIT_WAVES = 4
# Cache the active shards separately once they drop to this fraction of all shards.
NARROWING_RATIO = 0.5
# ``state`` holds the pickled continuation of a fit, or its result once ``requests`` is null.
FIT_SCHEMA = "shards int, fit int, requests binary, state binary"
_FIT_STATE_MARKER = -1


def serialize_fit(work: Work) -> Record:
    """Serialise ``work`` into the ``requests`` and ``state`` columns of a fit record."""
    if isinstance(work, PendingWork):
        requests, state = map(cloudpickle.dumps, (work.requests, work.resume))
        return {"requests": requests, "state": state}
    return {"requests": None, "state": cloudpickle.dumps(work)}


class KeyedBlocks:
    """Cached blocks with the ``keys`` columns, a zero-based ``shard`` and serialised ``content``.

    ``deserialize`` converts a shard's contents into the blocks from which fold views select rows.
    Use this class as a context manager to limit the Arrow batch size and unpersist on exit.
    """

    def __init__(
        self,
        blocks: DataFrame,
        keys: Sequence[str],
        deserialize: Callable[[list[bytes]], list],
    ):
        spark = blocks.sparkSession
        ship_package(spark)
        self.keys, self._unpack = list(keys), deserialize
        self._key_schema = blocks.select(*keys).schema
        shard_cols = [*keys, "shard"]
        self._shards, max_shard = blocks.agg(
            count_distinct(*shard_cols), F.max("shard")
        ).first()
        self._levels = next(
            n for n in itertools.count(1) if FAN_IN**n > (max_shard or 0)
        )
        parallelism = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        self._tasks = min(parallelism, max(2 * self._shards - 1, 1))
        partitioned_df = blocks.select(*shard_cols, "content").repartition(
            self._tasks, *shard_cols
        )
        self._blocks = partitioned_df.sortWithinPartitions(*shard_cols).persist()
        self._while_open = ExitStack()

    def __enter__(self) -> Self:
        self._while_open.enter_context(
            limit_arrow_batch_bytes(self._blocks.sparkSession)
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._while_open.close()
        self._blocks.unpersist()

    def schema(self, columns: str) -> StructType:
        """Return a schema with the key columns followed by ``columns``."""
        return extend_schema(self._key_schema, columns)

    def visit(
        self,
        fits_df: DataFrame,
        function: Callable[[Record, list], Iterable[Record]],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``function(fit, blocks)`` to each fit and shard of its key; return the records."""
        deserialize = self._unpack
        arrow_schema = to_arrow_schema(schema)
        shard_cols = [*self.keys, "shard"]

        def process_shard(block_table: pa.Table, fit_table: pa.Table) -> pa.Table:
            blocks = (
                deserialize(sorted(block_table["content"].to_pylist()))
                if len(fit_table)
                else []
            )
            records = (
                record
                for fit in fit_table.to_pylist()
                for record in function(fit, blocks)
            )
            return pa.Table.from_batches(
                to_batches(records, arrow_schema), arrow_schema
            )

        # Replicate fits level by level, so that no single task makes all copies for a large key.
        replicated_df = fits_df.withColumn("shard", lit(0))
        for step in (FAN_IN**level for level in reversed(range(self._levels))):
            stop_expr = f"int(least(shard + {step * FAN_IN}L, shards)) - 1"
            exploded_df = replicated_df.withColumn(
                "shard", expr(f"explode(sequence(shard, {stop_expr}, {step}))")
            )
            replicated_df = exploded_df.repartition(self._tasks, *shard_cols)
        cogrouped = self._blocks.groupBy(*shard_cols).cogroup(
            replicated_df.groupBy(*shard_cols)
        )
        return cogrouped.applyInArrow(process_shard, schema)

    def visit_apart(
        self,
        fits_df: DataFrame,
        function: Callable[[Record, list], Iterable[Record]],
        schema: StructType,
    ) -> DataFrame:
        """Like :meth:`visit`, but for long fits on single-shard keys; copies the shard per fit."""
        deserialize = self._unpack
        arrow_schema = to_arrow_schema(schema)
        fit_cols = [*self.keys, "fit"]

        def process_fit(group: pa.Table) -> pa.Table:
            (fit,) = group.drop_columns("content").slice(0, 1).to_pylist()
            records = function(fit, deserialize(sorted(group["content"].to_pylist())))
            return pa.Table.from_batches(
                to_batches(records, arrow_schema), arrow_schema
            )

        joined_df = self._blocks.drop("shard").join(fits_df.hint("merge"), self.keys)
        partitioned_df = joined_df.repartition(WHOLE_FIT_WAVES * self._tasks, *fit_cols)
        return partitioned_df.groupBy(*fit_cols).applyInArrow(process_fit, schema)

    def complete(self, fits_df: DataFrame) -> DataFrame:
        """Run all fits to completion. ``fits_df`` has the key and ``FIT_SCHEMA`` columns."""
        finished_dfs = [fits_df.limit(0)]
        metrics = expr("count_if(requests IS NULL)"), expr(
            "sum(nvl2(requests, shards, 0))"
        )
        while True:
            fits_df, (n_finished, n_pending_shards) = checkpoint_with_metrics(
                fits_df, *metrics
            )
            running_df = fits_df.where("requests IS NOT NULL")
            if n_finished:
                finished_dfs.append(fits_df.where("requests IS NULL"))
            if (
                not n_pending_shards
                or n_pending_shards <= NARROWING_RATIO * self._shards
            ):
                break
            fits_df = self.advanced(running_df)
        if n_pending_shards:
            active_df = checkpoint_frame(
                self._blocks.join(running_df, self.keys, "left_semi")
            )
            with KeyedBlocks(active_df, self.keys, self._unpack) as active_blocks:
                finished_dfs.append(active_blocks.complete(running_df))
        return checkpoint_frame(
            reduce(DataFrame.union, finished_dfs).coalesce(self._tasks)
        )

    def advanced(self, running_df: DataFrame) -> DataFrame:
        """Advance the running fits by one pass, tree-aggregating ``FAN_IN`` sums at most per group."""
        fit_cols = [*self.keys, "fit"]
        schema = self.schema("fit int, shard int, sums binary")
        sums_df = self.visit(running_df.drop("state"), _compute_shard_sums, schema)
        for _ in range(1, self._levels):
            bucketed_df = sums_df.withColumn("shard", expr(f"int(shard div {FAN_IN})"))
            sums_df = self._reduced(
                bucketed_df, [*fit_cols, "shard"], "sums", _compute_subtotal, schema
            )
        state_df = running_df.drop("requests").withColumn(
            "shard", lit(_FIT_STATE_MARKER)
        )
        combined_df = state_df.unionByName(sums_df, allowMissingColumns=True)
        return self._reduced(
            combined_df, fit_cols, "shard", _resume_fit, self.schema(FIT_SCHEMA)
        )

    def _reduced(
        self,
        df: DataFrame,
        group_cols: list[str],
        order: str,
        function: Callable,
        schema: StructType,
    ) -> DataFrame:
        """Reduce each group to one record by streaming its sorted rows through ``function``."""
        sorted_df = df.repartition(self._tasks, *group_cols).sortWithinPartitions(
            *group_cols, order
        )
        return map_records(
            sorted_df, partial(_map_groups, itemgetter(*group_cols), function), schema
        )


def _map_groups(
    key: Callable, function: Callable, records: Iterator[Record]
) -> Iterator[Record]:
    return (function(group) for _, group in itertools.groupby(records, key))


def _compute_shard_sums(fit: Record, blocks: list) -> Iterator[Record]:
    sums = partial_sums(as_requested, visits(blocks, pickle.loads(fit.pop("requests"))))
    yield fit | {"sums": cloudpickle.dumps(sums)}


def _merge_sums(records: Iterable[Record]) -> dict[int, Any]:
    return reduce(merged, (pickle.loads(record["sums"]) for record in records), {})


def _compute_subtotal(records: Iterator[Record]) -> Record:
    first = next(records)
    return first | {
        "sums": cloudpickle.dumps(_merge_sums(itertools.chain([first], records)))
    }


def _resume_fit(records: Iterator[Record]) -> Record:
    fit, totals = next(records), _merge_sums(records)
    resume = pickle.loads(fit["state"])
    return fit | serialize_fit(resume([totals[index] for index in range(len(totals))]))
