"""The cached training table and the aggregations that learners run over it.

Rows are assigned to folds once, shuffled once and cached in blocks of a few thousand rows. Each
training set is a lazy :class:`Side`, so one scan of the blocks serves every fold of every
configuration. Tasks reduce their blocks to model-sized partial aggregates, which Spark merges with
``treeReduce`` or ``reduceByKey``, as MLlib does. Passes keep no state on the executors and the
blocks are checkpointed, so recovering from a lost executor only requires rereading its blocks.
"""

from __future__ import annotations

import copy
import functools
import itertools
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from foldsmith.functions.labels import class_at
from foldsmith.functions.matrices import to_list_array
from foldsmith.functions.names import quoted
from foldsmith.functions.records import limit_arrow_batch_bytes
from foldsmith.learning.blocks import BLOCK_SCHEMA, Block, build_blocks
from foldsmith.learning.passes import Statistic, merged, partial_sums, visits
from foldsmith.learning.preparation import Preparation
from foldsmith.learning.sides import AggregateRequest, RowBatch, Side, derive_seed
from foldsmith.learning.stage import SplitData
from foldsmith.operators.folds import DEFAULT_SEED
from foldsmith.operators.preparation import assemble, drop_incomplete, fill_missing
from foldsmith.session import checkpoint_frame, ship_package, get_shuffle_partitions

PASS_BYTES = 128 << 20
MAX_FAN_IN = 32
# Partial sums are collected directly to the driver only if their total size is within this limit.
MAX_COLLECT_BYTES = 32 << 20
TASKS_PER_SLOT = 4
WEIGHT_UPDATES_PER_CHECKPOINT = 8

_ROW_SCHEMA = (
    "side int, row_id bigint, label double, features array<double>, weight double"
)


class FoldPlan:
    """The train/test splits of a dataset, derived from its class counts alone."""

    def __init__(
        self,
        features: Iterable[str],
        classes: tuple | None,
        class_counts: np.ndarray,
        repetitions: int,
        seed: int,
    ):
        self.features = tuple(features)
        self.classes = classes
        self.seed = seed
        self._totals = class_counts
        self._repetitions = repetitions
        self._sides: dict[tuple[int, int, int], Side] = {}

    def sides(self, split: SplitData) -> dict[int, Side]:
        """Return the fold views of ``split`` that have test rows, keyed by ``file_id``."""
        if split.repetitions > self._repetitions:
            raise ValueError(f"the table was not dealt for {split}")
        rep_folds = itertools.product(
            range(1, split.repetitions + 1), range(1, split.folds + 1)
        )
        views = (self._side(split.folds, rep, fold) for rep, fold in rep_folds)
        return {
            file_id: view for file_id, view in enumerate(views, 1) if view.test_rows
        }

    def whole(self) -> Side:
        """Return the view that trains on all rows, with none held out."""
        return self._side(1, 1, 0)

    def training_folds(self, side: Side) -> list[Side]:
        """Return the views whose held-out rows partition the training rows of ``side``."""
        views = (
            self._side(side.folds, side.rep, fold + 1) for fold in range(side.folds)
        )
        return [view for view in views if view.fold != side.fold and view.test_rows]

    def _side(self, folds: int, rep: int, fold: int) -> Side:
        key = (folds, rep, fold)
        if key in self._sides:
            return self._sides[key]
        test_counts = (
            (self._totals + folds - fold) // folds if fold else 0 * self._totals
        )
        seed = derive_seed(self.seed, *key)
        view = Side(
            *key,
            self.classes,
            self._totals - test_counts,
            test_counts,
            self.features,
            seed,
        )
        return self._sides.setdefault(key, view)


class TrainingTable(FoldPlan):
    """A labelled table, split into folds and cached for repeated scans.

    ``key`` must name a unique integer column. ``classes`` declares labels in addition to those in
    the data. Incomplete rows are dropped unless a ``preparation`` fills them. Without a ``label``,
    the table supports only unsupervised stages such as PCA. Use the table as a context manager,
    which limits Arrow batches to a few blocks each and releases the cache on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        label: str | None,
        features: Sequence[str],
        splits: Sequence[SplitData] = (SplitData(),),
        *,
        key: str = "row_id",
        seed: int = DEFAULT_SEED,
        regression: bool = False,
        classes: Sequence = (),
        preparation: Preparation | None = None,
    ):
        if label is None:
            df = df.withColumn("_no_label", lit(0.0))
            label = "_no_label"
            regression = True
        self.spark = df.sparkSession
        self.label_type = (
            "double" if regression else df.schema[label].dataType.simpleString()
        )
        self.preparation = preparation
        repetitions = max((split.repetitions for split in splits), default=0)
        ship_package(self.spark)

        if preparation:
            # Preprocessing leaves no incomplete rows, so counting only needs the keys and labels.
            labels_df = fill_missing(df, preparation.fill, [label])
            df = preparation.apply(labels_df, features)
        else:
            labels_df = df = drop_incomplete(df, label, features)
        blocks = build_blocks(
            assemble(df, label, features, key).toDF("row_id", "label", "features"),
            labels_df.select(quoted(key), quoted(label)).toDF("row_id", "label"),
            width=len(features),
            repetitions=repetitions,
            seed=seed,
            classes=None if regression else classes,
        )
        super().__init__(features, blocks.classes, blocks.totals, repetitions, seed)
        # On a large table each task reads several partitions, so the number of partial results
        # scales with cluster size rather than data size.
        slots = max(
            self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )
        self.tasks = min(blocks.partitions, TASKS_PER_SLOT * slots)
        self._rewrites = 0
        self._cache(blocks.frame, blocks.frame.rdd.map(tuple))

    def _cache(self, df: DataFrame, packed: RDD) -> None:
        """Persist the blocks as a Python RDD, since row conversion costs as much as a pass."""
        self._frame, self._cached = df, packed.persist(StorageLevel.MEMORY_AND_DISK)
        # Coalesce only when needed: a coalesced task has host locality for its cached blocks,
        # but not executor locality.
        within_task_limit = packed.getNumPartitions() <= self.tasks
        self._blocks = packed if within_task_limit else packed.coalesce(self.tasks)
        self._while_open = ExitStack()

    def __enter__(self) -> Self:
        self._while_open.enter_context(limit_arrow_batch_bytes(self.spark))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the cached blocks and restore the Arrow batch size limit."""
        self._while_open.close()
        self._cached.unpersist()

    def carrying(self, sides: Sequence[Side]) -> Self:
        """Return a new table whose blocks cache the log weights of ``sides``, in that order."""
        return self._rewritten(_with_cached_weights, sides)

    def keeping(self, sides: Sequence[Side], drop_raw: bool = False) -> Self:
        """Return a new table whose blocks cache the transformed training features of ``sides``.

        ``drop_raw`` discards the raw features, so the table is smaller but can only serve the
        training rows of these views.
        """
        return self._rewritten(
            _with_cached_features_only if drop_raw else _with_cached_features, sides
        )

    def _rewritten(
        self, update_fn: Callable[..., Block], sides: Sequence[Side]
    ) -> Self:
        broadcast = self.spark.sparkContext.broadcast(
            cloudpickle.dumps(list(map(AggregateRequest, sides)))
        )

        def rewrite_partition(
            packed: Iterable[Sequence],
        ) -> Iterator[tuple[bytes, ...]]:
            blocks, requests = _opened(packed, broadcast)
            views = [request.side for request in requests]
            return (update_fn(block, views).as_bytes() for block in blocks)

        table = copy.copy(self)
        table._rewrites += 1
        # Persist first so that Spark doesn't pipeline the rewrite into downstream operations.
        updated_rdd = self._cached.mapPartitions(rewrite_partition).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if table._rewrites % WEIGHT_UPDATES_PER_CHECKPOINT == 0:
            updated_rdd.checkpoint()
            updated_rdd.count()
        table._cache(
            self.spark.createDataFrame(updated_rdd, BLOCK_SCHEMA, verifySchema=False),
            updated_rdd,
        )
        return table

    def shards(self) -> DataFrame:
        """Return the blocks with a ``shard`` column identifying their size-bounded partition."""
        return self._frame.withColumn("shard", spark_partition_id())

    def decoded(self, column: str) -> Column:
        """Decode a column of class indices or regression values to labels of the original type."""
        return class_at(col(column), self.classes, self.label_type).alias(column)

    def map_rows(
        self,
        map_fn: Statistic,
        requests: Sequence[AggregateRequest],
        schema: str,
        held_out: bool = False,
    ) -> DataFrame:
        """Build a lazy DataFrame by applying ``map_fn(rows, argument)`` for each request.

        ``map_fn`` must return its output columns keyed by name.
        """

        def scan(shared: Broadcast) -> DataFrame:
            def map_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for _, rows, argument in visits(
                    *_opened(_iter_arrow_rows(batches), shared), held_out
                ):
                    yield pa.record_batch(map_fn(rows, argument))

            return self._frame.coalesce(self.tasks).mapInArrow(map_partition, schema)

        return functools.reduce(
            DataFrame.union, (scan(bc) for _, bc in self._broadcasts(requests))
        )

    def rows_frame(self, sides: Sequence[Side], held_out: bool = False) -> DataFrame:
        """Return the transformed rows of ``sides``, with each view's index in column ``side``."""
        requests = [AggregateRequest(view, index) for index, view in enumerate(sides)]
        return self.map_rows(_to_columns, requests, _ROW_SCHEMA, held_out)

    def training_frame(self, side: Side) -> DataFrame:
        """Return a view's training rows as a DataFrame, with feature names as column metadata."""
        return (
            self.rows_frame([side])
            .drop("side")
            .withMetadata("features", {"names": side.names})
        )

    def totals(
        self,
        statistic: Statistic,
        requests: Sequence[AggregateRequest],
        held_out: bool = False,
    ) -> list[Any]:
        """Sum ``statistic(rows, argument)`` over all blocks for each request.

        All requests share one scan unless their combined size exceeds ``PASS_BYTES``.
        """
        results = []
        parallelism = self.spark.sparkContext.defaultParallelism
        for batch, broadcast in self._broadcasts(requests) if requests else ():
            aggregate_fn = functools.partial(
                _aggregate_partition, statistic, broadcast, held_out
            )
            partials_rdd = self._blocks.mapPartitions(aggregate_fn)
            result_bytes = max(sum(request.size for request in batch), 1)
            if result_bytes * self.tasks > MAX_COLLECT_BYTES and len(batch) > 1:
                keyed_rdd = partials_rdd.flatMap(dict.items)
                sums = keyed_rdd.reduceByKey(
                    operator.add, min(len(batch), parallelism)
                ).collectAsMap()
            else:
                fan_in = min(max(MAX_COLLECT_BYTES // result_bytes, 2), MAX_FAN_IN)
                sums = partials_rdd.treeReduce(
                    merged, max(math.ceil(math.log(self.tasks, fan_in)), 1)
                )
            broadcast.destroy()
            results += [sums.get(request_idx) for request_idx in range(len(batch))]
        return results

    def conclusions(
        self,
        pieces: Callable[[RowBatch, Any], Iterable[tuple[int, Any]]],
        conclude: Callable[[Any, int, Any], Any],
        requests: Sequence[AggregateRequest],
    ) -> list[dict[int, Any]]:
        """Aggregate sums too large to collect, and return only their finalized results.

        ``pieces(rows, argument)`` yields ``(key, partial_sum)`` pairs. Each key is summed on an
        executor and finalized there by ``conclude(total, key, argument)``. Spark spills partial
        sums that don't fit in memory, so their size never forces an extra scan.
        """
        results = []
        for batch, broadcast in self._broadcasts(requests) if requests else ():
            finalized_rdd = (
                self._blocks.mapPartitions(
                    functools.partial(_emit_keyed_partials, pieces, broadcast)
                )
                .reduceByKey(operator.add, self.tasks)
                .mapPartitions(functools.partial(_finalize_totals, conclude, broadcast))
            )
            batch_results = [{} for _ in batch]
            for request_idx, key, result in finalized_rdd.collect():
                batch_results[request_idx][key] = result
            broadcast.destroy()
            results += batch_results
        return results

    def _broadcasts(
        self, requests: Sequence[AggregateRequest]
    ) -> Iterator[tuple[Sequence, Broadcast]]:
        """Broadcast requests in batches, halving until each fits ``PASS_BYTES`` or has one item."""
        payload = cloudpickle.dumps(list(requests))
        size_bytes = max(len(payload), sum(request.size for request in requests))
        if size_bytes <= PASS_BYTES or len(requests) <= 1:
            yield requests, self.spark.sparkContext.broadcast(payload)
        else:
            yield from self._broadcasts(requests[: len(requests) // 2])
            yield from self._broadcasts(requests[len(requests) // 2 :])


def _iter_arrow_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Buffer]]:
    return (
        [value.as_buffer() for value in row] for b in batches for row in zip(*b.columns)
    )


def _opened(
    packed: Iterable[Sequence], shared: Broadcast
) -> tuple[Iterator[Block], list[AggregateRequest]]:
    """Deserialize a task's blocks and the broadcast requests on the executor."""
    requests = pickle.loads(shared.value)
    regression = any(request.side.classes is None for request in requests)
    return (Block.unpacked(fields, regression) for fields in packed), requests


def _aggregate_partition(
    statistic: Statistic, shared: Broadcast, held_out: bool, packed: Iterable[Sequence]
) -> list[dict[int, Any]]:
    return [partial_sums(statistic, visits(*_opened(packed, shared), held_out))]


def _emit_keyed_partials(
    pieces: Callable, shared: Broadcast, packed: Iterable[Sequence]
) -> Iterator:
    for request_idx, rows, argument in visits(*_opened(packed, shared), held_out=False):
        yield from (
            ((request_idx, key), value) for key, value in pieces(rows, argument)
        )


def _finalize_totals(
    conclude: Callable, shared: Broadcast, totals: Iterable
) -> Iterator:
    requests = pickle.loads(shared.value)
    for (request_idx, key), total in totals:
        yield request_idx, key, conclude(total, key, requests[request_idx].argument)


def _with_cached_weights(block: Block, sides: Sequence[Side]) -> Block:
    log_weights = np.zeros((len(block.ids), len(sides)))
    for column, view in enumerate(sides):
        indices = view.chosen(block)
        log_weights[indices, column] = view.log_weights(block, indices)
    return block._replace(carried=log_weights)


def _with_cached_features(block: Block, sides: Sequence[Side]) -> Block:
    return block._replace(
        kept=block.kept | {view.kept_as: view.rows(block).x for view in sides}
    )


def _with_cached_features_only(block: Block, sides: Sequence[Side]) -> Block:
    return _with_cached_features(block, sides)._replace(x=np.empty((len(block.ids), 0)))


def _to_columns(rows: RowBatch, side: int) -> dict[str, Any]:
    return {
        "side": np.full(len(rows.ids), side, np.int32),
        "row_id": rows.ids,
        "label": rows.y.astype(float),
        "features": to_list_array(rows.x),
        "weight": rows.weight,
    }
