"""Exact top-k integer inner product search within score windows, using range trees.

An extra coordinate gives all vectors the same norm (Bachrach et al., 2014). The score of a query
and a row then decreases as their angle grows, so a score window is an annulus around the query.

The top-level tree is broadcast. It takes its split points from a bounded sample and its distance
ranges from all rows. Its leaves are partitioned into *cells* of bounded size, and each cell has a
local subtree on the executor that stores it, so scanned leaves stay small at any table size.
A query first searches its nearest (*home*) cell. Those matches narrow its annuli, and it is then
routed only to the cells that still overlap them. A cell is replicated once per block of the queries
routed to it.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, expr, lit, row_number, xxhash64

from foldsmith.llm.batches import mix, concat_ranges, slice_batches
from foldsmith.llm.frames import in_blocks, map_batches, stored
from foldsmith.llm.range_tree import RangeTree

LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
NO_SCORE = LOWEST - 1
MAX_EXACT_DOUBLE = 2.0**52
PART_BITS = 32
QUERIES_PER_TRAVERSAL = 512

QUERIES_SCHEMA = "id bigint, label string, vector array<bigint>, lows array<bigint>, highs array<bigint>"
MATCHES_SCHEMA = "query_id bigint, window int, id bigint, score bigint"
_RANGES_SCHEMA = "node bigint, entry bigint, nearest double, farthest double"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TreeConfig:
    """Index layout settings. They don't affect search results.

    A branch has up to ``branching`` split points; top-level ones are chosen from a sample of at
    most ``sample_size`` rows. A cell has at most about ``cell_rows`` rows, and a leaf at most
    ``leaf_rows`` unless all its rows are identical. A task searches a cell with at most about
    ``block_queries`` queries.
    """

    branching: int = 8
    sample_size: int = 32_768
    cell_rows: int = 16_384
    leaf_rows: int = 512
    block_queries: int = 4096
    seed: int = 42

    def __post_init__(self):
        sizes = (self.sample_size, self.cell_rows, self.leaf_rows, self.block_queries)
        if self.branching < 2 or min(sizes) < 1:
            raise ValueError(
                "sizes must be positive and a branch needs two split points"
            )


@dataclass(frozen=True)
class _TopLevelIndex:
    """The top-level tree, the number of cells per leaf and the maximum vector norm."""

    tree: RangeTree
    parts: np.ndarray
    radius: float


class ScoreIndex:
    """An index of ``rows`` with a unique ``id``, a string ``label`` and an integer ``vector``.

    All vectors must have the same dimension and a squared norm of at most 2**62.
    """

    def __init__(self, rows: DataFrame, shape: TreeConfig = TreeConfig()):
        self.shape = shape
        sc = rows.sparkSession.sparkContext
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        row_count, max_squared_norm = rows.agg(
            F.count("*"), F.max(squared_norm)
        ).first()
        radius = math.sqrt(max_squared_norm or 1)
        tree = _build_top_tree(rows, row_count, radius, shape)
        broadcast_tree = sc.broadcast(tree)
        schema = f"id bigint, label string, vector array<bigint>, leaf bigint, {_RANGES_SCHEMA}"
        assigned = stored(
            map_batches(rows, partial(_assign_leaves, broadcast_tree, radius), schema),
            "filed",
        )
        broadcast_tree.destroy()
        _update_ranges(tree, assigned.where("node IS NOT NULL"))
        assigned = assigned.where("leaf IS NOT NULL").select(
            "id", "label", "vector", "leaf"
        )
        cells_per_leaf = np.zeros(tree.nodes, np.int64)
        for leaf, count in assigned.groupBy("leaf").count().collect():
            cells_per_leaf[leaf] = math.ceil(count / shape.cell_rows)
        self._top = sc.broadcast(_TopLevelIndex(tree, cells_per_leaf, radius))
        self._tasks = max(math.ceil(row_count / shape.cell_rows), sc.defaultParallelism)

        with_cell_ids = map_batches(
            assigned, partial(_assign_cells, self._top), assigned.schema
        )
        by_cell = with_cell_ids.withColumnRenamed("leaf", "cell").repartition(
            self._tasks, "cell"
        )
        cells = by_cell.groupBy("cell").applyInArrow(
            lambda group: _CellIndex.packed(group, radius, shape),
            "cell bigint, content binary",
        )
        self.cells = stored(cells, "cells")

    def search(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the ``count`` highest-scoring rows within each score window of each query.

        A query has the same columns as an indexed row, plus the inclusive ``lows`` and ``highs`` of
        its windows. All queries must have the same number of windows. With ``same_label``, a query
        matches other rows with its label; otherwise it matches rows with a different label.
        The result has ``query_id``, a zero-based ``window``, ``id``, ``score`` and a one-based
        ``rank``, with ties broken by ascending id.
        """
        home_matches = self._scan(self.home_visits(queries), count, same_label)
        home_matches = stored(home_matches, "matches")
        kth_scores = home_matches.groupBy("query_id", "window").agg(
            expr(f"if(count(*) = {count:d}, min(score), NULL) AS floor")
        )
        thresholds = kth_scores.groupBy(col("query_id").alias("id")).agg(
            expr("map_from_entries(collect_list(struct(window, floor))) AS floors")
        )
        tightened_lows = expr(
            "transform(lows, (low, at) -> greatest(low, try_element_at(floors, at)))"
        )
        narrowed_queries = (
            queries.join(thresholds, "id", "left")
            .withColumn("lows", tightened_lows)
            .drop("floors")
        )
        other_matches = self._scan(
            self.further_visits(narrowed_queries), count, same_label
        )
        rank_window = Window.partitionBy("query_id", "window").orderBy(
            desc("score"), "id"
        )
        ranked = home_matches.union(other_matches).withColumn(
            "rank", row_number().over(rank_window)
        )
        return ranked.where(col("rank") <= count)

    def home_visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to its home ``cell``, which is searched first."""
        return map_batches(
            queries,
            partial(_route_to_home_cells, self._top),
            f"{QUERIES_SCHEMA}, cell bigint",
        )

    def further_visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to every other ``cell`` that the top-level tree can't prune."""
        repartitioned = queries.repartition(self._tasks, "id")
        return map_batches(
            repartitioned,
            partial(_route_to_remaining_cells, self._top),
            f"{QUERIES_SCHEMA}, cell bigint",
        )

    def _scan(self, visits: DataFrame, count: int, same_label: bool) -> DataFrame:
        visits = stored(visits, "visits")
        radius = self._top.value.radius
        cell_replicas, query_blocks = in_blocks(
            self.cells, visits, self.shape.block_queries
        )
        sides = (
            side.repartition(self._tasks, "cell", "block")
            for side in (cell_replicas, query_blocks)
        )
        cell_groups, query_groups = (side.groupBy("cell", "block") for side in sides)
        search_fn = partial(_search_cell, radius, count, same_label)
        return cell_groups.cogroup(query_groups).applyInArrow(
            lambda cell, queries: search_fn(cell, queries), MATCHES_SCHEMA
        )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors with norm at most ``radius`` to unit vectors with one extra coordinate."""
    scaled = vectors / radius
    residual = np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
    return np.column_stack([scaled, np.sqrt(residual)])


def _build_top_tree(
    rows: DataFrame, row_count: int, radius: float, shape: TreeConfig
) -> RangeTree:
    """Fit the top-level tree on the rows with the lowest hashes, targeting one cell per leaf."""
    id_hash = xxhash64("id", lit(shape.seed))
    candidates = rows.where(
        id_hash / 2.0**64 + 0.5 <= 1.5 * shape.sample_size / max(row_count, 1)
    )
    sample = (
        candidates.orderBy(id_hash, "id")
        .limit(shape.sample_size)
        .select("vector")
        .toArrow()
    )
    samples_per_leaf = len(sample) * min(
        shape.cell_rows / max(row_count, 1), 1 / shape.branching
    )
    points = _lift_to_unit_sphere(_to_matrix(sample["vector"]), radius)
    leaf_size = max(int(samples_per_leaf), shape.branching)
    return RangeTree.fit(points, shape.branching, leaf_size, shape.seed)[0]


def _assign_leaves(tree: Broadcast, radius: float, batches: Batches) -> Batches:
    """Yield the rows with their ``leaf``, plus separate rows with each batch's distance ranges.

    Both come from the same traversal, so the ranges stay valid however rounding breaks a tie.
    """
    for batch in batches:
        leaves, ranges = tree.value.file(
            _lift_to_unit_sphere(_to_matrix(batch["vector"]), radius)
        )
        tables = [pa.table(batch.append_column("leaf", pa.array(leaves)))]
        for node, (nearest, farthest) in (ranges or {0: np.empty((2, 0))}).items():
            entry = np.flatnonzero(np.isfinite(nearest))
            columns = [
                np.full(len(entry), node),
                entry,
                nearest.take(entry),
                farthest.take(entry),
            ]
            tables.append(pa.table(columns, ["node", "entry", "nearest", "farthest"]))
        yield from pa.concat_tables(
            tables, promote_options="default"
        ).combine_chunks().to_batches()


def _update_ranges(tree: RangeTree, partial_ranges: DataFrame) -> None:
    """Widen the sampled ranges to cover all rows. Collects only one row per tree entry."""
    merged = partial_ranges.groupBy("node", "entry").agg(
        F.min("nearest"), F.max("farthest")
    )
    for node, entry, nearest, farthest in merged.collect():
        branch = tree.branches[node]
        branch.nearest.flat[entry], branch.farthest.flat[entry] = nearest, farthest


def _compute_cell_ids(
    ids: np.ndarray, leaves: np.ndarray, cells_per_leaf: np.ndarray
) -> np.ndarray:
    bucket = mix(ids.view(np.uint64)).view(np.int64) % np.maximum(
        cells_per_leaf[leaves], 1
    )
    return leaves << PART_BITS | bucket


def _assign_cells(top: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        cells = _compute_cell_ids(
            batch["id"].to_numpy(), batch["leaf"].to_numpy(), top.value.parts
        )
        yield batch.drop_columns(["leaf"]).append_column("leaf", pa.array(cells))


class _QueryBatch:
    """A batch of queries whose ``lows`` may be raised in place during a search."""

    def __init__(self, batch: pa.RecordBatch, radius: float):
        self.ids = batch["id"].to_numpy()
        self.vectors = _to_matrix(batch["vector"])
        self.lows = _to_matrix(batch["lows"]).copy()
        self.highs = _to_matrix(batch["highs"])
        # A zero vector stays zero and so is orthogonal to everything, consistent with its scores.
        norms = np.maximum(np.linalg.norm(self.vectors, axis=1, keepdims=True), 1)
        self.directions = np.column_stack([self.vectors / norms, np.zeros(len(norms))])
        self.top_scores = norms * radius

    def annuli(self, query_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lows = self.lows[query_indices]
        highs = self.highs[query_indices]
        inner, outer = np.arccos(
            np.clip([highs, lows] / self.top_scores[query_indices], -1, 1)
        )
        return np.where(lows <= highs, inner, np.inf), outer

    def homes(self, top: _TopLevelIndex) -> np.ndarray:
        return _compute_cell_ids(self.ids, top.tree.file(self.directions)[0], top.parts)


def _route_to_home_cells(top: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        home_cells = _QueryBatch(batch, top.value.radius).homes(top.value)
        yield batch.append_column("cell", pa.array(home_cells))


def _route_to_remaining_cells(shared: Broadcast, batches: Batches) -> Batches:
    top = shared.value
    for batch in slice_batches(batches, "vector"):
        queries = _QueryBatch(batch, top.radius)
        home_cells = queries.homes(top)
        for leaf, query_indices in top.tree.search(queries.directions, queries.annuli):
            for cell in leaf << PART_BITS | np.arange(top.parts[leaf]):
                routed = batch.take(query_indices[home_cells[query_indices] != cell])
                yield routed.append_column("cell", pa.array(np.full(len(routed), cell)))


@dataclass(frozen=True)
class _CellIndex:
    """A cell's rows sorted by id, their range tree and the row indices (``members``) per leaf."""

    ids: np.ndarray
    labels: pa.DictionaryArray
    vectors: np.ndarray
    tree: RangeTree
    members: dict[int, np.ndarray]

    @classmethod
    def packed(cls, rows: pa.Table, radius: float, shape: TreeConfig) -> pa.Table:
        """Build the index for one cell's rows and serialize it into a single-row table."""
        rows = rows.sort_by("id")
        vectors = _to_matrix(rows["vector"])
        labels = rows["label"].combine_chunks()
        points = _lift_to_unit_sphere(vectors, radius)
        fitted = RangeTree.fit(points, shape.branching, shape.leaf_rows, shape.seed)
        downcast_vectors = vectors.astype(
            np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
        )
        cell = cls(
            rows["id"].to_numpy(), labels.dictionary_encode(), downcast_vectors, *fitted
        )
        return pa.table({"cell": rows["cell"][:1], "content": [pickle.dumps(cell)]})

    def matches(
        self, batch: pa.RecordBatch, radius: float, count: int, same: bool
    ) -> pa.Table:
        """Return the top ``count`` rows per query and window, scoring leaf rows exactly."""
        queries = _QueryBatch(batch, radius)
        labels = self.labels.indices.to_numpy()
        query_labels = (
            pc.index_in(batch["label"], self.labels.dictionary).fill_null(-1).to_numpy()
        )
        exact_dtype = float if queries.top_scores.max() < MAX_EXACT_DOUBLE else np.int64
        top_k = _TopKAccumulator(queries.lows, queries.highs, count)
        vectors = queries.vectors.astype(exact_dtype)
        for leaf, query_indices in self.tree.search(queries.directions, queries.annuli):
            for rows in _split_into_chunks(self.members[leaf], QUERIES_PER_TRAVERSAL):
                products = vectors[query_indices] @ self.vectors[rows].T.astype(
                    exact_dtype
                )
                # Few scores reach any window, so prefilter on each query's lowest bound.
                lows = top_k.lows[query_indices]
                highs = queries.highs[query_indices]
                thresholds = np.where(lows <= highs, lows, HIGHEST).min(
                    axis=1, keepdims=True
                )
                candidates = np.flatnonzero(products >= thresholds.astype(exact_dtype))
                query = query_indices[candidates // len(rows)]
                row = rows[candidates % len(rows)]
                is_eligible = (query_labels[query] == labels[row]) == same
                if same:
                    is_eligible &= queries.ids[query] != self.ids[row]
                scores = products.take(candidates[is_eligible]).astype(np.int64)
                top_k.offer(query[is_eligible], self.ids[row[is_eligible]], scores)
        query, window, _ = match_indices = np.nonzero(top_k.scores != NO_SCORE)
        columns = [
            queries.ids[query],
            window.astype(np.int32),
            top_k.ids[match_indices],
            top_k.scores[match_indices],
        ]
        return pa.table(columns, ["query_id", "window", "id", "score"])


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(values, range(size, len(values), size))


class _TopKAccumulator:
    """Tracks the top ``count`` rows per window, raising ``lows`` in place to the k-th score."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, count: int):
        self.lows = lows
        self.highs = highs
        self.count = count
        self.scores = np.full((*lows.shape, count), NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge each score into the top-k of every window of its query that contains it."""
        in_window = (self.lows[query] <= scores[:, None]) & (
            scores[:, None] <= self.highs[query]
        )
        for window in np.flatnonzero(in_window.any(axis=0)):
            mask = in_window[:, window]
            self._enter(query[mask], window, ids[mask], scores[mask])

    def _enter(
        self, query: np.ndarray, window: int, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated = np.unique(query)
        query = np.append(query, updated.repeat(self.count))
        ids = np.append(ids, self.ids[updated, window])
        scores = np.append(scores, self.scores[updated, window])
        order = np.lexsort((ids, ~scores, query))
        group_starts = np.searchsorted(query[order], updated)
        top_indices = order[
            concat_ranges(group_starts, np.full(len(updated), self.count))
        ].reshape(-1, self.count)
        self.ids[updated, window], self.scores[updated, window] = (
            ids[top_indices],
            scores[top_indices],
        )
        self.lows[updated, window] = np.maximum(
            self.lows[updated, window], scores[top_indices[:, -1]]
        )


def _search_cell(
    radius: float, count: int, same: bool, cell: pa.Table, visits: pa.Table
) -> pa.Table:
    column_types = {
        "query_id": pa.int64(),
        "window": pa.int32(),
        "id": pa.int64(),
        "score": pa.int64(),
    }
    results = [
        cell_index.matches(batch, radius, count, same)
        for cell_index in map(pickle.loads, cell["content"].to_pylist())
        for batch in visits.combine_chunks().to_batches(QUERIES_PER_TRAVERSAL)
    ]
    return pa.concat_tables([pa.schema(column_types).empty_table(), *results])
