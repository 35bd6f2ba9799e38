"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The top of the tree is fitted on a bounded sample and broadcast. Every row is then assigned to a
leaf, and oversized leaves are split on the executors. To handle skew, leaves are concatenated and
partitioned into *cells* of similar size, so a leaf of identical vectors that holds a third of the
rows simply spans many cells. Queries are routed in bounded blocks to the cells of the leaves that
they probe, and each cell is replicated once per block of queries routed to it. The number of leaves
to probe is calibrated against an exact scan for a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    forall,
    lit,
    row_number,
    xxhash64,
)

from foldsmith.functions.names import quoted
from foldsmith.llm.batches import (
    build_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from foldsmith.llm.frames import in_blocks, map_batches, stored
from foldsmith.llm.kmeans_tree import KMeansTree, fit_kmeans
from foldsmith.operators.joins import broadcast_limit
from foldsmith.session import get_shuffle_partitions
from foldsmith.sources.tables import create_local_frame

VECTORS_SCHEMA = "id bigint, vector array<double>"
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
WIDENING_FACTOR = 1.15
ROUNDING_MARGIN = 1e-12
QUERIES_PER_MATMUL = 128
QUERIES_PER_BLOCK = 8192
MAX_SPLIT_ROUNDS = 6
NODE_OVERHEAD_BYTES = 64

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the recall it achieved on the sampled queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """An index of a table's valid vectors, stored in ``rows`` as ``id``, ``vector`` and ``leaf``.

    A vector is excluded from both the index and the queries if it is null, is all zeros, contains a
    null or non-finite component, or does not have the most common length. Rows with a null id are
    also excluded. Duplicate ids are deduplicated by keeping the lowest vector. Other columns are
    ignored.
    """

    rows: DataFrame
    tree: KMeansTree
    leaf_rows: np.ndarray
    dimensions: int
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        table: DataFrame,
        *,
        branching: int = 32,
        leaf_size: int = 32,
        sample_size: int = 32_768,
        crowded_rows: int = 2048,
        seed: int = 42,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> TreeIndex:
        """Fit the tree on at most ``sample_size`` rows, with ``leaf_size`` sampled rows per leaf.

        A leaf assigned more than ``crowded_rows`` rows of the full table is split by up to
        ``MAX_SPLIT_ROUNDS`` more levels, as long as its vectors differ and the tree stays within
        the broadcast limit. A leaf that remains oversized is slower to search but loses no results.
        """
        vectors = _filter_valid_vectors(table, id_column, vector_column)
        dimension_counts = vectors.groupBy(F.size("vector").alias("dimensions")).count()
        dimensions, total_rows = dimension_counts.orderBy(
            desc("count"), "dimensions"
        ).first() or (1, 0)
        vectors = vectors.where(F.size("vector") == dimensions)
        sample = _sample_by_hash(vectors, total_rows, sample_size, seed)
        tree = KMeansTree.fit(
            _normalize_vectors(sample["vector"], dimensions), branching, leaf_size, seed
        )
        rows, leaf_rows = _assign_leaves(vectors, tree, dimensions)
        max_leaves = broadcast_limit(table.sparkSession) // (
            2 * (8 * dimensions + NODE_OVERHEAD_BYTES)
        )
        for _ in range(MAX_SPLIT_ROUNDS):
            split_counts = _parts(
                leaf_rows, crowded_rows, branching, max_leaves - tree.leaves
            )
            centres = _fit_split_centres(
                rows, leaf_rows, split_counts, leaf_size, dimensions, seed
            )
            if not centres:
                break
            tree = tree.deepened(centres)
            rows, leaf_rows = _assign_leaves(rows.drop("leaf"), tree, dimensions)
        return cls(rows, tree, leaf_rows, dimensions, id_column, vector_column)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 512
    ) -> Calibration:
        """Increase the number of probed leaves until a query sample reaches ``recall`` at ``k``.

        At most ``sample_size`` queries are sampled. Their ground truth comes from an exact scan of
        all rows. If they have no true neighbours, a single leaf is probed.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive and recall above 0 and at most 1")
        queries = self._queries(queries)
        dimensions = self.dimensions
        sample = _sample_by_hash(queries, queries.count(), sample_size, seed=0)
        broadcast_sample = queries.sparkSession.sparkContext.broadcast(sample)

        def scan_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "vector"):
                yield from _find_nearest(
                    pa.table(batch), broadcast_sample.value, k, dimensions
                ).to_batches()

        ground_truth = _top_k_matches(
            map_batches(self.rows, scan_batches, MATCHES_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        required_visits = np.zeros(len(ground_truth), np.int64)
        points = _normalize_vectors(sample["vector"], dimensions)
        for query_id, point in zip(sample["id"].to_numpy(), points, strict=True):
            mask = query_ids == query_id
            required_visits[mask] = _visits_to_reach(
                self.tree.visit(point), leaves[mask].tolist()
            )
        visits = 1
        while np.sum(required_visits <= visits) < recall * len(required_visits):
            visits = min(math.ceil(visits * WIDENING_FACTOR), self.tree.leaves)
        return Calibration(
            visits,
            float(np.mean(required_visits <= visits)) if len(required_visits) else 1.0,
        )

    def search(
        self, queries: DataFrame, k: int, visits: int, cell_rows: int = 2048
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query within its first ``visits`` leaves.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity
        as ``score``. A query with too few candidates probes additional leaves, so it gets fewer
        than ``k`` results only if the index has no more rows. A query never matches its own id, and
        ties are broken by the lower id. An empty index or query set produces empty output.
        ``cell_rows`` limits the rows that a task holds and doesn't affect the result.
        """
        queries = self._queries(queries)
        dimensions = self.dimensions
        broadcast_index = queries.sparkSession.sparkContext.broadcast(
            (self.tree, self.leaf_rows)
        )

        def assign_cells(batches: Batches) -> Batches:
            leaf_sizes = broadcast_index.value[1]
            leaf_offsets = lengths_to_offsets(leaf_sizes)
            for batch in batches:
                leaf = batch["leaf"].to_numpy()
                position = (
                    mix(batch["id"].to_numpy().view(np.uint64)).view(np.int64)
                    % leaf_sizes[leaf]
                )
                yield batch.append_column(
                    "cell", pa.array((leaf_offsets[leaf] + position) // cell_rows)
                )

        def route_queries(batches: Batches) -> Batches:
            tree, leaf_sizes = broadcast_index.value
            leaf_offsets = lengths_to_offsets(leaf_sizes)
            first_cell = leaf_offsets[:-1] // cell_rows
            cell_counts = np.where(
                leaf_sizes > 0, (leaf_offsets[1:] - 1) // cell_rows - first_cell + 1, 0
            )
            for batch in slice_batches(
                batches, "vector", QUERIES_PER_MATMUL * dimensions
            ):
                points = _normalize_vectors(batch["vector"], dimensions)
                probed_leaves = [
                    _select_leaves_to_probe(tree.visit(point), leaf_sizes, visits, k)
                    for point in points
                ]
                leaf = np.concatenate(probed_leaves).astype(np.int32)
                query_indices = (
                    np.arange(len(batch))
                    .repeat(list(map(len, probed_leaves)))
                    .repeat(cell_counts[leaf])
                )
                cell = concat_ranges(first_cell[leaf], cell_counts[leaf])
                group_starts = np.flatnonzero(
                    np.diff(query_indices, prepend=-1) | np.diff(cell, prepend=-1)
                )
                leaf_lists = build_list_array(
                    np.repeat(leaf, cell_counts[leaf]),
                    np.append(group_starts, len(cell)),
                )
                probes = batch.take(query_indices[group_starts]).append_column(
                    "leaves", leaf_lists
                )
                yield probes.append_column("cell", pa.array(cell[group_starts]))

        cells = map_batches(
            self.rows, assign_cells, f"{VECTORS_SCHEMA}, leaf int, cell bigint"
        )
        partitioned_queries = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "id"
        )
        probes = map_batches(
            partitioned_queries,
            route_queries,
            f"{VECTORS_SCHEMA}, leaves array<int>, cell bigint",
        )
        replicated_cells, probes = in_blocks(
            cells, stored(probes, "probes"), QUERIES_PER_BLOCK
        )
        cogrouped = replicated_cells.groupBy("cell", "block").cogroup(
            probes.groupBy("cell", "block")
        )
        matches = cogrouped.applyInArrow(
            lambda rows, query_block: _find_nearest(rows, query_block, k, dimensions),
            MATCHES_SCHEMA,
        )
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")

    def _queries(self, table: DataFrame) -> DataFrame:
        vectors = _filter_valid_vectors(table, self.id_column, self.vector_column)
        return vectors.where(F.size("vector") == self.dimensions)


def _filter_valid_vectors(
    table: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = table.select(
        col(quoted(id_column)).cast("bigint").alias("id"),
        col(quoted(vector_column)).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return rows.where(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_leaves(
    vectors: DataFrame, tree: KMeansTree, dimensions: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with their assigned ``leaf``, and the row count of each leaf."""
    broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tree)

    def add_leaf_column(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "vector"):
            leaves = broadcast_tree.value.assign(
                _normalize_vectors(batch["vector"], dimensions)
            )
            yield batch.append_column("leaf", pa.array(leaves))

    rows = stored(
        map_batches(vectors, add_leaf_column, f"{VECTORS_SCHEMA}, leaf int"),
        "vector-index",
    )
    leaf_rows = np.zeros(tree.leaves, np.int64)
    for leaf, count in rows.groupBy("leaf").count().collect():
        leaf_rows[leaf] = count
    return rows, leaf_rows


def _parts(
    leaf_rows: np.ndarray, crowded_rows: int, branching: int, max_new_leaves: int
) -> dict[int, int]:
    """Return the split count of each oversized leaf, largest first, within ``max_new_leaves``."""
    oversized_leaves = np.argsort(-leaf_rows, kind="stable")[
        : np.sum(leaf_rows > crowded_rows)
    ]
    split_counts = np.minimum(
        -(-2 * leaf_rows[oversized_leaves] // crowded_rows), branching
    )
    within_budget = np.cumsum(split_counts - 1) <= max_new_leaves
    return dict(
        zip(
            oversized_leaves[within_budget].tolist(),
            split_counts[within_budget].tolist(),
        )
    )


def _fit_split_centres(
    rows: DataFrame,
    leaf_rows: np.ndarray,
    split_counts: dict[int, int],
    samples_per_centre: int,
    dimensions: int,
    seed: int,
) -> dict[int, np.ndarray]:
    """Fit the centres that split each leaf, sampling about ``samples_per_centre`` rows for each."""
    if not split_counts:
        return {}

    def fit_leaf(sample: pa.Table) -> pa.Table:
        points = np.unique(_normalize_vectors(sample["vector"], dimensions), axis=0)
        n_clusters = min(sample["parts"][0].as_py(), len(points))
        centres, _ = fit_kmeans(points, n_clusters, np.random.default_rng(seed))
        return pa.table({"leaf": sample["leaf"][:1], "centres": [centres.tobytes()]})

    fractions = [
        (leaf, n_splits, n_splits * samples_per_centre / int(leaf_rows[leaf]))
        for leaf, n_splits in split_counts.items()
    ]
    fractions_df = create_local_frame(
        rows.sparkSession, fractions, "leaf int, parts int, share double"
    )
    is_sampled = xxhash64("id", "leaf", lit(seed)) / 2.0**64 + 0.5 <= col("share")
    samples = (
        rows.join(broadcast(fractions_df), "leaf").where(is_sampled).groupBy("leaf")
    )
    results = samples.applyInArrow(fit_leaf, "leaf int, centres binary").collect()
    centres = {
        leaf: np.frombuffer(buffer).reshape(-1, dimensions) for leaf, buffer in results
    }
    return {
        leaf: leaf_centres
        for leaf, leaf_centres in centres.items()
        if len(leaf_centres) > 1
    }


def _visits_to_reach(order: Iterator[int], leaves: list[int]) -> list[int]:
    """Return the 1-based rank of each of ``leaves`` in the probe ``order``."""
    ranks, remaining = {}, set(leaves)
    while remaining:
        leaf = next(order)
        ranks[leaf] = len(ranks) + 1
        remaining.discard(leaf)
    return [ranks[leaf] for leaf in leaves]


def _select_leaves_to_probe(
    order: Iterator[int], leaf_sizes: np.ndarray, visits: int, k: int
) -> list[int]:
    """Select the first ``visits`` leaves, adding more until they hold ``k`` rows besides the query."""
    leaves = list(islice(order, visits))
    n_rows = leaf_sizes[leaves].sum()
    while n_rows <= k and (leaf := next(order, None)) is not None:
        leaves.append(leaf)
        n_rows += leaf_sizes[leaf]
    return sorted(leaves)


def _sample_by_hash(rows: DataFrame, total_rows: int, size: int, seed: int) -> pa.Table:
    """Deterministically sample at most ``size`` rows, taking those with the lowest id hashes."""
    id_hash = xxhash64("id", lit(seed))
    candidates = rows.where(id_hash / 2.0**64 + 0.5 <= 1.5 * size / max(total_rows, 1))
    return candidates.orderBy(id_hash, "id").limit(size).toArrow()


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalize vectors into a matrix, prescaling by a power of two to avoid over/underflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest(
    rows: pa.Table, queries: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's ``k`` nearest ``rows``, limited to its ``leaves`` if that column exists."""
    ids = rows["id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    points = _normalize_vectors(rows["vector"], dimensions)
    query_ids = [np.empty(0, np.int64)]
    match_indices = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    for batch in queries.to_batches(QUERIES_PER_MATMUL):
        query_vectors = _normalize_vectors(batch["vector"], dimensions)
        cosines = query_vectors @ points.T
        for i, query_id in enumerate(batch["id"].to_numpy()):
            is_eligible = ids != query_id
            if "leaves" in batch.schema.names:
                is_eligible &= np.isin(leaves, batch["leaves"][i].values.to_numpy())
            candidates = np.flatnonzero(is_eligible)
            if len(candidates) > k:
                approx_scores = cosines[i, candidates]
                candidates = candidates[
                    approx_scores
                    >= np.partition(approx_scores, -k)[-k] - ROUNDING_MARGIN
                ]
            # Matmul rounding depends on row position, so rescore each pair to make equal rows tie.
            exact_scores = (points[candidates] * query_vectors[i]).sum(axis=1)
            top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
            query_ids.append(np.full(len(top_k), query_id))
            match_indices.append(candidates[top_k])
            scores.append(exact_scores[top_k])
    query_ids, match_indices, scores = map(
        np.concatenate, (query_ids, match_indices, scores)
    )
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": ids[match_indices],
            "score": scores,
            "leaf": leaves[match_indices],
        }
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
