import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldsmith.llm import jobs, neighbours
from foldsmith.llm.kmeans_tree import KMeansTree
from foldsmith.llm.neighbours import TreeIndex
from foldsmith.operators.joins import BROADCAST_SETTING
from foldsmith.sources.tables import create_local_frame
from tests.llm.corpora import add_conflicting_columns
from tests.support import configured


def make_embeddings(spark, rows):
    return create_local_frame(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    )


def collect_ranked_neighbours(df):
    ranked = defaultdict(list)
    for row in sorted(df.collect()):
        ranked[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(ranked[row.query_id])
    return ranked


def recall(ranked, vectors):
    """Validate scores and ordering, then return recall@5 against exact cosine search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits = []
    for query in ids[ids % 50 == 0]:
        cosines = matrix @ vectors[query] / np.linalg.norm(matrix, axis=1)
        cosines = dict(zip(ids, cosines / np.linalg.norm(vectors[query])))
        del cosines[query]
        assert ranked[query] == sorted(
            ranked[query], key=lambda pair: (-pair[1], pair[0])
        )
        assert len(ranked[query]) == 5
        assert all(
            score == pytest.approx(cosines[n], abs=1e-12) for n, score in ranked[query]
        )
        hits += [
            n in dict(ranked[query]) for n in sorted(cosines, key=cosines.get)[-5:]
        ]
    return np.mean(hits)


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf_once():
    points = np.random.default_rng(0).normal(size=(600, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, branching=4, leaf_size=10, seed=1)
    leaves = tree.assign(points)
    assert np.bincount(leaves).max() <= 10
    for point, leaf in zip(points[:20], leaves):
        order = list(tree.visit(point))
        assert order[0] == leaf and sorted(order) == list(range(tree.leaves))


def test_calibration_generalizes_to_held_out_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(60, 12))[rng.integers(60, size=15_000)]
    vectors = dict(enumerate((points + 0.3 * rng.normal(size=points.shape)).tolist()))
    df = make_embeddings(spark, vectors.items())
    index = TreeIndex.build(df, branching=16, leaf_size=16, sample_size=3000)
    assert index.leaf_rows.sum() == len(vectors)
    calibration = index.calibrate(df.where("vec_id % 50 = 1"), 5, sample_size=200)
    assert calibration.recall >= 0.95 and 1 < calibration.visits < index.tree.leaves / 5
    queries = df.where("vec_id % 50 = 0")
    ranked = collect_ranked_neighbours(
        index.search(queries, 5, calibration.visits, cell_rows=500)
    )
    assert 0.9 <= recall(ranked, vectors) < 1


def test_replicates_only_probed_cells_in_proportion_to_probe_count(spark, monkeypatch):
    rng = np.random.default_rng(3)
    row_counts = []
    original_in_blocks = neighbours.in_blocks

    def spy_in_blocks(*args):
        sides = original_in_blocks(*args)
        row_counts.append([side.count() for side in sides])
        return sides

    monkeypatch.setattr(neighbours, "in_blocks", spy_in_blocks)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 10)
    points = rng.normal(size=(60, 12)).repeat(100, axis=0) + rng.normal(
        0, 0.1, (6000, 12)
    )
    df = make_embeddings(spark, enumerate(points.tolist()))
    index = TreeIndex.build(df, branching=16, leaf_size=16)
    for num_queries in (5, 400):
        result = index.search(
            df.where(f"vec_id < {num_queries}"), 5, visits=3, cell_rows=50
        )
        assert result.count() == 5 * num_queries
    (small_batch_rows, _), (large_batch_rows, probes) = row_counts
    assert (
        small_batch_rows < 6000 / 10
        and probes * 50 / 10 * 0.8 < large_batch_rows < probes * 50 / 10 * 1.5
    )


def test_splits_oversized_leaves_within_broadcast_limit(spark):
    points = np.random.default_rng(4).normal(size=(6000, 6))
    points[1::50] = points[1]
    vectors = dict(enumerate(points.tolist()))
    df = make_embeddings(spark, vectors.items())
    build_options = {"sample_size": 64, "crowded_rows": 100}
    index = TreeIndex.build(df, **build_options)
    *other_leaf_sizes, hot_leaf_size = sorted(index.leaf_rows)
    assert (
        max(other_leaf_sizes) <= 100
        and 120 <= hot_leaf_size < 130
        and index.leaf_rows.sum() == 6000
    )
    visits = index.calibrate(df.where("vec_id % 50 = 2"), 5).visits
    assert visits < index.tree.leaves / 5
    assert (
        recall(
            collect_ranked_neighbours(
                index.search(df.where("vec_id % 50 = 0"), 5, visits)
            ),
            vectors,
        )
        >= 0.9
    )
    with configured(spark, BROADCAST_SETTING, "10000"):
        capped_index = TreeIndex.build(df, **build_options)
    assert 8 < capped_index.tree.leaves <= 44 and capped_index.leaf_rows.sum() == 6000


def test_handles_invalid_vectors_ties_skew_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 2.0]),
        (10, [-1e300, 0.0]),
        (11, [-1e-300, 0.0]),
    ]
    rows += [(n, [1.0, 2.0]) for n in (100, *range(100, 700))]
    df = add_conflicting_columns(
        make_embeddings(spark, rows), "id", "vector", "leaf", "rank"
    )
    index = TreeIndex.build(df)
    ranked = collect_ranked_neighbours(
        index.search(df.where("vec_id < 102"), 3, index.tree.leaves, cell_rows=50)
    )
    assert {query: [n for n, _ in matches] for query, matches in ranked.items()} == {
        10: [11, 100, 101],
        11: [10, 100, 101],
        100: [101, 102, 103],
        101: [100, 102, 103],
    }
    assert ranked[10][0][1] == 1


@pytest.mark.parametrize("count", [0, 1, 3])
def test_tables_smaller_than_k_return_all_other_rows(spark, count):
    df = make_embeddings(spark, [(n, [1.0, float(n)]) for n in range(count)])
    index = TreeIndex.build(df)
    assert index.search(df, 5, index.calibrate(df, 5).visits).count() == count * (
        count - 1
    )


def test_search_expands_beyond_sparse_leaves_to_find_k_neighbours(spark):
    df = make_embeddings(
        spark, enumerate(np.random.default_rng(5).normal(size=(60, 4)).tolist())
    )
    index = TreeIndex.build(df, branching=4, leaf_size=2)
    assert index.leaf_rows.max() <= 2
    ranked = collect_ranked_neighbours(index.search(df, 5, visits=1, cell_rows=16))
    assert {query: len(matches) for query, matches in ranked.items()} == dict.fromkeys(
        range(60), 5
    )


def test_job_meets_recall_target(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"] or [], float) for row in rows}
    vectors = {
        n: vector
        for n, vector in vectors.items()
        if vector.any() and np.isfinite(vector).all()
    }
    assert (
        recall(
            collect_ranked_neighbours(jobs.nearest_neighbours(spark, data_dir)), vectors
        )
        >= 0.9
    )
