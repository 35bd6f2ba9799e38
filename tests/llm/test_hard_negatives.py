import math

import numpy as np
from pyspark.sql.functions import col, lit

from foldsmith.llm.hard_negatives import HardNegativeMiner
from foldsmith.llm.range_tree import RangeTree, pairwise_angles
from foldsmith.llm.score_index import HIGHEST, ScoreIndex, TreeConfig
from foldsmith.sources.tables import create_local_frame
from tests.llm.corpora import add_conflicting_columns
from tests.support import to_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"
SMALL_TREE_SHAPE = TreeConfig(
    branching=4, sample_size=100, cell_rows=120, leaf_rows=16, block_queries=8
)


def reference_triples(rows, is_anchor):
    """Mine triples by brute force, scoring each anchor against all rows with arbitrary-precision integers."""
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triples = []
    for anchor, anchor_vector, label in (row for row in rows if is_anchor(row[0])):
        scored = [
            (sum(map(int.__mul__, anchor_vector, v)), vec_id, row_label)
            for vec_id, v, row_label in rows
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            entry for entry in scored if entry[2] == label and entry[1] != anchor
        ]
        for pos_score, positive, _ in positives[:5]:
            negatives = [
                e
                for e in scored
                if e[2] != label and 30 * pos_score <= 100 * e[0] <= 90 * pos_score
            ]
            for rank, (neg_score, negative, _) in enumerate(negatives[:10], 1):
                triples.append((anchor, positive, rank, negative, pos_score, neg_score))
    return sorted(triples)


def make_clustered_vectors(count, dimensions=6, spread=0.05):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, dimensions))
    return centres[rng.integers(20, size=count)] + rng.normal(
        0, spread, (count, dimensions)
    )


def test_triples_match_brute_force_with_many_duplicate_vectors(spark):
    vectors = make_clustered_vectors(1500, spread=0.3)
    vectors[::3], vectors[50], vectors[7] = vectors[0], 0, 0
    rows = [
        (vec_id, vector.tolist(), vec_id % 4) for vec_id, vector in enumerate(vectors)
    ]
    df = create_local_frame(spark, rows, SCHEMA).repartition(5)
    result = HardNegativeMiner(shape=SMALL_TREE_SHAPE).mine(df, col("vec_id") % 25 == 0)
    expected = reference_triples(rows, lambda vec_id: vec_id % 25 == 0)
    assert len(expected) > 2500 and to_sorted_rows(result) == expected


def test_ignores_invalid_rows_and_keeps_large_scores_exact(spark):
    vectors = np.abs(make_clustered_vectors(40, 3, spread=1)) * 3e5
    rows = [
        (vec_id, vector.tolist(), vec_id % 3) for vec_id, vector in enumerate(vectors)
    ]
    rows += [(40, [1.0, 1.0, 1.0], 9), (41, [-1.0, 0.0, 0.0], 0)]
    ignored_rows = [
        (None, [1.0, 1.0, 1.0], 0),
        (100, None, 0),
        (101, [1.0, None, 1.0], 1),
        (102, [math.nan, 1.0, 1.0], 1),
        (103, [-math.inf, 1.0, 1.0], 2),
        (104, [1.0, 1.0, 1.0], None),
        (105, [1.0], 0),
        (106, [], 0),
        (107, [1e30, 0.0, 0.0], 1),
        *rows[:5],
    ]
    df = add_conflicting_columns(
        create_local_frame(spark, rows + ignored_rows, SCHEMA),
        "id",
        "vector",
        "anchor",
        "rank",
    )
    expected = reference_triples(rows, lambda vec_id: True)
    assert max(triple[4] for triple in expected) > 2**53
    assert to_sorted_rows(HardNegativeMiner().mine(df, lit(True))) == expected


def test_empty_input_returns_no_triples(spark):
    result = HardNegativeMiner().mine(create_local_frame(spark, [], SCHEMA), lit(True))
    assert result.collect() == [] and dict(result.dtypes)["rank"] == "int"


def test_range_search_prunes_most_leaves_without_false_negatives():
    points = make_clustered_vectors(3000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree, members = RangeTree.fit(points, branching=6, leaf_size=30, seed=1)
    assert max(map(len, members.values())) <= 30
    queries = points[:40]
    radii = np.array([[0.0, 1.0], [0.05, 1.01]])
    visited = np.zeros((len(queries), len(points)), bool)
    for leaf, query_indices in tree.search(
        queries, lambda batch: radii[:, None].repeat(len(batch), axis=1)
    ):
        visited[np.ix_(query_indices, members[leaf])] = True
    distances = pairwise_angles(queries, points)[:, :, None]
    in_range = ((radii[0] <= distances) & (distances <= radii[1])).any(axis=2)
    assert visited[in_range].all() and visited.mean() < 0.2


def test_index_bounds_cell_size_and_prunes_cells_by_score_window(spark):
    vectors = make_clustered_vectors(3000)
    vectors = np.rint(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(int)
    vectors[2000:] = vectors[1999]
    rows = [(vec_id, "a", vector) for vec_id, vector in enumerate(vectors.tolist())]
    df = create_local_frame(
        spark, rows, "id bigint, label string, vector array<bigint>"
    )
    index = ScoreIndex(df, TreeConfig(cell_rows=100))
    cell_sizes = [len(row.content) for row in index.cells.collect()]
    assert len(cell_sizes) >= 30 and max(cell_sizes) < 4 * np.median(cell_sizes)
    score_window = {
        "lows": lit([64_000]).cast("array<bigint>"),
        "highs": lit([HIGHEST]),
    }
    visits = index.further_visits(df.where("id < 50").withColumns(score_window))
    assert visits.count() < 0.2 * 50 * len(cell_sizes)


def test_mine_for_pairs_matches_brute_force_with_skewed_anchor(spark):
    vectors = make_clustered_vectors(240, spread=0.3)
    df = create_local_frame(
        spark, [(n, vector.tolist(), n % 3) for n, vector in enumerate(vectors)], SCHEMA
    )
    valid_pairs = [(0, positive) for positive in range(3, 240, 3)] + [
        (1, 4),
        (4, 1),
        (5, 5),
    ]
    ignored_pairs = [(0, 3), (0, 1), (None, 3), (0, None), (999, 0), (0, 999)]
    pairs_df = create_local_frame(
        spark, valid_pairs + ignored_pairs, "anchor_id int, positive_id int"
    )
    result = HardNegativeMiner(shape=SMALL_TREE_SHAPE).mine_for_pairs(
        df, add_conflicting_columns(pairs_df, "label", "id")
    )
    quantized = np.floor(256 * vectors).astype(int)
    expected = []
    for anchor, positive in valid_pairs:
        scores = (quantized @ quantized[anchor]).tolist()
        pos_score = scores[positive]
        in_range = [
            n
            for n, score in enumerate(scores)
            if 30 * pos_score <= 100 * score <= 90 * pos_score
        ]
        negatives = sorted(
            (n for n in in_range if n % 3 != anchor % 3), key=lambda n: -scores[n]
        )
        for rank, negative in enumerate(negatives[:10], 1):
            expected.append(
                (anchor, positive, rank, negative, pos_score, scores[negative])
            )
    assert len(expected) > 200 and to_sorted_rows(result) == sorted(expected)
