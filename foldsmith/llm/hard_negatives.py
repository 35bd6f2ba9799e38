"""Hard negative mining for contrastive training: rows similar to an anchor but with another label.

A negative that scores nearly as high as a positive is often mislabelled, and one that scores far
lower provides no training signal. Each positive therefore defines a score window proportional to
its own score, and the top-scoring rows with other labels in that window are selected. Both searches
are exact; see :mod:`score_index`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    desc,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from foldsmith.functions.names import quoted
from foldsmith.llm.frames import stored
from foldsmith.llm.score_index import HIGHEST, LOWEST, ScoreIndex, TreeConfig
from foldsmith.operators.joins import lookup_join, measure_table_bytes

MAX_SQUARED_NORM = 2.0**61


@dataclass(frozen=True)
class HardNegativeMiner:
    """Finds up to ``negatives`` hard negatives for each of an anchor's top ``positives`` positives.

    Each vector component ``x`` is quantised to ``floor(scale * x)``, and scores are inner products
    of the quantised vectors. A negative must score between ``low_percent`` and ``high_percent`` of
    its positive's score.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    shape: TreeConfig = TreeConfig()

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("the counts and the scale must be positive")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must rise, from 0 to 100 at most")

    def mine(
        self,
        df: DataFrame,
        is_anchor: Column,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        label_column: str = "label",
    ) -> DataFrame:
        """Mine triplets for the rows matching ``is_anchor``, using all rows as candidates.

        The result has ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``. Ranking is by descending score, then ascending
        id. A positive with an empty window, such as one scoring below zero, yields no triplets.

        A row is excluded if its id, label or vector is null, if a component is null or non-finite,
        if its dimension differs from the most common one, or if its norm is so large that scores
        could overflow 64 bits. Rows are deduplicated by id, keeping the minimum (label, vector);
        the result is an anchor if any duplicate is. Other columns are ignored regardless of their
        names, and empty input yields an empty result.
        """
        input_cols = (
            col(quoted(name)) for name in (id_column, label_column, vector_column)
        )
        vectors = stored(self._quantised(df, is_anchor, *input_cols), "quantised")
        index = ScoreIndex(vectors.drop("anchor"), self.shape)
        anchors = vectors.where("anchor").drop("anchor")
        unbounded_queries = anchors.withColumns(
            {"lows": lit([LOWEST]), "highs": lit([HIGHEST])}
        )
        positives = index.search(
            unbounded_queries, self.positives, same_label=True
        ).selectExpr(
            "query_id",
            "rank - 1 AS window",
            "id AS positive_id",
            "score AS positive_score",
        )
        positives = stored(positives, "positives")
        bounded_queries = stored(
            anchors.join(self._windows(positives), "id"), "windows"
        )
        negatives = index.search(bounded_queries, self.negatives, same_label=False)
        return negatives.join(positives, ["query_id", "window"]).selectExpr(
            "query_id AS anchor_id",
            "positive_id",
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    def mine_for_pairs(
        self,
        df: DataFrame,
        pairs: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        label_column: str = "label",
    ) -> DataFrame:
        """Like :meth:`mine`, for known ``pairs`` of ``anchor_id`` and ``positive_id``, e.g. clicks.

        Each pair is a separate query, so an anchor may have any number of them. Pairs are
        deduplicated. A pair yields triplets only if both rows are valid and have the same label, so
        a positive is never mined as a negative for its anchor. Other columns are ignored.
        """
        input_cols = (
            col(quoted(name)) for name in (id_column, label_column, vector_column)
        )
        vectors = stored(
            self._quantised(df, lit(False), *input_cols).drop("anchor"), "quantised"
        )
        pair_keys = ("anchor_id", "positive_id")
        lookup_bytes = measure_table_bytes(vectors)
        known_pairs = pairs.select(
            *(col(key).cast("bigint") for key in pair_keys)
        ).distinct()
        known_pairs = lookup_join(
            known_pairs,
            vectors.toDF(pair_keys[0], "label", "vector"),
            pair_keys[:1],
            "inner",
            lookup_bytes,
        )
        positive_vectors = vectors.toDF("positive_id", "label", "partner")
        known_pairs = lookup_join(
            known_pairs,
            positive_vectors,
            ["positive_id", "label"],
            "inner",
            lookup_bytes,
        ).selectExpr(
            "monotonically_increasing_id() AS query_id",
            *pair_keys,
            "label",
            "vector",
            """aggregate(zip_with(vector, partner, (a, b) -> a * b), 0L, (total, x) -> total + x)
                AS positive_score""",
        )
        known_pairs = stored(known_pairs, "pairs")
        queries = known_pairs.selectExpr("query_id AS id", "label", "vector")
        bounded_queries = stored(
            queries.join(replace(self, positives=1)._windows(known_pairs), "id"),
            "windows",
        )
        negatives = ScoreIndex(vectors, self.shape).search(
            bounded_queries, self.negatives, same_label=False
        )
        return negatives.join(known_pairs, "query_id").selectExpr(
            *pair_keys,
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    def _quantised(
        self,
        df: DataFrame,
        is_anchor: Column,
        row_id: Column,
        label: Column,
        vector: Column,
    ) -> DataFrame:
        scaled = transform(vector.cast("array<double>"), lambda x: x * self.scale)
        vectors = df.select(
            row_id.cast("bigint"), label.cast("string"), scaled, is_anchor
        )
        # A null or non-finite component makes the sum null, infinite or NaN, so the row is dropped.
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
        )
        vectors = vectors.toDF("id", "label", "vector", "anchor").dropna(
            subset=["id", "label"]
        )
        vectors = vectors.where(squared_norm <= MAX_SQUARED_NORM)
        dimension_counts = vectors.groupBy(size("vector").alias("width")).count()
        dimension, _ = dimension_counts.orderBy(desc("count"), "width").first() or (
            0,
            0,
        )
        content = struct(
            "label", transform("vector", lambda x: floor(x)).alias("vector")
        )
        return (
            vectors.where(size("vector") == dimension)
            .groupBy("id")
            .agg(F.min(content).alias("content"), bool_or("anchor").alias("anchor"))
            .select("id", "content.*", "anchor")
        )

    def _windows(self, positives: DataFrame) -> DataFrame:
        """Compute each anchor's ``lows`` and ``highs``; a missing positive gets an empty window."""

        def build_bounds_sql(rounding_fn: str, percent: int, default: int) -> str:
            scaled_score = f"cast(get(scores, at) AS decimal(19)) * {percent:d} * 0.01"
            bound = f"nvl(bigint({rounding_fn}({scaled_score})), {default}L)"
            return f"transform(sequence(0, {self.positives - 1:d}), at -> {bound})"

        scores = sort_array(collect_list("positive_score"), asc=False).alias("scores")
        return (
            positives.groupBy("query_id")
            .agg(scores)
            .selectExpr(
                "query_id AS id",
                f"{build_bounds_sql('ceil', self.low_percent, HIGHEST)} AS lows",
                f"{build_bounds_sql('floor', self.high_percent, LOWEST)} AS highs",
            )
        )
