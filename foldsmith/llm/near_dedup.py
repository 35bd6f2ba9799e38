"""Near-duplicate detection by MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding computes separate minhashes for every hash table. This module computes two small
collections of *half keys* and uses each pair in their cross product as the key of a table: 2m half
keys give m^2 tables, so the hashing cost grows with the square root of the number of tables.

Exact duplicates are merged first. Documents that share a bucket are only candidates, and every edge
is verified on the full shingle sets. Buckets are never expanded into all pairs: members are
compared with a few pivots at a time, and only while they belong to different connected components.
An oversized bucket is replaced by buckets keyed on its members' rarest shingles. This prefix
filtering loses no edges (Xiao et al., 2008) and separates documents that only share boilerplate.
Texts generated from the same template have no rare shingles, so their pairs are prefiltered with a
longer 1-bit MinHash signature (Li and König, 2010). Only likely matches are then shuffled and
joined with their shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from foldsmith.functions.matrices import to_list_array
from foldsmith.llm.batches import (
    GOLDEN_GAMMA,
    WordBatch,
    build_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
)
from foldsmith.llm.components import connected_components
from foldsmith.llm.frames import (
    Corpus,
    convert_column,
    join_group_aggregates,
    filter_by_keys,
    stored,
    text_digest,
)
from foldsmith.session import checkpoint_frame

PIVOT_GROWTH = 16
PIVOT_HASH_RANGE = 1 << 40
SIGNATURE_WORDS = 8
# Probability that the signature prefilter rejects a pair exactly at the similarity threshold.
SCREENING_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Groups documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle set holds the distinct n-grams of ``shingle_words`` words after ASCII lower-casing; a
    shorter text forms a single shingle. Each of the two collections has ``half_keys`` keys of
    ``minhashes_per_half`` minhashes. The defaults give 256 tables from 96 minhashes and miss a pair
    at exactly 80 percent similarity with probability 1 in 50,000 (see :meth:`recall`). Buckets
    larger than ``bucket_size`` count as oversized, which affects performance but loses no edges.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 16
    minhashes_per_half: int = 3
    bucket_size: int = 4
    seed: int = 42

    def __post_init__(self):
        sizes = (
            self.shingle_words,
            self.half_keys,
            self.minhashes_per_half,
            self.bucket_size,
        )
        if min(sizes) < 1 or not 0 < self.percent <= 100:
            raise ValueError("sizes must be positive and percent from 1 to 100")

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a table key."""
        return (1 - (1 - similarity**self.minhashes_per_half) ** self.half_keys) ** 2

    def most_differing_bits(self) -> int:
        """Return the signature Hamming distance that a matching pair almost never exceeds."""
        n_bits = 64 * SIGNATURE_WORDS
        mismatch_prob = (100 - self.percent) / 200
        tail_prob = 0.0
        for distance in range(n_bits, 0, -1):
            tail_prob += (
                math.comb(n_bits, distance)
                * mismatch_prob**distance
                * (1 - mismatch_prob) ** (n_bits - distance)
            )
            if tail_prob > SCREENING_FALSE_NEGATIVE_RATE:
                return distance
        return 0

    def components(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag of each row.

        ``component_id`` is the lowest id in the connected component, and the row with that id is
        kept. A text that is null or has no words matches nothing, and long texts are not truncated.
        Duplicate rows get the same result. A null id is the lowest only if its component has no
        other id. Other columns are ignored, and empty input produces empty output.
        """
        corpus = Corpus(docs, id_column, text_column)
        return corpus.restore(self._label(corpus), "n_shingles", "component_id", "kept")

    def keep_one(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return exactly one unchanged row per component, choosing one with the lowest id."""
        corpus = Corpus(docs, id_column, text_column)
        singleton_key = when(col("component").isNull(), col("doc"))
        grouped = self._label(corpus).where("kept").groupBy("component", singleton_key)
        representatives = checkpoint_frame(
            grouped.agg(F.min("doc").alias("doc"), count("*").alias("rows"))
        )
        unique_keys, tied_keys = (
            representatives.where(condition).select("doc")
            for condition in ("rows = 1", "rows > 1")
        )
        rows = filter_by_keys(corpus.rows, unique_keys, unique_keys.count())
        if n_ties := tied_keys.count():
            rows = rows.unionByName(
                filter_by_keys(corpus.rows, tied_keys, n_ties).dropDuplicates(["doc"])
            )
        return corpus.restore(rows)

    def _label(self, corpus: Corpus) -> DataFrame:
        rows = corpus.rows.select("doc", text_digest("text").alias("digest"), "text")
        minhashed = convert_column(
            rows, "text", self._sign, "size bigint, halves array<bigint>"
        )
        minhashed = stored(minhashed, "minhashes")
        first_values = [first(name).alias(name) for name in ("doc", "size", "halves")]
        texts = (
            minhashed.where("size > 0")
            .groupBy("digest")
            .agg(F.min("doc.id").alias("id"), *first_values)
        )
        # Node ids are stable once materialized, and the result does not depend on their values.
        texts = stored(texts.withColumn("node", monotonically_increasing_id()), "texts")

        nodes = _with_components(
            texts.select("node", "digest", "id"), self._link(corpus, texts)
        )
        min_ids = nodes.groupBy("component").agg(F.min("id").alias("lowest"))
        labels = join_group_aggregates(nodes, min_ids, "component").select(
            "digest", "component", "lowest"
        )
        component_id = coalesce("lowest", "doc.id")
        return minhashed.join(labels, "digest", "left").select(
            "doc",
            "component",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc.id")).alias("kept"),
        )

    def _link(self, corpus: Corpus, texts: DataFrame) -> DataFrame:
        """Compute the connected components of the distinct texts, using only verified edges."""
        buckets = stored(self._tensored_buckets(texts), "buckets")
        oversized_flags = buckets.groupBy("node").agg(F.max("crowded").alias("crowded"))
        candidates = checkpoint_frame(
            texts.select("doc", "node").join(oversized_flags, "node")
        )
        candidate_rows = filter_by_keys(
            corpus.rows, candidates.select("doc"), candidates.count()
        )
        node_texts = (
            candidate_rows.select("doc", "text")
            .dropDuplicates(["doc"])
            .join(candidates, "doc")
        )
        shingle_schema = "shingles array<bigint>, signature array<bigint>"
        shingle_sets = stored(
            convert_column(node_texts.drop("doc"), "text", self._sets, shingle_schema),
            "shingles",
        )

        max_match_size = expr(f"size * 100 DIV {self.percent}").alias("reach")
        small_buckets = buckets.where("NOT crowded").select(
            "bucket", "node", "size", max_match_size
        )
        small_buckets = small_buckets.join(
            candidates.selectExpr("node", "crowded AS moved"), "node"
        )
        prefix_buckets = self._rare_shingle_buckets(shingle_sets.where("crowded"))
        prefix_buckets = prefix_buckets.withColumn("moved", lit(False))
        members = stored(
            _with_bucket_leaders(small_buckets.unionByName(prefix_buckets)), "members"
        )

        # Texts with the same verified partner are connected, so it suffices as an initial label.
        assignments = self._confirmed(_build_leader_pairs(members), shingle_sets).toDF(
            "node", "component"
        )
        n_pivots = PIVOT_GROWTH
        while True:
            members = checkpoint_frame(
                _find_unresolved_members(members, assignments, n_pivots)
            )
            with_signatures = members.join(
                shingle_sets.select("node", "signature"), "node"
            )
            edges = self._confirmed(
                _build_pivot_pairs(with_signatures, self.most_differing_bits()),
                shingle_sets,
            )
            if n_pivots == PIVOT_GROWTH or edges.count():
                assignments = connected_components(assignments.union(edges))
            if not members.where("outsider AND NOT pivot").count():
                return assignments
            members = members.where("NOT pivot")
            n_pivots = n_pivots * PIVOT_GROWTH

    def _tensored_buckets(self, texts: DataFrame) -> DataFrame:
        """Return the members of every LSH bucket that contains two or more texts.

        Only shared half keys can form such a bucket. Each is replaced by a hash of its member set,
        which deduplicates buckets that would otherwise repeat across tables.
        """
        half_keys = texts.select("node", "size", explode("halves").alias("half"))
        half_key_stats = half_keys.groupBy("half").agg(
            count("*").alias("count"), bit_xor(xxhash64("node")).alias("name")
        )
        left, right = (
            collect_set(when(col("half").bitwiseAND(1) == side, col("name")))
            for side in (0, 1)
        )
        bucket_keys = (
            join_group_aggregates(half_keys, half_key_stats.where("count > 1"), "half")
            .groupBy("node", "size")
            .agg(left.alias("left"), right.alias("right"))
            .withColumn("left", explode("left"))
            .withColumn("right", explode("right"))
            .select(xxhash64("left", "right").alias("bucket"), "node", "size")
        )
        members = join_group_aggregates(
            bucket_keys,
            bucket_keys.groupBy("bucket").count().where("count > 1"),
            "bucket",
        )
        return members.withColumn("crowded", col("count") > self.bucket_size).drop(
            "count"
        )

    def _rare_shingle_buckets(self, shingle_sets: DataFrame) -> DataFrame:
        """Bucket sets by shingle so that every similar pair collides on its rarest common shingle.

        Two sets can overlap only in their rarest common shingle and those ranked after it. This
        bound gives each entry a ``reach``: the size of the largest set that it can still match.
        """
        size = F.size("shingles").cast("bigint").alias("size")
        entries = shingle_sets.select("node", size, explode("shingles").alias("bucket"))
        shared_shingles = entries.groupBy("bucket").count().where("count > 1")
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
        max_match_size = expr(f"rest * {100 + self.percent}L DIV {self.percent} - size")
        return (
            join_group_aggregates(entries, shared_shingles, "bucket")
            .withColumn("rest", row_number().over(frequency_window))
            .select("bucket", "node", "size", max_match_size.alias("reach"))
            .where(100 * col("reach") >= self.percent * col("size"))
        )

    def _confirmed(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the (``node``, ``partner``) pairs whose exact similarity meets the threshold."""
        pairs = checkpoint_frame(pairs)
        if not (n_pairs := pairs.count()):
            return pairs
        pair_nodes = pairs.select(explode(array("node", "partner")).alias("node"))
        shingle_sets = filter_by_keys(
            shingle_sets.select("node", "shingles"), pair_nodes.distinct(), 2 * n_pairs
        )
        joined = pairs.join(shingle_sets, "node").join(
            shingle_sets.toDF("partner", "others"), "partner"
        )
        intersection_size = F.size(array_intersect("shingles", "others")).cast("bigint")
        total_size = F.size("shingles").cast("bigint") + F.size("others")
        is_similar = (
            100 + self.percent
        ) * intersection_size >= self.percent * total_size
        return checkpoint_frame(joined.where(is_similar).select("node", "partner"))

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, with per-text offsets."""
        words = WordBatch(pc.ascii_lower(texts))
        width = self.shingle_words
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        # Zero-pad each text so that one with too few words still yields a full shingle.
        padded = np.insert(words.hashes(), np.repeat(words.first[1:], width), 0)
        starts = concat_ranges(
            words.first[:-1] + width * np.arange(len(counts)), counts
        )
        shingles = padded[starts]
        for shift in range(1, width):
            shingles = shingles * GOLDEN_GAMMA + padded[starts + shift]
        shingles = mix(shingles)
        offsets = lengths_to_offsets(counts)
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]

    def _sets(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's shingles and 1-bit MinHash signature. Texts must contain a word."""
        shingles, offsets = self._shingles(texts)
        hashes32 = shingles.astype(np.uint32) | 1
        rng = np.random.default_rng(self.seed + 1)
        multipliers = (
            rng.integers(1 << 32, size=64 * SIGNATURE_WORDS, dtype=np.uint32) | 1
        )
        minhashes = [
            np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
        bits = mix(np.stack(minhashes, axis=1, dtype=np.uint64)) & 1
        signatures = np.packbits(bits, axis=1).view(np.int64)
        return [
            build_list_array(shingles.view(np.int64), offsets),
            to_list_array(signatures),
        ]

    def _sign(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's shingle count and half keys. A key's low bit encodes its collection."""
        shingles, offsets = self._shingles(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        hashes32 = shingles.astype(np.uint32) | 1
        shape = (2 * self.half_keys, self.minhashes_per_half)
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=shape, dtype=np.uint32)
        half_keys = np.empty((len(starts), len(multipliers)), np.uint64)
        for position, key_multipliers in enumerate(multipliers | 1):
            key = mix(np.full(len(starts), position + 1, np.uint64))
            for multiplier in key_multipliers:
                key = mix(key + np.minimum.reduceat(hashes32 * multiplier, starts))
            half_keys[:, position] = key << 1 | position % 2
        lengths = (sizes > 0) * len(multipliers)
        half_key_lists = build_list_array(
            half_keys.ravel().view(np.int64), lengths_to_offsets(lengths)
        )
        return [pa.array(sizes), half_key_lists]


def _with_components(df: DataFrame, assignments: DataFrame) -> DataFrame:
    joined = df.join(assignments, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _sizes_compatible(other: str) -> Column:
    return (col("size") <= col(f"{other}.reach")) & (
        col(f"{other}.size") <= col("reach")
    )


def _with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Filter members by size compatibility and add their bucket's leader (the largest ``reach``).

    A bucket is dropped if all its members were ``moved`` to rare-shingle buckets, since they are
    compared there.
    """
    bucket_stats = members.groupBy("bucket").agg(
        struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "best"
        ),
        F.max(struct("reach", "node", "size")).alias("lead"),
        expr("count(*) > 1 AND NOT every(moved) AS needed"),
    )
    joined = join_group_aggregates(members, bucket_stats.where("needed"), "bucket")
    return joined.where(_sizes_compatible("best")).drop("best", "needed", "moved")


def _build_leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each text with its bucket leader of largest ``reach``, which resolves most components."""
    non_leaders = members.where(
        _sizes_compatible("lead") & (col("node") != col("lead.node"))
    )
    return non_leaders.groupBy("node").agg(F.max("lead")["node"].alias("partner"))


def _find_unresolved_members(
    members: DataFrame, assignments: DataFrame, n_pivots: int
) -> DataFrame:
    """Return the members of buckets that span multiple components, flagging the next pivots.

    Every missing edge has an endpoint outside its bucket's largest component, flagged ``outsider``.
    About ``n_pivots`` of these are sampled per bucket, using the same hash in every bucket so that
    buckets tend to select the same pivots.
    """
    labelled = _with_components(
        members.select("bucket", "node", "size", "reach"), assignments
    )
    largest_components = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .where("outsiders > 0")
    )
    is_outside_largest = col("component") != col("largest")
    uniform_hash = (
        pmod(xxhash64("node", lit(n_pivots)), lit(PIVOT_HASH_RANGE)) / PIVOT_HASH_RANGE
    )
    return join_group_aggregates(labelled, largest_components, "bucket").select(
        *labelled.columns,
        is_outside_largest.alias("outsider"),
        (is_outside_largest & (uniform_hash * col("outsiders") < n_pivots)).alias(
            "pivot"
        ),
    )


def _build_pivot_pairs(members: DataFrame, max_hamming_distance: int) -> DataFrame:
    """Return the distinct candidate pairs of a pivot and a bucket member in another component."""
    pivot = struct("node", "size", "reach", "component", "signature").alias("lead")
    hamming_terms = (
        f"bit_count(signature[{i}] ^ lead.signature[{i}])"
        for i in range(SIGNATURE_WORDS)
    )
    return (
        members.join(members.where("pivot").select("bucket", pivot), "bucket")
        .where(_sizes_compatible("lead") & (col("component") != col("lead.component")))
        .where(expr(" + ".join(hamming_terms)) <= max_hamming_distance)
        .select(
            greatest("node", "lead.node").alias("node"),
            least("node", "lead.node").alias("partner"),
        )
        .distinct()
    )
