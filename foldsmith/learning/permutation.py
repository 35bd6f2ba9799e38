"""Permutation importances, with each feature permuted across the whole held-out fold.

Fold assignment gives every held-out row an index within its fold. A seeded permutation of those
indices maps each donor row to the row that receives its values, without a global sort, and one
Spark shuffle co-locates each bucket of rows with its donors. Further repeats only permute the
donors within a bucket, which is again a uniformly random permutation of the whole fold and needs
no additional Spark shuffle.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import GroupedData

from foldsmith.functions.matrices import (
    hash_keys,
    to_list_array,
    iter_permuted_features,
)
from foldsmith.learning.fitted import Model, TableModel
from foldsmith.learning.sides import IndexedFoldView, AggregateRequest, RowBatch, Side
from foldsmith.learning.table import TrainingTable
from foldsmith.session import get_shuffle_partitions

DEFAULT_SHUFFLES = 5
BUCKET_ROWS = 2048
FEISTEL_ROUNDS = 8


def permute_indices(indices: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Map ``indices`` through a seeded pseudorandom permutation of ``range(size)``.

    A Feistel network permutes the range up to the next power of four, and is reapplied to any
    out-of-range results (cycle walking; Black and Rogaway, 2002).
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 2)
    mask = (1 << half_bits) - 1
    result = indices.astype(np.uint64)
    pending = np.arange(len(result))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (hash_keys(right, seed + round_index) & mask)
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)


def _record(num_features: int) -> np.dtype:
    return np.dtype(
        [("donor", "?"), ("y", "i4"), ("place", "i8"), ("x", "f8", (num_features,))]
    )


def _assign_buckets(
    rows: RowBatch, argument: tuple[int, int, int, int]
) -> dict[str, pa.Array]:
    """Bucket each row twice: by its own index, and as a donor by its permuted index."""
    view_index, fold_size, seed, shuffles = argument
    records = np.empty((2, len(rows.ids)), _record(rows.x.shape[1]))
    records["donor"] = [[False], [True]]
    records["place"] = [rows.ids, permute_indices(rows.ids, fold_size, seed)]
    records["x"], records["y"] = rows.x, rows.y
    records = records.ravel().take(np.argsort(records["place"], axis=None))
    bucket_ids, offsets = np.unique(records["place"] // BUCKET_ROWS, return_index=True)
    metadata = {
        "side": view_index,
        "width": rows.x.shape[1],
        "seed": seed,
        "shuffles": shuffles,
    }
    return {
        name: pa.array(np.full(len(bucket_ids), value))
        for name, value in metadata.items()
    } | {
        "parcel": pa.array(bucket_ids),
        "records": pa.array(
            [chunk.tobytes() for chunk in np.split(records, offsets[1:])]
        ),
    }


def _group_by_bucket(
    table: TrainingTable, views: Sequence[Side], shuffles: int
) -> GroupedData:
    requests = [
        AggregateRequest(
            IndexedFoldView(**vars(view)),
            (view_index, view.test_rows, view.seed, shuffles),
        )
        for view_index, view in enumerate(views)
    ]
    schema = (
        "side long, width long, seed long, shuffles long, parcel long, records binary"
    )
    num_partitions = max(table.tasks, get_shuffle_partitions(table.spark))
    bucketed_df = table.map_rows(_assign_buckets, requests, schema, held_out=True)
    return bucketed_df.repartition(num_partitions, "side", "parcel").groupBy(
        "side", "parcel"
    )


def _unpack_bucket(parcel: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a bucket's features and labels, and the permuted donor features for each repeat."""
    (metadata,) = parcel.drop_columns("records").slice(0, 1).to_pylist()
    num_features = metadata["width"]
    rng = np.random.default_rng([metadata["seed"], metadata["parcel"]])
    records = np.frombuffer(
        b"".join(parcel["records"].to_pylist()), _record(num_features)
    )
    originals, donors = records.take(
        np.lexsort((records["place"], records["donor"]))
    ).reshape(2, -1)
    donor_features = [rng.permutation(donors["x"]) for _ in range(metadata["shuffles"])]
    return originals["x"].copy(), originals["y"].copy(), donor_features


def _count_correct(models: Broadcast, parcel: pa.Table) -> pa.Table:
    models_by_job, (x, y, donors) = models.value[
        parcel["side"][0].as_py()
    ], _unpack_bucket(parcel)
    correct = np.zeros((len(models_by_job), x.shape[1] + 1), np.int64)
    for model_correct, model in zip(correct, models_by_job.values()):
        model_correct[:-1] = model.hits_with(x, y, donors)
        model_correct[-1] = np.count_nonzero(model.predict(x) == y)
    job_ids, features = np.meshgrid(
        list(models_by_job), range(correct.shape[1]), indexing="ij"
    )
    return pa.table(
        {"job": job_ids.ravel(), "shuffled": features.ravel(), "hits": correct.ravel()}
    )


def _iter_permuted_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    original_x, y, donors = _unpack_bucket(pa.Table.from_batches(list(parts)))
    for feature, x in itertools.chain(
        iter_permuted_features(original_x, donors), [(original_x.shape[1], original_x)]
    ):
        columns = [np.full(len(y), feature), y.astype(float), to_list_array(x.copy())]
        yield pa.record_batch(columns, ["shuffled", "label", "features"])


def permutation_importances(
    table: TrainingTable,
    jobs: Sequence[tuple[Model, Side]],
    shuffles: int = DEFAULT_SHUFFLES,
) -> list[tuple[float, np.ndarray]]:
    """Return each classifier's held-out accuracy and its mean decrease per permuted feature.

    Models on the same fold view share its permutations. Across all repeats, Spark shuffles only
    two copies of the view's test rows.
    """
    correct_counts = [np.zeros(view.width + 1, np.int64) for _, view in jobs]
    models_by_view: dict[Side, dict[int, Model]] = defaultdict(dict)
    for job_id, (model, view) in enumerate(jobs):
        if not isinstance(model, TableModel):
            models_by_view[view][job_id] = model
            continue
        schema = "shuffled bigint, label double, features array<double>"
        scored_df = model.score(
            _group_by_bucket(table, [view], shuffles).applyInArrow(
                _iter_permuted_batches, schema
            )
        )
        correct_df = scored_df.where("prediction = label")
        for feature, count in correct_df.groupBy("shuffled").count().collect():
            correct_counts[job_id][feature] = count
    if models_by_view:
        count_correct = partial(
            _count_correct,
            table.spark.sparkContext.broadcast([*models_by_view.values()]),
        )
        counts_df = _group_by_bucket(
            table, list(models_by_view), shuffles
        ).applyInArrow(
            lambda parcel: count_correct(parcel),
            "job bigint, shuffled bigint, hits bigint",
        )
        for job_id, feature, count in (
            counts_df.groupBy("job", "shuffled").sum("hits").collect()
        ):
            correct_counts[job_id][feature] = count
    return [
        (
            counts[-1] / view.test_rows,
            (shuffles * counts[-1] - counts[:-1]) / (shuffles * view.test_rows),
        )
        for counts, (_, view) in zip(correct_counts, jobs)
    ]
