"""Benchmark closed-form learners on every binary dataset in a prepared folder, in one job.

The number of datasets grows with the folder, so both their moments and their fitted models are
kept in DataFrames keyed by ``file_name`` and are never collected to the driver.
"""

from __future__ import annotations

import itertools
import operator
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from foldsmith.functions.matrices import to_matrix
from foldsmith.learning.moments import MomentLearner, Moments
from foldsmith.learning.sides import RowBatch
from foldsmith.operators.folds import DEFAULT_SEED, stratified_folds
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.metrics import binary_metrics
from foldsmith.plans.file_preparation import LINE, clustered_by_file, label_places
from foldsmith.session import checkpoint_frame, ship_package


def validate_binary_datasets(
    prepared: DataFrame, layouts: DataFrame, label: str, min_class_rows: int
) -> DataFrame:
    """Return each file's size, label index and the ``reason`` if it isn't a valid 0/1 dataset."""
    label_positions = label_places(
        layouts, lambda c: (c["name"] == label) & (c["kind"] == "numeric")
    )
    counts = (
        lookup_join(prepared, label_positions, ["file_name"])
        .selectExpr("file_name", "get(cells, label_at) AS label")
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(label = 0) AS zeros"),
            expr("count_if(label = 1) AS ones"),
        )
    )
    reason_expr = f"""CASE
        WHEN label_at IS NULL THEN 'no_single_numeric_label'
        WHEN n_features = 0 THEN 'no_features'
        WHEN zeros + ones < n_rows THEN 'label_not_0_or_1'
        WHEN nvl(least(zeros, ones), 0) < {min_class_rows:d} THEN 'class_too_small'
    END AS reason"""
    file_stats = label_positions.join(counts, "file_name", "left")
    return file_stats.selectExpr(
        "file_name", "n_rows", "n_features", "label_at", reason_expr
    )


@dataclass(frozen=True)
class _FoldMoments:
    """Per-fold moments for one file."""

    folds: tuple[Moments, ...]

    @classmethod
    def of(cls, block: bytes, with_scatter: bool) -> _FoldMoments:
        return cls(
            tuple(Moments.of(rows, 2, with_scatter) for rows in pickle.loads(block))
        )

    def __add__(self, other: _FoldMoments) -> _FoldMoments:
        return _FoldMoments(tuple(map(operator.add, self.folds, other.folds)))

    def training_sides(self) -> Iterator[Moments]:
        for fold in range(len(self.folds)):
            yield reduce(operator.add, self.folds[:fold] + self.folds[fold + 1 :])


def _serialize_fold_blocks(
    folds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each contiguous run of rows from one file into a block, grouped by fold."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        blocks = []
        for start, end in itertools.pairwise([0, *runs.run_ends.to_pylist()]):
            run = batch.slice(start, end - start)
            ids, y, fold = (
                run[name].to_numpy() for name in ("line_no", "label", "fold")
            )
            rows = RowBatch(ids, to_matrix(run["features"]), y, np.ones(len(y)))
            by_fold = [
                RowBatch(*(array[fold == f + 1] for array in rows))
                for f in range(folds)
            ]
            blocks.append(pickle.dumps(by_fold))
        yield pa.RecordBatch.from_pydict({"file_name": runs.values, "parcel": blocks})


def _aggregate_block_moments(
    with_scatter: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for file_name, file_rows in itertools.groupby(rows, lambda row: row["file_name"]):
        moments = (_FoldMoments.of(row["parcel"], with_scatter) for row in file_rows)
        total = pickle.dumps(reduce(operator.add, moments))
        yield pa.RecordBatch.from_pydict({"file_name": [file_name], "moments": [total]})


def _fit_file_models(
    learners: Sequence[MomentLearner], partial_moments: pa.Table
) -> pa.Table:
    """Merge a file's partial moments from each partition and fit its per-fold models."""
    moments = reduce(
        operator.add, map(pickle.loads, sorted(partial_moments["moments"].to_pylist()))
    )
    models = [
        [learner.from_moments(train_moments) for learner in learners]
        for train_moments in moments.training_sides()
    ]
    return pa.table(
        {
            "file_name": partial_moments["file_name"][:1],
            "models": [pickle.dumps(models)],
        }
    )


def _predict_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        folds = enumerate(
            zip(pickle.loads(row["parcel"]), pickle.loads(row["models"])), 1
        )
        chunks = [
            np.broadcast_arrays(learner_index, fold, rows.y, model.predict(rows.x))
            for fold, (rows, models) in folds
            for learner_index, model in enumerate(models)
        ]
        predictions = np.hstack(chunks, dtype=float)
        columns = [pa.repeat(row["file_name"], predictions.shape[1]), *predictions]
        yield pa.record_batch(
            columns, ["file_name", "learner", "fold", "label", "prediction"]
        )


def run_benchmark(
    prepared: DataFrame,
    datasets: DataFrame,
    learners: Sequence[MomentLearner],
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate closed-form learners on every dataset: one row per file, learner and fold.

    ``datasets`` holds the valid rows from :func:`validate_binary_datasets`. Models are fitted on
    the executors from per-fold moments, then joined back to their file's row blocks for scoring.
    """
    if any(learner.needs_fourth_powers for learner in learners):
        raise ValueError(
            "a file benchmark takes learners that need only means and covariances"
        )
    ship_package(prepared.sparkSession)
    with_label_index = lookup_join(
        prepared, datasets.select("file_name", "label_at"), ["file_name"]
    )
    examples = with_label_index.selectExpr(
        *LINE,
        "int(get(cells, label_at) = 1) AS label",
        "filter(cells, (c, i) -> i != label_at) AS features",
    )
    with_folds = stratified_folds(
        examples, ["file_name", "label"], folds, key="line_no", seed=seed
    )
    blocks = checkpoint_frame(
        clustered_by_file(with_folds).mapInArrow(
            partial(_serialize_fold_blocks, folds), "file_name string, parcel binary"
        )
    )
    moments = blocks.mapInArrow(
        partial(
            _aggregate_block_moments, any(learner.needs_scatter for learner in learners)
        ),
        "file_name string, moments binary",
    )
    models = moments.groupBy("file_name").applyInArrow(
        lambda partial_moments: _fit_file_models(learners, partial_moments),
        "file_name string, models binary",
    )
    predictions = lookup_join(
        blocks, checkpoint_frame(models), ["file_name"]
    ).mapInArrow(
        _predict_blocks,
        "file_name string, learner double, fold double, label double, prediction double",
    )
    learner_index = col("learner").cast("int")
    metadata_columns = {
        "algorithm": get(lit([learner.name for learner in learners]), learner_index),
        "params": get(lit([learner.params for learner in learners]), learner_index),
        "fold": col("fold").cast("int"),
    }
    scores = binary_metrics(predictions, ["file_name", "learner", "fold"])
    return scores.withColumns(metadata_columns).drop("learner")
