"""Cross-validate pipelines and persist their models, predictions and feature importances."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lit

from foldsmith.functions.numbers import COMPARISON_DECIMALS
from foldsmith.learning.evaluation import held_out_predictions
from foldsmith.learning.fitted import Model, Unfit
from foldsmith.learning.permutation import permutation_importances
from foldsmith.learning.predictor import Predictor
from foldsmith.learning.sides import Side
from foldsmith.learning.stage import (
    Learner,
    PreProcessing,
    SplitData,
    Transform,
    fit_stages,
)
from foldsmith.learning.table import TrainingTable
from foldsmith.learning.wide import WideLinearModel, fit_wide
from foldsmith.operators.importances import rank_importances
from foldsmith.session import run_in_parallel
from foldsmith.sources.outputs import Output
from foldsmith.sources.progress import write_commit_marker
from foldsmith.sources.tables import create_local_frame

IMPORTANCE_SCHEMA = (
    "chain_id string, file_id int, name string, importance double, rank int"
)


@dataclass(frozen=True)
class PipelineConfig:
    """The stages of one candidate pipeline in a search. ``None`` skips an optional stage."""

    learner: Learner | None = None
    split: SplitData | None = SplitData()
    extraction: Transform | None = None
    selection: Transform | None = None
    preparation: PreProcessing | None = None

    def __str__(self) -> str:
        stages = (
            self.preparation,
            self.split,
            self.extraction,
            self.selection,
            self.learner,
        )
        return " > ".join(str(stage) for stage in stages if stage)

    @property
    def id(self) -> str:
        """A deterministic pipeline identifier that is stable across sessions."""
        return f"{self.learner.name}-{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class Fold:
    """One pipeline on one train/test split. ``side`` includes the fitted feature stages."""

    chain: PipelineConfig
    file_id: int
    side: Side
    model: Model = Unfit("no training rows")

    @property
    def is_fitted(self) -> bool:
        """Whether the fold has a usable model."""
        return not isinstance(self.model, Unfit)

    def predictor(self, table: TrainingTable) -> Predictor:
        """Bundle the fold's model with the metadata and transforms needed to score new rows."""
        metadata = (str(self.chain), table.features, table.classes, table.label_type)
        return Predictor(*metadata, table.preparation, self.side.maps, self.model)


def fit_feature_stages(
    table: TrainingTable, pipelines: Sequence[PipelineConfig]
) -> list[Fold]:
    """Fit feature extraction and selection on the training rows and return the non-empty folds.

    Pipelines with a common prefix of stages share the fits for that prefix.
    """
    folds = [
        Fold(pipeline, *pair)
        for pipeline in pipelines
        for pair in table.sides(pipeline.split).items()
    ]
    for stage_name in ("extraction", "selection"):
        fold_jobs = [(getattr(fold.chain, stage_name), fold.side) for fold in folds]
        jobs = [
            (stage, view)
            for stage, view in dict.fromkeys(fold_jobs)
            if stage and view.train_rows
        ]
        fitted_views = {
            job: job[1].then(fitted)
            for job, fitted in zip(jobs, fit_stages(table, jobs))
        }
        folds = [
            replace(fold, side=fitted_views.get(job, fold.side))
            for fold, job in zip(folds, fold_jobs)
        ]
    return folds


def fit_learners(table: TrainingTable, folds: Sequence[Fold]) -> list[Fold]:
    """Fit each fold's learner and return the folds with their models."""
    jobs = [(fold.chain.learner, fold.side) for fold in folds if fold.side.train_rows]
    fit = fit_wide if table.preparation and table.preparation.indicators else fit_stages
    models = dict(zip(jobs, fit(table, jobs)))
    return [
        replace(f, model=models.get((f.chain.learner, f.side), f.model)) for f in folds
    ]


def rank_features(names: Sequence[str], importances: np.ndarray | None) -> list[tuple]:
    """Return (name, importance, rank) rows sorted by importance and then name, both descending.

    If ``importances`` is ``None``, features keep their input order with null importance and rank.
    """
    if importances is None:
        return [(name, None, None) for name in names]
    pairs = zip(names, importances.tolist(), strict=True)
    ordered = sorted(
        pairs, key=lambda p: (round(p[1], COMPARISON_DECIMALS), p[0]), reverse=True
    )
    return [
        (name, importance, rank) for rank, (name, importance) in enumerate(ordered, 1)
    ]


def compute_fold_importances(table: TrainingTable, folds: Sequence[Fold]) -> DataFrame:
    """Rank each fold model's features using the importance method for its learner."""
    fold_importances = [fold.model.importances() for fold in folds]
    permutation_jobs = {
        index: (fold.model, fold.side)
        for index, fold in enumerate(folds)
        if fold.is_fitted and fold.chain.learner.importance_by_permutation
    }
    for index, (_, score_drops) in zip(
        permutation_jobs, permutation_importances(table, [*permutation_jobs.values()])
    ):
        fold_importances[index] = score_drops
    rows = (
        (fold.chain.id, fold.file_id, *row)
        for fold, importances in zip(folds, fold_importances)
        if not isinstance(fold.model, WideLinearModel)
        for row in rank_features(fold.side.names, importances)
    )
    local_df = create_local_frame(table.spark, rows, IMPORTANCE_SCHEMA).coalesce(1)
    wide_models = {
        (f.chain.id, f.file_id): f.model
        for f in folds
        if isinstance(f.model, WideLinearModel)
    }
    return (
        local_df.unionByName(
            _rank_coefficients_distributed(coefficients(table.spark, wide_models))
        )
        if wide_models
        else local_df
    )


def coefficients(
    spark: SparkSession, models: Mapping[tuple[str, int], WideLinearModel]
) -> DataFrame:
    """Return the ``name`` and ``weight`` of wide model features by ``chain_id`` and ``file_id``."""
    frames = (
        model.coefficients(spark).select(lit(chain_id), lit(file_id), "name", "weight")
        for (chain_id, file_id), model in models.items()
    )
    empty_df = create_local_frame(
        spark, [], "chain_id string, file_id int, name string, weight double"
    )
    return reduce(DataFrame.union, frames, empty_df)


def _rank_coefficients_distributed(weights: DataFrame) -> DataFrame:
    """Distributed version of :func:`rank_features`, for coefficient sets too large for one task."""
    fold_key = ["chain_id", "file_id"]
    totals = weights.groupBy(*fold_key).agg(F.sum(F.abs("weight")).alias("total"))
    normalized = weights.join(broadcast(totals), fold_key).selectExpr(
        *fold_key, "name", "try_divide(abs(weight), total) AS importance"
    )
    return rank_importances(normalized, fold_key)


def fold_predictions(
    table: TrainingTable, folds: Sequence[Fold], details: Sequence[str] = ()
) -> DataFrame:
    """Return held-out labels, predictions and ``details``, keyed by ``chain_id`` and ``file_id``.

    A model shared by several pipelines predicts once, and its rows are replicated for each one.
    """
    jobs = {(id(fold.model), fold.side): (fold.model, fold.side) for fold in folds}
    job_ids = {key: job_id for job_id, key in enumerate(jobs)}
    lookup_rows = [
        (job_ids[id(fold.model), fold.side], fold.chain.id, fold.file_id)
        for fold in folds
    ]
    lookup_df = create_local_frame(
        table.spark, lookup_rows, "job int, chain_id string, file_id int"
    )
    predictions = held_out_predictions(table, list(jobs.values()), details)
    # The lookup has one row per fitted model, so the broadcast size is independent of data volume.
    return broadcast(lookup_df).join(predictions, "job").drop("job")


class FoldArtifacts:
    """A directory of models, held-out predictions and feature importances for fitted folds.

    ``folds`` records each fold's pipeline, ``file_id`` and ``test_rows``, either its
    ``model_path`` or its ``problem``, and whether its fit ``converged``.
    """

    def __init__(self, spark: SparkSession, folder: str, folds: Sequence[dict] = ()):
        self.folder, self.folds = folder, folds
        self.predictions = Output(spark, f"{folder}/predictions")
        self.importances = Output(spark, f"{folder}/importances")

    def model_path(self, chain_id: str, file_id: int) -> str:
        """Return the path of the saved model for a pipeline and fold."""
        return f"{self.folder}/models/{chain_id}-{file_id}.npz"

    @classmethod
    def write(
        cls,
        table: TrainingTable,
        folds: Sequence[Fold],
        folder: str,
        details: Sequence[str] = (),
    ) -> FoldArtifacts:
        """Save ``folds`` to a new ``folder`` and write a commit marker once all artifacts exist."""
        artifacts = cls(table.spark, folder)
        paths = [
            artifacts.model_path(f.chain.id, f.file_id) if f.is_fitted else None
            for f in folds
        ]
        run_in_parallel(
            table.spark,
            lambda: artifacts.predictions.replace(
                fold_predictions(table, folds, details)
            ),
            lambda: artifacts.importances.replace(
                compute_fold_importances(table, folds)
            ),
            *(
                partial(fold.predictor(table).save, table.spark, path)
                for fold, path in zip(folds, paths)
                if path
            ),
        )
        artifacts.folds = [
            {
                "chain_id": fold.chain.id,
                "chain": str(fold.chain),
                "file_id": fold.file_id,
                "test_rows": fold.side.test_rows,
                "converged": fold.model.converged,
                "model_path": path,
                "problem": None if path else fold.model.reason,
            }
            for fold, path in zip(folds, paths)
        ]
        write_commit_marker(table.spark, folder, {"folds": artifacts.folds})
        return artifacts


def cross_validate(
    table: TrainingTable,
    pipelines: Sequence[PipelineConfig],
    output: str,
    details: Sequence[str] = (),
) -> tuple[list[Fold], FoldArtifacts]:
    """Fit every pipeline on every fold, and persist the models, predictions and importances."""
    folds = fit_learners(table, fit_feature_stages(table, pipelines))
    folder = Output(table.spark, f"{output}/trained").vacated()
    return folds, FoldArtifacts.write(table, folds, folder, details)


def get_split_rows(table: TrainingTable, folds: Sequence[Fold], role: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows of one pipeline's folds after its feature stages."""
    file_id = get(lit([fold.file_id for fold in folds]).cast("array<int>"), col("side"))
    rows = table.rows_frame([fold.side for fold in folds], held_out=role == "test")
    split_columns = (file_id.alias("file_id"), lit(role).alias("role"))
    return rows.select(*split_columns, "row_id", table.decoded("label"), "features")


def export_splits(
    table: TrainingTable, folds: Sequence[Fold], output: Output
) -> DataFrame:
    """Export :func:`get_split_rows` for external tools, partitioned by ``file_id`` and ``role``.

    The output metadata lists each fold's stages and features. Returns the rows as read back.
    """
    fold_metadata = [
        {
            "file_id": fold.file_id,
            "split": {
                "folds": fold.side.folds,
                "rep": fold.side.rep,
                "fold": fold.side.fold,
            },
            "chain": str(fold.chain),
            "features": fold.side.names,
        }
        for fold in folds
    ]
    return output.replace(
        get_split_rows(table, folds, "train").union(
            get_split_rows(table, folds, "test")
        ),
        partition_by=["file_id", "role"],
        notes={"seed": table.seed, "folds": fold_metadata},
    )
