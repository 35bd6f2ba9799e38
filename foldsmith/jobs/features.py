"""Feature extraction and selection jobs, fitted on the training set of each of five folds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldsmith.jobs.inputs import (
    OutputDir,
    load_numeric_screenings,
    load_multiclass_specimens,
)
from foldsmith.learning.elimination import RecursiveElimination
from foldsmith.learning.pca import PCA, RandomizedPCA, dominant_loadings
from foldsmith.learning.stage import fit_stages
from foldsmith.learning.table import TrainingTable
from foldsmith.plans.cross_validation import (
    PipelineConfig,
    export_splits,
    fit_feature_stages,
    get_split_rows,
)
from foldsmith.session import checkpoint_frame
from foldsmith.sources.tables import load, create_local_frame

NUM_COMPONENTS = 8
EMBEDDING_DIM = 64


def pca(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    components: int | None = NUM_COMPONENTS,
) -> DataFrame:
    """Project each fold's train and test sets onto its principal components and write them.

    Returns the out-of-fold projection of each specimen.
    """
    stage = PCA(components=components)
    with load_multiclass_specimens(spark, data_dir).table() as table:
        folds = fit_feature_stages(table, [PipelineConfig(extraction=stage)])
        exported_df = export_splits(
            table, folds, OutputDir(spark, output, "pca")("sides")
        )
    n_components = min(stage.components or len(table.features), len(table.features))
    component_exprs = (f"get(features, {i}) AS pc{i + 1}" for i in range(n_components))
    test_df = exported_df.where("role = 'test'")
    return test_df.selectExpr("row_id", "file_id AS fold", "label", *component_exprs)


def pca_whiten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each held-out specimen onto all of its fold's components, scaled to unit variance."""
    with load_multiclass_specimens(spark, data_dir).table() as table:
        folds = fit_feature_stages(table, [PipelineConfig(extraction=PCA(whiten=True))])
        test_df = checkpoint_frame(get_split_rows(table, folds, "test"))
    return test_df.selectExpr(
        "row_id", "file_id AS fold", "label", "features AS components"
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fold's components and their explained variance, to help choose how many to keep."""
    with load_numeric_screenings(spark, data_dir).table() as table:
        folds = fit_feature_stages(table, [PipelineConfig(extraction=PCA())])
    rows = []
    for fold in folds:
        for projection in fold.side.maps:
            cumulative_variance = np.cumsum(projection.variances)
            for i, top_feature_index in enumerate(
                dominant_loadings(projection.loadings)
            ):
                cumulative_ratio = (
                    cumulative_variance[i] / cumulative_variance[-1]
                    if cumulative_variance[-1]
                    else None
                )
                component_stats = (
                    projection.variances[i],
                    cumulative_ratio,
                    projection.loadings[i],
                )
                rows.append(
                    (
                        fold.file_id,
                        i + 1,
                        *component_stats,
                        table.features[top_feature_index],
                    )
                )
    schema = """fold int, component int, variance double, cumulative_share double,
        loadings array<double>, top_feature string"""
    return create_local_frame(spark, rows, schema)


def pca_wide_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the embeddings' top principal components without building a covariance matrix."""
    feature_names = [f"e{i}" for i in range(EMBEDDING_DIM)]
    embeddings_df = (
        load(spark, data_dir, "embeddings")
        .where(f"size(embedding) = {EMBEDDING_DIM}")
        .selectExpr(
            "vec_id",
            *(f"get(embedding, {i}) AS {name}" for i, name in enumerate(feature_names)),
        )
    )
    with TrainingTable(
        embeddings_df, None, feature_names, splits=(), key="vec_id"
    ) as table:
        full_split = table.whole()
        fit_jobs = (
            [(RandomizedPCA(components=NUM_COMPONENTS), full_split)]
            if full_split.train_rows > 1
            else []
        )
        rows = [
            (
                i + 1,
                full_split.train_rows,
                projection.variances[i],
                projection.loadings[i],
            )
            for projection in fit_stages(table, fit_jobs)
            for i in range(NUM_COMPONENTS)
        ]
    schema = "component int, n_rows bigint, variance double, loadings array<double>"
    return create_local_frame(spark, rows, schema)


def svm_rfe(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep: int | None = None,
    step: int = 1,
) -> DataFrame:
    """Run recursive feature elimination on the screening features of each fold.

    Writes the reduced train and test sets and returns one row per fold and refit.
    """
    stage = RecursiveElimination(keep=keep, step=step)
    with load_numeric_screenings(spark, data_dir).table() as table:
        folds = fit_feature_stages(table, [PipelineConfig(selection=stage)])
        export_splits(table, folds, OutputDir(spark, output, "svm_rfe")("sides"))
    feature_names = np.array(table.features)
    rows = (
        (
            *(
                fold.file_id,
                round_number,
                fold.side.train_rows,
                feature_names[refit.entering].tolist(),
            ),
            *(
                refit.weights,
                refit.intercept,
                refit.objective,
                ",".join(feature_names[refit.dropped]),
            ),
        )
        for fold in folds
        for selection in fold.side.maps
        for round_number, refit in enumerate(selection.history, 1)
    )
    schema = """fold int, round int, train_rows bigint, features array<string>,
        weights array<double>, intercept double, objective double, dropped string"""
    return create_local_frame(spark, rows, schema)
