"""Batch scoring jobs that apply saved models to new data."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from foldsmith.jobs.inputs import LABEL, OutputDir, load_binary_specimens
from foldsmith.jobs.trials import per_chain_column
from foldsmith.learning.bayes import GaussianNaiveBayes
from foldsmith.learning.boosting import AdaBoost
from foldsmith.learning.discriminant import LinearDiscriminantAnalysis
from foldsmith.learning.kernel import KernelSVC
from foldsmith.learning.linear import LogisticRegression
from foldsmith.learning.networks import AdamNetwork
from foldsmith.learning.pca import PCA
from foldsmith.learning.predictor import Predictor
from foldsmith.learning.trees import RandomForest
from foldsmith.operators import scoring
from foldsmith.plans import batch_scoring
from foldsmith.plans.cross_validation import (
    PipelineConfig,
    Fold,
    FoldArtifacts,
    fit_feature_stages,
    fit_learners,
    get_split_rows,
)
from foldsmith.session import checkpoint_frame, run_in_parallel
from foldsmith.sources.tables import (
    SCREENING_FEATURES,
    SPECIMEN_FEATURES,
    load,
    create_local_frame,
)


def predict(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score ``arrivals`` with every compatible saved model and write each model's predictions."""
    scored_df = batch_scoring.score_table(
        load(spark, data_dir, "arrivals"),
        load(spark, data_dir, "saved_models"),
        OutputDir(spark, output, "predictions").path,
        SCREENING_FEATURES,
    )
    return scored_df.select("model_path", "row_id", "prediction")


def predict_accuracy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    label: str | None = LABEL,
) -> DataFrame:
    """Score ``arrivals``, write the predictions and report each saved model's accuracy."""
    return batch_scoring.measure_accuracy(
        load(spark, data_dir, "arrivals"),
        load(spark, data_dir, "saved_models"),
        OutputDir(spark, output, "predictions").path,
        SCREENING_FEATURES,
        label,
    )


def decode_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the specimens with the saved multiclass models and decode labels by argmax."""
    saved_models = load(spark, data_dir, "saved_models")
    valid_models = scoring.check_models(
        saved_models, SPECIMEN_FEATURES, margins=False
    ).where("problem IS NULL")
    specimens = load(spark, data_dir, "specimens")
    scored_df = scoring.score(specimens, valid_models, SPECIMEN_FEATURES, ["row_id"])
    return scored_df.select("model_path", "row_id", "prediction", "top_score")


def model_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload a model of each family, and score the first fold with both versions.

    The reloaded models receive the columns in reverse order, since a downstream job may order
    them differently.
    """
    learners = (
        GaussianNaiveBayes(),
        LogisticRegression(),
        KernelSVC(),
        RandomForest(max_depth=10),
        AdaBoost(),
        AdamNetwork(),
    )
    algorithms = {PipelineConfig(learner): learner.name for learner in learners}
    algorithms[
        PipelineConfig(LinearDiscriminantAnalysis(), extraction=PCA(components=8))
    ] = "pca_lda"
    pipelines = list(algorithms)
    with load_binary_specimens(spark, data_dir).table() as table:
        first_folds = [
            fold for fold in fit_feature_stages(table, pipelines) if fold.file_id == 1
        ]
        fitted_folds = [
            fold for fold in fit_learners(table, first_folds) if fold.is_fitted
        ]
        artifact_dir = OutputDir(spark, output, "models")("trained").vacated()
        artifacts = FoldArtifacts.write(table, fitted_folds, artifact_dir)
        columns = [
            "row_id",
            *(f"features[{i}] AS {name}" for i, name in enumerate(table.features)),
        ]
        test_df = checkpoint_frame(
            get_split_rows(table, first_folds[:1], "test").selectExpr(*columns[::-1])
        )

    def score_with_reloaded_model(fold: Fold) -> DataFrame:
        predictor = Predictor.load(
            spark, artifacts.model_path(fold.chain.id, fold.file_id)
        )
        pipeline_index = lit(pipelines.index(fold.chain))
        return predictor.transform(test_df).select(
            "row_id", pipeline_index, "prediction"
        )

    schema = "row_id bigint, chain int, loaded_prediction int"
    scored_dfs = run_in_parallel(
        spark, *(partial(score_with_reloaded_model, fold) for fold in fitted_folds)
    )
    original_predictions = artifacts.predictions.read().select(
        "*", per_chain_column(pipelines, "chain", pipelines.index)
    )
    algorithm = get(lit(list(algorithms.values())), col("chain")).alias("algorithm")
    # Force a sort-merge join: predictions compress so well that Spark would otherwise broadcast
    # millions of rows. Sorting is fastest with the high-cardinality join key first.
    return (
        reduce(DataFrame.union, scored_dfs, create_local_frame(spark, [], schema))
        .join(original_predictions.hint("merge"), ["row_id", "chain"])
        .select(algorithm, "row_id", "label", "prediction", "loaded_prediction")
    )
