"""Feature importance jobs, based on newly trained fold models or stored importance files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldsmith.jobs.inputs import OutputDir, load_numeric_screenings, load_fold_results
from foldsmith.jobs.trials import trial
from foldsmith.learning.bayes import BernoulliNaiveBayes, GaussianNaiveBayes
from foldsmith.learning.boosting import AdaBoost
from foldsmith.learning.discriminant import LinearDiscriminantAnalysis
from foldsmith.learning.permutation import permutation_importances
from foldsmith.learning.stage import Learner
from foldsmith.learning.trees import DecisionTree, RandomForest
from foldsmith.operators import importances
from foldsmith.operators.importances import IMPORTANCE_PATH_COLUMN
from foldsmith.operators.selection import select_best_models
from foldsmith.plans.cross_validation import (
    PipelineConfig,
    fit_feature_stages,
    fit_learners,
    rank_features,
)
from foldsmith.sources.tables import load, create_local_frame


def importance_impurity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the screening features per fold by their impurity decrease in three tree learners."""
    learners = [DecisionTree(max_depth=8), RandomForest(max_depth=10), AdaBoost()]
    with trial(load_numeric_screenings(spark, data_dir), learners, output) as result:
        return result.importances()


def importance_coefficient(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the screening features by normalized absolute coefficient in two linear models.

    Folds whose training set contains a single class have no such coefficients and are excluded.
    """
    learners = [LinearDiscriminantAnalysis(), BernoulliNaiveBayes()]
    with trial(load_numeric_screenings(spark, data_dir), learners, output) as result:
        two_class_fold_ids = {
            fold.file_id for fold in result.folds if len(fold.side.labels) == 2
        }
        return result.importances().where(col("fold").isin(two_class_fold_ids))


def importance_permutation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner | None = None,
) -> DataFrame:
    """Compute permutation importance: the drop in held-out accuracy when a feature is shuffled.

    Supports any ``learner``; the default is Gaussian naive Bayes.
    """
    pipeline_config = PipelineConfig(learner or GaussianNaiveBayes())
    with load_numeric_screenings(spark, data_dir).table() as table:
        folds = fit_learners(table, fit_feature_stages(table, [pipeline_config]))
        fold_importances = permutation_importances(
            table, [(fold.model, fold.side) for fold in folds]
        )
    rows = (
        (fold.file_id, name, fold.side.test_rows, accuracy, importance, rank)
        for fold, (accuracy, accuracy_drops) in zip(folds, fold_importances)
        for name, importance, rank in rank_features(fold.side.names, accuracy_drops)
    )
    schema = "fold int, name string, test_rows bigint, accuracy double, importance double, rank int"
    output_dir = OutputDir(spark, output, "permutation")
    return output_dir("importances").replace(
        create_local_frame(spark, rows, schema).coalesce(1)
    )


def importance_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored importance files and rank each model's features."""
    parsed_df = importances.parse_importances(load(spark, data_dir, "importance_rows"))
    return importances.rank_importances(parsed_df, [IMPORTANCE_PATH_COLUMN]).select(
        IMPORTANCE_PATH_COLUMN, "name", "importance", "rank"
    )


def best_importances(
    spark: SparkSession, data_dir: str, run_file: str | None = None
) -> DataFrame:
    """Rank the features of each run's best model."""
    best_models_df = select_best_models(
        load_fold_results(spark, data_dir, run_file=run_file)
    )
    importances_df = importances.get_model_importances(
        best_models_df.select("run_file", "result_id", IMPORTANCE_PATH_COLUMN),
        load(spark, data_dir, "importance_rows"),
    )
    ranked_df = importances.rank_importances(
        importances_df.drop(IMPORTANCE_PATH_COLUMN), ["run_file"]
    )
    return ranked_df.select("run_file", "name", "result_id", "importance", "rank")


def importance_across_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feature importance stability across the fold models of each run and algorithm."""
    table_names = ("importance_rows", "fold_results", "split_configs", "stage_configs")
    return importances.importance_across_folds(
        *(load(spark, data_dir, name) for name in table_names)
    )
