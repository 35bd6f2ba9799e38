"""End-to-end model search jobs that rank configurations from a raw table or a directory of files."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import MinMaxScaler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    expr,
    lit,
    rank,
    stddev_pop,
    when,
)

from foldsmith.functions.activations import ACTIVATIONS
from foldsmith.functions.names import quoted
from foldsmith.functions.numbers import finite_mean
from foldsmith.jobs import user_stages
from foldsmith.jobs.inputs import (
    LABEL,
    OutputDir,
    load_numeric_screenings,
    load_raw_screenings,
    load_multiclass_specimens,
    load_binary_specimens,
)
from foldsmith.jobs.trials import per_chain_column
from foldsmith.learning.bayes import BernoulliNaiveBayes, GaussianNaiveBayes
from foldsmith.learning.boosting import AdaBoost
from foldsmith.learning.discriminant import (
    LinearDiscriminantAnalysis,
    QuadraticDiscriminantAnalysis,
)
from foldsmith.learning.elimination import RecursiveElimination
from foldsmith.learning.kernel import KernelSVC, NuSVC
from foldsmith.learning.linear import LinearSVC, LogisticRegression
from foldsmith.learning.mllib import MLlibLearner
from foldsmith.learning.networks import AdamNetwork, SgdNetwork
from foldsmith.learning.options import as_text
from foldsmith.learning.pca import PCA
from foldsmith.learning.predictor import Predictor
from foldsmith.learning.stage import Classifier, Indicators, SplitData
from foldsmith.learning.trees import DecisionTree, RandomForest
from foldsmith.operators.folds import (
    DEFAULT_SEED,
    count_nonzero_training_rows,
    stratified_folds,
)
from foldsmith.operators.metrics import REGRESSION
from foldsmith.operators.preparation import fill_missing
from foldsmith.operators.selection import ranking_score
from foldsmith.plans.collection_benchmark import (
    benchmark_collection,
    classification_datasets,
    skipped_files,
)
from foldsmith.plans.cross_validation import coefficients
from foldsmith.plans.file_benchmark import run_benchmark, validate_binary_datasets
from foldsmith.plans.file_preparation import (
    all_files,
    arff_files,
    clustered_by_file,
    prepare,
)
from foldsmith.plans.search import Search
from foldsmith.plans.submitted import run_submitted
from foldsmith.session import checkpoint_frame, run_in_parallel
from foldsmith.sources.arff import is_arff
from foldsmith.sources.datasets import file_dataset
from foldsmith.sources.tables import (
    SCREENING_FEATURES,
    SCREENING_STRING_COLUMNS,
    load,
    create_local_frame,
)

_FOLD_KEYS = ["chain_id", "file_id"]
_COMMON_RANKING_COLUMNS = ("folds", "accuracy", "precision", "recall", "f1_score")
_BINARY_RANKING_COLUMNS = (*_COMMON_RANKING_COLUMNS, "mcc", "roc_auc", "rank")
_MULTICLASS_RANKING_COLUMNS = (
    *_COMMON_RANKING_COLUMNS,
    "cohen_kappa",
    "roc_auc",
    "rank",
)
_QUICK_LEARNERS = (
    GaussianNaiveBayes(),
    BernoulliNaiveBayes(smoothing=1),
    LinearDiscriminantAnalysis(),
)
_GAUSSIAN_LEARNERS = (
    GaussianNaiveBayes(),
    LinearDiscriminantAnalysis(),
    QuadraticDiscriminantAnalysis(regularisation=0.1),
)
_BENCHMARK_LEARNERS = (
    BernoulliNaiveBayes(smoothing=1),
    LinearDiscriminantAnalysis(),
    LogisticRegression(),
    LinearSVC(),
    AdamNetwork(),
    SgdNetwork(learning_rate=0.001),
    DecisionTree(),
    RandomForest(),
    AdaBoost(),
)
_DATASET_TABLES = ("screenings", "specimens")


def search_binary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preprocess raw screenings and rank six closed-form configurations with 5-fold CV, run twice."""
    learners = [
        GaussianNaiveBayes(),
        *BernoulliNaiveBayes.grid(smoothing=[0.5, 1]),
        LinearDiscriminantAnalysis(),
        *QuadraticDiscriminantAnalysis.grid(regularisation=[0.01, 0.1]),
    ]
    splits = [SplitData(folds=5, repetitions=2)]
    search = load_raw_screenings(spark, data_dir).search(
        learners, output, splits=splits
    )
    return search.run().leaderboard.select(
        "algorithm", "params", *_BINARY_RANKING_COLUMNS
    )


def search_all_learners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all thirteen classifier types on the binary specimens dataset using the same folds."""
    learners = [
        *_QUICK_LEARNERS,
        QuadraticDiscriminantAnalysis(regularisation=0.1),
        LogisticRegression(),
        LinearSVC(),
        KernelSVC(),
        NuSVC(nu=0.5),
        DecisionTree(max_depth=8),
        RandomForest(max_depth=10),
        AdaBoost(),
        AdamNetwork(),
        SgdNetwork(learning_rate=0.001),
    ]
    result = load_binary_specimens(spark, data_dir).search(learners, output).run()
    return result.leaderboard.select("algorithm", *_BINARY_RANKING_COLUMNS)


def search_reduced_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid search over fold counts, PCA components and learners, with feature elimination."""
    search = load_binary_specimens(spark, data_dir).search(
        [LinearDiscriminantAnalysis(), RandomForest(max_depth=8)],
        output,
        splits=SplitData.grid(folds=[3, 5]),
        extractions=PCA.grid(components=[6, 8]),
        selections=[RecursiveElimination(keep=5)],
    )
    return search.run().leaderboard.select(
        per_chain_column(search.chains, "k", lambda chain: chain.split.folds),
        per_chain_column(
            search.chains, "components", lambda chain: chain.extraction.components
        ),
        "algorithm",
        *_BINARY_RANKING_COLUMNS,
    )


def search_multiclass(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank closed-form learners on the multiclass specimens dataset, with and without PCA."""
    extractions = {None: "none", PCA(components=4): "pca4", PCA(components=8): "pca8"}
    search = load_multiclass_specimens(spark, data_dir).search(
        _GAUSSIAN_LEARNERS,
        output,
        splits=SplitData.grid(folds=[3, 5]),
        extractions=[*extractions],
    )
    return search.run().leaderboard.select(
        per_chain_column(search.chains, "k", lambda chain: chain.split.folds),
        per_chain_column(
            search.chains, "extraction", lambda chain: extractions[chain.extraction]
        ),
        "algorithm",
        *_MULTICLASS_RANKING_COLUMNS,
    )


def search_multiclass_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank two network architectures, with and without dropout, on the multiclass specimens."""
    networks = AdamNetwork.grid(
        layers=[[10, 10, 10], [15, 20, 10]], hidden_dropout=[0, 0.5]
    )
    search = load_multiclass_specimens(spark, data_dir).search(networks, output)
    return search.run().leaderboard.select(
        per_chain_column(search.chains, "layers", lambda c: as_text(c.learner.layers)),
        per_chain_column(
            search.chains,
            "dropout_percent",
            lambda c: int(100 * c.learner.hidden_dropout),
        ),
        *_MULTICLASS_RANKING_COLUMNS,
    )


def search_network_activations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare all activation functions on a one-hidden-layer network and return per-fold weights.

    Weights are flattened by unit, hidden units first. They are null if a fold has no model.
    """
    networks = AdamNetwork.grid(activation=list(ACTIVATIONS), layers=[[100]])
    search = load_multiclass_specimens(spark, data_dir).search(networks, output)
    scores = search.run().fold_results.selectExpr(
        "chain_id", "file_id AS fold", "accuracy"
    )

    def build_model_row(fold: dict) -> tuple:
        parameters = (None, None)
        if fold["model_path"]:
            weights, biases = zip(
                *Predictor.load(spark, fold["model_path"]).model.layers
            )
            parameters = (
                np.concatenate([w.T.ravel() for w in weights]),
                np.concatenate(biases),
            )
        return fold["chain_id"], fold["file_id"], fold["test_rows"], *parameters

    rows = (build_model_row(fold) for batch in search.trained() for fold in batch.folds)
    schema = """chain_id string, fold int, test_rows bigint, weights array<double>,
        biases array<double>"""
    models = create_local_frame(spark, rows, schema).join(
        scores, ["chain_id", "fold"], "left"
    )
    activation = per_chain_column(
        search.chains, "activation", lambda chain: chain.learner.activation
    )
    return models.select(activation, "*").drop("chain_id")


def search_repeated_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repeat 3- and 5-fold cross-validation up to 20 times to measure score variability.

    Fitted models are reused across split settings that have a repetition in common.
    """
    search = load_binary_specimens(spark, data_dir).search(
        [*_GAUSSIAN_LEARNERS[1:], RandomForest(max_depth=5)],
        output,
        splits=SplitData.grid(folds=[3, 5], repetitions=[10, 15, 20]),
        extractions=[PCA(components=8)],
    )
    result = search.run()
    k = per_chain_column(search.chains, "k", lambda chain: chain.split.folds)
    r = per_chain_column(search.chains, "r", lambda chain: chain.split.repetitions)
    auc_stddevs = (
        result.fold_results.select("chain_id", "file_id", "roc_auc", k)
        .groupBy("chain_id", expr("(file_id - 1) div k"))
        .agg(finite_mean("roc_auc"))
        .groupBy("chain_id")
        .agg(stddev_pop("roc_auc").alias("roc_auc_spread"))
    )
    rank_window = Window.partitionBy("k", "r").orderBy(
        ranking_score("roc_auc").desc_nulls_last()
    )
    return (
        result.leaderboard.join(auc_stddevs, "chain_id", "left")
        .select(k, r, "algorithm", *_BINARY_RANKING_COLUMNS[:-1], "roc_auc_spread")
        .withColumn("rank", rank().over(rank_window))
    )


def search_wide_linear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search linear classifiers with one-hot encoded strings and return every model's weights.

    Each weight includes the number of training rows where its feature is nonzero, which indicates
    how reliable the weight is.
    """
    dataset = load_raw_screenings(spark, data_dir)
    split = SplitData()
    learners = [*LogisticRegression.grid(penalty=["l2", "l1"]), LinearSVC()]
    search = dataset.search(
        learners, output, preparations=[Indicators(fill=0)], splits=[split]
    )
    scores = search.run().fold_results.select(
        *_FOLD_KEYS, "algorithm", "params", "accuracy"
    )
    saved_folds = (
        fold for batch in search.trained() for fold in batch.folds if fold["model_path"]
    )
    paths = {
        (fold["chain_id"], fold["file_id"]): fold["model_path"] for fold in saved_folds
    }
    models = {key: Predictor.load(spark, path).model for key, path in paths.items()}
    dense_models = {key: model.dense for key, model in models.items()}
    rows = (
        (*key, "intercept", *model.intercepts, *model.objectives)
        for key, model in dense_models.items()
    )
    schema = (
        "chain_id string, file_id int, name string, weight double, objective double"
    )
    intercepts = create_local_frame(spark, rows, schema)
    model_metrics = broadcast(
        scores.join(intercepts.drop("name", "weight"), _FOLD_KEYS)
    )

    numeric_names = (when(col(name) != 0, name) for name in SCREENING_FEATURES)
    indicator_names = (
        concat(lit(f"{name}="), name) for name in SCREENING_STRING_COLUMNS
    )
    nonzero_features = array_compact(
        array(*numeric_names, *indicator_names, lit("intercept"))
    )
    folds_df = stratified_folds(fill_missing(dataset.frame), [LABEL], split.folds)
    return (
        coefficients(spark, models)
        .union(intercepts.drop("objective"))
        .join(
            count_nonzero_training_rows(folds_df, nonzero_features, split.folds),
            ["file_id", "name"],
            "left",
        )
        .join(model_metrics, _FOLD_KEYS)
        .selectExpr(
            *("algorithm", "params", "file_id AS fold", "name"),
            *("nvl(nonzero_rows, 0) AS nonzero_rows", "weight + 0D AS weight"),
            *("objective", "accuracy"),
        )
    )


def search_from_settings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and run every submitted search from its settings, and rank each run's pipelines.

    A run's key identifies its dataset, either a workspace table or a raw file. Also writes the
    rejected runs and quarantines malformed lines from the files that were read.
    """
    output_dir = OutputDir(spark, output, "submitted")
    lines = load(spark, data_dir, "file_lines")
    files_read = set()

    def load_dataset(name: str) -> DataFrame:
        if name in _DATASET_TABLES:
            return load(spark, data_dir, name)
        files_read.add(name)
        df = file_dataset(lines, name)
        if len({column.lower() for column in df.columns}) < len(df.columns):
            raise ValueError(
                f"{name} repeats a column name or uses that of the row key"
            )
        dtypes = {
            c: dtype.replace("boolean", "int")
            for c, dtype in df.dtypes
            if dtype != "date"
        }
        return df.select(
            *(col(quoted(c)).cast(dtype).alias(c) for c, dtype in dtypes.items())
        )

    settings = (
        load(spark, data_dir, name) for name in ("search_settings", "stage_configs")
    )
    rankings = run_submitted(*settings, load_dataset, output_dir.path)
    output_dir("quarantine").replace(
        all_files(lines.where(lines.file_name.isin(files_read))).malformed()
    )
    return rankings


def search_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume one search across three attempts that share only its output directory.

    The first stops with one learner scored and a second trained but unscored, the second completes
    the run, and the third is a no-op. Returns the stored fold results with the attempt that
    produced each one.
    """
    dataset = load_numeric_screenings(spark, data_dir)
    search_path = OutputDir(spark, output, "search").path
    interrupted_search = dataset.search(_QUICK_LEARNERS, search_path)
    interrupted_search.train(_QUICK_LEARNERS[:1])
    interrupted_search.score()
    interrupted_search.train(_QUICK_LEARNERS[:2])
    dataset.search(_QUICK_LEARNERS, search_path).run()
    result = dataset.search(_QUICK_LEARNERS, search_path).run()
    return result.fold_results.selectExpr(
        "algorithm",
        "file_id AS fold",
        "attempt",
        "n_rows AS test_rows",
        "accuracy",
        "roc_auc",
    )


def search_then_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search on the raw screenings, then score the arrivals using only the best model's file."""
    output_dir = OutputDir(spark, output, "search")
    search = load_raw_screenings(spark, data_dir).search(
        _GAUSSIAN_LEARNERS, output_dir.path
    )
    best = search.run().best_model.first()
    if best is None:
        return create_local_frame(
            spark, [], "row_id bigint, algorithm string, fold int, prediction int"
        )
    arrivals = load(spark, data_dir, "arrivals").drop("taken_at", LABEL).distinct()
    scored_df = Predictor.load(spark, best.model_path).transform(arrivals)
    model_columns = (
        lit(best.algorithm).alias("algorithm"),
        lit(best.file_id).alias("fold"),
    )
    return output_dir("predictions").replace(
        scored_df.select("row_id", *model_columns, "prediction")
    )


def search_file_collection(
    spark: SparkSession, data_dir: str, output: str | None = None, folds: int = 5
) -> DataFrame:
    """Benchmark three learners on every binary ARFF dataset parsed from the raw file lines.

    Also writes malformed lines, skipped files with their skip reasons, and all fold results.
    """
    output_dir = OutputDir(spark, output, "file_benchmark")
    lines = load(spark, data_dir, "file_lines")
    files = arff_files(lines)
    prepared_df = checkpoint_frame(prepare(files))
    datasets = checkpoint_frame(
        validate_binary_datasets(prepared_df, files.prepared_layouts(), LABEL, folds)
    )
    valid_datasets = datasets.where("reason IS NULL")
    unparsed_df = (
        lines.select("file_name").distinct().join(datasets, "file_name", "left_anti")
    )
    unparsed_df = unparsed_df.withColumn(
        "reason", when(is_arff(), "no_data_section").otherwise("not_arff")
    )
    skipped_df = unparsed_df.union(
        datasets.where("reason IS NOT NULL").select("file_name", "reason")
    )
    results, _, _ = run_in_parallel(
        spark,
        lambda: output_dir("fold_results").replace(
            run_benchmark(prepared_df, valid_datasets, _QUICK_LEARNERS, folds)
        ),
        lambda: output_dir("quarantine").replace(files.malformed()),
        lambda: output_dir("skipped_files").replace(skipped_df),
    )
    return _summarize_scores(results, valid_datasets, "n_rows", "n_features").drop(
        "params"
    )


def benchmark_all_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folds: int = 5,
    learners: Sequence[Classifier] = _BENCHMARK_LEARNERS,
) -> DataFrame:
    """Benchmark nine learner families on every ARFF and CSV dataset with a class label.

    Writes malformed lines, skipped files, the prepared rows, all fold results and the scores.
    The written scores also include ``params`` to distinguish configurations in the same grid.
    """
    output_dir = OutputDir(spark, output, "collection_benchmark")
    lines = load(spark, data_dir, "file_lines")
    files = all_files(lines)
    prepared_df = output_dir("prepared").replace(clustered_by_file(prepare(files)))
    layouts = files.prepared_layouts()
    datasets = checkpoint_frame(
        classification_datasets(prepared_df, layouts, LABEL, folds)
    )
    valid_datasets = datasets.where("reason IS NULL")
    results, _, _ = run_in_parallel(
        spark,
        lambda: output_dir("fold_results").replace(
            benchmark_collection(prepared_df, valid_datasets, learners, folds)
        ),
        lambda: output_dir("quarantine").replace(files.malformed()),
        lambda: output_dir("skipped_files").replace(skipped_files(lines, datasets)),
    )
    scores = _summarize_scores(
        results, valid_datasets, "n_rows", "n_features", "n_classes"
    )
    return output_dir("scores").replace(scores).drop("params")


def _summarize_scores(
    results: DataFrame, valid_datasets: DataFrame, *size_columns: str
) -> DataFrame:
    """Average scores per file and learner, and flag each file's best learner by ROC AUC."""
    best_score = F.max(ranking_score("roc_auc")).over(Window.partitionBy("file_name"))
    return (
        results.groupBy("file_name", "algorithm", "params")
        .agg(finite_mean("accuracy"), finite_mean("roc_auc"))
        .join(valid_datasets, "file_name")
        .select(
            "file_name", "algorithm", "params", *size_columns, "accuracy", "roc_auc"
        )
        .withColumn("is_best", ranking_score("roc_auc") == best_score)
    )


def custom_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search with a user-defined transform, learner and metric alongside a built-in learner."""
    search = load_numeric_screenings(spark, data_dir).search(
        [GaussianNaiveBayes(), user_stages.NearestMean()],
        output,
        extractions=[user_stages.MinMaxScaling()],
        metrics={
            "cost": user_stages.misclassification_cost(per_miss=5, per_false_alarm=1)
        },
    )
    return search.run().fold_results.selectExpr(
        "algorithm", "file_id AS fold", "n_rows AS test_rows", "accuracy", "cost"
    )


def custom_mllib_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank an MLlib estimator and an MLlib pipeline against a built-in learner."""
    bayes_stages = [
        MinMaxScaler(inputCol="features", outputCol="scaled"),
        NaiveBayes(featuresCol="scaled", modelType="gaussian"),
    ]
    learners = [
        GaussianNaiveBayes(),
        MLlibLearner("mllib_bayes", Pipeline(stages=bayes_stages)),
        MLlibLearner(
            "mllib_tree", DecisionTreeClassifier(maxDepth=5, seed=DEFAULT_SEED)
        ),
    ]
    search = load_numeric_screenings(spark, data_dir).search(learners, output)
    return search.run().leaderboard.select("algorithm", *_BINARY_RANKING_COLUMNS)


def custom_regression_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the user-defined regressor that predicts glucose with the lowest mean squared error."""
    target = "glucose"
    features = [name for name in SCREENING_FEATURES if name != target]
    search = Search(
        fill_missing(load(spark, data_dir, "screenings"), 0, features),
        target,
        [
            user_stages.MeanRegressor(),
            *user_stages.RidgeRegressor.grid(penalty=[1, 10_000]),
        ],
        OutputDir(spark, output, "search").path,
        task=REGRESSION,
        features=features,
        run_file="screenings",
    )
    metric_exprs = ("round(evs, 9) AS evs", "mae", "mse", "medae")
    leaderboard = search.run().leaderboard
    return leaderboard.selectExpr(
        "algorithm", "params", "folds", *metric_exprs, "rank = 1 AS is_best"
    )
