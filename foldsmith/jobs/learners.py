"""Five-fold cross-validation jobs for each learner.

Every job saves one model per configuration and fold, and writes their held-out predictions and
ranked feature importances. It returns either one row per prediction or a summary of the models.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from foldsmith.jobs.inputs import (
    OutputDir,
    load_numeric_screenings,
    load_multiclass_specimens,
    load_binary_specimens,
)
from foldsmith.jobs.trials import predicted_rows, trial
from foldsmith.learning.bayes import BernoulliNaiveBayes, GaussianNaiveBayes
from foldsmith.learning.boosting import BASES, AdaBoost, accuracy_by_round
from foldsmith.learning.discriminant import (
    LinearDiscriminantAnalysis,
    QuadraticDiscriminantAnalysis,
)
from foldsmith.learning.fitted import stable_argmax
from foldsmith.learning.forests import class_shares
from foldsmith.learning.kernel import KernelSVC, NuSVC, inside_shares
from foldsmith.learning.linear import LinearSVC, LogisticRegression
from foldsmith.learning.networks import AdamNetwork, SgdNetwork
from foldsmith.learning.splits import NO_FEATURE
from foldsmith.learning.trees import DecisionTree, RandomForest
from foldsmith.plans.cross_validation import (
    PipelineConfig,
    Fold,
    FoldArtifacts,
    fit_learners,
)
from foldsmith.sources.tables import create_local_frame

_COEFFICIENT_COLUMNS = ("train_rows", "weights", "intercept", "objective")
_COEFFICIENT_SCHEMA = """
    label int, train_rows bigint, weights array<double>, intercept double, objective double"""


def gaussian_nb(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return out-of-fold Gaussian naive Bayes predictions for the screenings."""
    dataset = load_numeric_screenings(spark, data_dir)
    return predicted_rows(dataset, [GaussianNaiveBayes()], output, "confidence")


def bernoulli_nb(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the screenings with Bernoulli naive Bayes at two smoothing values."""
    learners = BernoulliNaiveBayes.grid(smoothing=[0.1, 1])
    dataset = load_numeric_screenings(spark, data_dir)
    return predicted_rows(
        dataset, learners, output, "confidence", params=attrgetter("params")
    )


def lda(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Classify the specimens with LDA, handling their singular covariance matrix."""
    dataset = load_multiclass_specimens(spark, data_dir)
    return predicted_rows(dataset, [LinearDiscriminantAnalysis()], output, "confidence")


def lda_shrinkage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the specimens with LDA at two fixed covariance shrinkage values."""
    learners = LinearDiscriminantAnalysis.grid(solver=["lsqr"], shrinkage=[0.1, 0.5])
    dataset = load_multiclass_specimens(spark, data_dir)
    return predicted_rows(
        dataset,
        learners,
        output,
        "confidence",
        params=lambda learner: f"v={learner.shrinkage}",
    )


def lda_auto_shrinkage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the screenings with LDA, estimating the shrinkage from the data."""
    learner = LinearDiscriminantAnalysis(solver="lsqr", shrinkage="auto")
    dataset = load_numeric_screenings(spark, data_dir)
    return predicted_rows(dataset, [learner], output, "confidence")


def lda_eigen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the specimens with LDA using the eigendecomposition solver."""
    learner = LinearDiscriminantAnalysis(solver="eigen", shrinkage=0.1)
    dataset = load_multiclass_specimens(spark, data_dir)
    return predicted_rows(dataset, [learner], output, "confidence")


def qda(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Classify the screenings with QDA, with and without regularisation."""
    learners = QuadraticDiscriminantAnalysis.grid(regularisation=[0, 0.1])
    dataset = load_numeric_screenings(spark, data_dir)
    return predicted_rows(
        dataset, learners, output, "confidence", params=attrgetter("params")
    )


def logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict probabilities for the screenings with L2-regularised logistic regression."""
    dataset = load_numeric_screenings(spark, data_dir)
    return predicted_rows(dataset, [LogisticRegression()], output, "probability")


def _coefficient_rows(fold: Fold) -> Iterator[tuple]:
    """Yield one row per decision function; a binary model has one, covering all training rows."""
    model, split = fold.model, fold.side
    for i, label in enumerate(model.labels if fold.is_fitted else ()):
        n_rows = split.train_rows if model.two_class else split.class_rows[label]
        yield split.classes[label], n_rows, model.weights[i], model.intercepts[
            i
        ], model.objectives[i]


def _per_class_coefficient_rows(fold: Fold) -> Iterator[tuple]:
    """Like :func:`_coefficient_rows`, but expand a binary model into two rows of opposite sign."""
    if not (fold.is_fitted and fold.model.two_class):
        yield from _coefficient_rows(fold)
        return
    _, _, weights, intercept, objective = next(_coefficient_rows(fold))
    for label in fold.side.labels:
        sign = 2 * label - 1
        n_rows = fold.side.class_rows[label]
        yield fold.side.classes[
            label
        ], n_rows, sign * weights, sign * intercept, objective


def logistic_l1_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-fold L1 logistic regression coefficients for a strong and a weak penalty."""
    learners = LogisticRegression.grid(penalty=["l1"], cost=[0.01, 1])
    with trial(load_numeric_screenings(spark, data_dir), learners, output) as cv:
        params = cv.setting("params", lambda learner: f"c={learner.cost:g}")
        models = cv.models(_COEFFICIENT_SCHEMA, _coefficient_rows)
        return models.select(params, "fold", *_COEFFICIENT_COLUMNS, "accuracy")


def logistic_one_vs_rest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one logistic model per fold and specimen class, with predicted and correct counts."""
    with trial(
        load_multiclass_specimens(spark, data_dir), [LogisticRegression()], output
    ) as cv:
        prediction_counts = (
            cv.predictions()
            .selectExpr("fold", "prediction AS label", "prediction = label AS correct")
            .groupBy("fold", "label")
            .agg(
                count("*").alias("predicted_rows"),
                count_if("correct").alias("correct_rows"),
            )
        )
        return (
            cv.models(_COEFFICIENT_SCHEMA, _per_class_coefficient_rows)
            .join(prediction_counts, ["fold", "label"], "left")
            .fillna(0, ["predicted_rows", "correct_rows"])
            .select(
                "fold", "label", *_COEFFICIENT_COLUMNS, "predicted_rows", "correct_rows"
            )
        )


def linear_svc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-fold coefficients of a linear SVC with squared hinge loss."""
    with trial(load_numeric_screenings(spark, data_dir), [LinearSVC()], output) as cv:
        models = cv.models(_COEFFICIENT_SCHEMA, _coefficient_rows)
        return models.select("fold", *_COEFFICIENT_COLUMNS, "accuracy")


def linear_svc_balanced(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return class-balanced linear SVC coefficients for hinge/L2 and squared hinge/L1."""
    learners = [
        LinearSVC(loss="hinge", penalty="l2", class_weight="balanced"),
        LinearSVC(loss="squared_hinge", penalty="l1", class_weight="balanced"),
    ]
    with trial(load_numeric_screenings(spark, data_dir), learners, output) as cv:
        variant = cv.setting(
            "variant", lambda learner: f"{learner.loss}_{learner.penalty}"
        )
        models = cv.models(_COEFFICIENT_SCHEMA, _coefficient_rows)
        return models.select(variant, "fold", *_COEFFICIENT_COLUMNS, "accuracy")


def linear_svc_crammer_singer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-class weights of a Crammer-Singer SVC fitted jointly on all specimen classes."""
    learner = LinearSVC(multi_class="crammer_singer")
    with trial(load_multiclass_specimens(spark, data_dir), [learner], output) as cv:
        models = cv.models(_COEFFICIENT_SCHEMA, _coefficient_rows)
        return models.select("fold", "label", *_COEFFICIENT_COLUMNS, "accuracy")


def kernel_svc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the specimens as class 1 vs. rest with an RBF-kernel SVC, including margins."""
    dataset = load_binary_specimens(spark, data_dir)
    return predicted_rows(dataset, [KernelSVC()], output, "margin")


def kernel_svc_probability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert kernel SVC margins to probabilities, calibrated on the training rows."""
    dataset = load_binary_specimens(spark, data_dir)
    learner = KernelSVC(probability=True)
    return predicted_rows(dataset, [learner], output, "margin", "probability").drop(
        "prediction"
    )


def kernel_svc_multiclass(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the specimens by one-vs-one SVC voting for each of four kernels."""
    learners = KernelSVC.grid(kernel=["linear", "rbf", "poly", "sigmoid"])
    dataset = load_multiclass_specimens(spark, data_dir)
    return predicted_rows(
        dataset, learners, output, "votes", kernel=attrgetter("kernel")
    )


def nu_svc(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Summarise nu-SVC models per fold, flagging nu values infeasible for the class sizes."""
    with trial(
        load_binary_specimens(spark, data_dir), NuSVC.grid(nu=[0.5, 0.9]), output
    ) as cv:
        fitted = {
            (f.chain, f.file_id): (f.model, f.side) for f in cv.folds if f.is_fitted
        }
        in_margin_rates = dict(
            zip(fitted, inside_shares(cv.table, list(fitted.values())))
        )

        def summarise_fold(fold: Fold) -> Iterator[tuple]:
            rho = fold.model.widths[0] if fold.is_fitted else None
            yield fold.side.train_rows, fold.is_fitted, rho, in_margin_rates.get(
                (fold.chain, fold.file_id)
            )

        schema = "train_rows bigint, feasible boolean, rho double, inside_share double"
        columns = ("fold", "train_rows", "feasible", "rho", "inside_share", "accuracy")
        return cv.models(schema, summarise_fold).select(cv.setting("params"), *columns)


def decision_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the screenings with class-balanced trees at two depths, including leaf IDs."""
    learners = DecisionTree.grid(max_depth=[4, 8])
    dataset = load_numeric_screenings(spark, data_dir)
    return predicted_rows(
        dataset, learners, output, "leaf", max_depth=attrgetter("max_depth")
    )


def _describe_split(
    names: tuple[str, ...], feature_index: int, threshold: float
) -> tuple:
    return (
        (None, None)
        if feature_index == NO_FEATURE
        else (names[feature_index], threshold)
    )


def decision_tree_limits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one small, interpretable tree on all screenings and return its nodes."""
    limits = {"max_leaves": 16, "min_split_rows": 0.05, "min_leaf_rows": 0.01}
    learner = DecisionTree(criterion="entropy", max_features=None, **limits)
    with load_numeric_screenings(spark, data_dir).table(splits=()) as table:
        (fold,) = fit_learners(
            table, [Fold(PipelineConfig(learner, split=None), 0, table.whole())]
        )
        artifact_dir = OutputDir(spark, output, learner.name)("tree").vacated()
        FoldArtifacts.write(table, [fold], artifact_dir)
    nodes = []
    for tree in fold.model.trees if fold.is_fitted else ():
        labels = stable_argmax(class_shares(tree.sums, fold.model.class_weights))
        for i, (_, positives, n_rows) in enumerate(tree.sums.astype(int)):
            split_rule = _describe_split(
                table.features, tree.feature[i], tree.threshold[i]
            )
            nodes.append((tree.path[i], *split_rule, n_rows, positives, labels[i]))
    schema = """node_id bigint, feature string, threshold double, n_rows bigint, positives bigint,
        prediction int"""
    return create_local_frame(spark, nodes, schema)


def random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict probabilities for the screenings with ten-tree random forests at two depths."""
    learners = RandomForest.grid(max_depth=[5, 10])
    dataset = load_numeric_screenings(spark, data_dir)
    return predicted_rows(
        dataset, learners, output, "probability", max_depth=attrgetter("max_depth")
    )


def adaboost(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each discrete AdaBoost round's stump and the held-out accuracy after that round."""
    with trial(load_numeric_screenings(spark, data_dir), [AdaBoost()], output) as cv:
        folds = [fold for fold in cv.folds if fold.is_fitted]
        accuracies = accuracy_by_round(
            cv.table, [(fold.model, fold.side) for fold in folds]
        )
    rows = []
    for fold, round_accuracies in zip(folds, accuracies):
        model, stumps = fold.model, fold.model.stumps
        for i, accuracy in enumerate(round_accuracies):
            split_rule = _describe_split(
                fold.side.names, stumps.feature[i], stumps.threshold[i]
            )
            labels = (stumps.low[i].argmax(), stumps.high[i].argmax())
            round_stats = (model.errors[i], model.alphas[i], accuracy)
            rows.append((fold.file_id, i + 1, *split_rule, *labels, *round_stats))
    schema = """fold int, round int, feature string, threshold double, low_label int,
        high_label int, error double, alpha double, accuracy double"""
    return create_local_frame(spark, rows, schema)


def adaboost_real(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the screenings with real AdaBoost (SAMME.R), which sums the stumps' log-odds."""
    learner = AdaBoost(algorithm="SAMME.R")
    dataset = load_numeric_screenings(spark, data_dir)
    return predicted_rows(dataset, [learner], output, "margin")


def adaboost_base_learners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare AdaBoost base learners other than the stump, using up to five boosting rounds."""
    learners = AdaBoost.grid(
        base=[name for name in BASES if name != "stump"], rounds=[5]
    )
    with trial(load_binary_specimens(spark, data_dir), learners, output) as cv:
        models = cv.models(
            "rounds int", lambda f: [(len(f.model.alphas) if f.is_fitted else 0,)]
        )
        return models.select(
            cv.setting("base"), "fold", "test_rows", "rounds", "accuracy"
        )


def tree_learners_multiclass(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the specimens with a fully grown tree, a fully grown forest and boosted stumps."""
    learners = [DecisionTree(), RandomForest(), AdaBoost()]
    dataset = load_multiclass_specimens(spark, data_dir)
    return predicted_rows(dataset, learners, output, algorithm=attrgetter("name"))


def mlp_adam(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the specimens with an Adam-trained MLP, using permutation feature importance."""
    dataset = load_multiclass_specimens(spark, data_dir)
    return predicted_rows(dataset, [AdamNetwork()], output, "confidence")


def mlp_sgd(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Classify the specimens as class 1 vs. rest with momentum-SGD MLPs at two learning rates."""
    learners = SgdNetwork.grid(learning_rate=[0.001, 0.01])
    dataset = load_binary_specimens(spark, data_dir)
    return predicted_rows(
        dataset, learners, output, "probability", params=attrgetter("params")
    )
