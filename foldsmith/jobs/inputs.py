"""Dataset loaders for the workspace tables, and output directories for jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.labels import one_against_rest
from foldsmith.learning.preparation import Preparation
from foldsmith.learning.stage import Learner, PreProcessing, SplitData
from foldsmith.learning.table import TrainingTable
from foldsmith.operators.metrics import BINARY, MULTICLASS
from foldsmith.operators.selection import get_run_results
from foldsmith.plans.search import Search
from foldsmith.session import make_default_output_path
from foldsmith.sources.outputs import Output
from foldsmith.sources.tables import (
    SCREENING_FEATURES,
    SCREENING_STRING_COLUMNS,
    SPECIMEN_FEATURES,
    load,
)

LABEL = "class"
POSITIVE_CLASS = 1


class OutputDir:
    """A job's output directory. Call it with a table name to get that table's ``Output``."""

    def __init__(self, spark: SparkSession, output: str | None, job: str):
        self.spark = spark
        self.path = output or make_default_output_path(spark, job)

    def __call__(self, name: str) -> Output:
        return Output(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class Dataset:
    """A labeled dataset with ``row_id``, the ``features`` columns and the label column ``class``.

    If ``fill`` is set, missing values are imputed with it; otherwise incomplete rows are dropped.
    """

    name: str
    frame: DataFrame
    features: Sequence[str]
    task: str
    fill: int | None = None

    @property
    def classes(self) -> tuple[int, ...]:
        """The class labels that are known without scanning the data."""
        return (0, 1) if self.task == BINARY else ()

    def table(self, splits: Sequence[SplitData] = (SplitData(),)) -> TrainingTable:
        """Build a training table with rows assigned to folds (five by default)."""
        preparation = None if self.fill is None else Preparation(self.fill)
        return TrainingTable(
            self.frame,
            LABEL,
            self.features,
            splits,
            classes=self.classes,
            preparation=preparation,
        )

    def search(
        self, learners: Sequence[Learner], output: str | None, **search_kwargs: Any
    ) -> Search:
        """Build a model search over this dataset; imputation also encodes any string features."""
        preprocessing = None if self.fill is None else PreProcessing(fill=self.fill)
        search_kwargs.setdefault("preparations", [preprocessing])
        return Search(
            self.frame,
            LABEL,
            learners,
            OutputDir(self.frame.sparkSession, output, "search").path,
            task=self.task,
            classes=self.classes,
            features=self.features,
            run_file=self.name,
            **search_kwargs,
        )


def with_binary_label(df: DataFrame) -> DataFrame:
    """Binarize the label column: 1 for the positive class and 0 otherwise."""
    return df.withColumn(LABEL, one_against_rest(LABEL, POSITIVE_CLASS))


def load_raw_screenings(spark: SparkSession, data_dir: str) -> Dataset:
    """Load all screenings, including string features, with a binary label (class 1 vs. rest).

    Missing values are imputed with 0.
    """
    df = with_binary_label(load(spark, data_dir, "screenings"))
    return Dataset(
        "screenings", df, SCREENING_FEATURES + SCREENING_STRING_COLUMNS, BINARY, fill=0
    )


def load_numeric_screenings(spark: SparkSession, data_dir: str) -> Dataset:
    """Like :func:`load_raw_screenings`, but with only the ten numeric features."""
    return replace(load_raw_screenings(spark, data_dir), features=SCREENING_FEATURES)


def load_multiclass_specimens(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the specimens with their original class labels. Training drops incomplete rows."""
    return Dataset(
        "specimens", load(spark, data_dir, "specimens"), SPECIMEN_FEATURES, MULTICLASS
    )


def load_binary_specimens(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the specimens that have a non-null class, with a binary label (class 1 vs. rest)."""
    labeled_df = load(spark, data_dir, "specimens").where(f"{LABEL} IS NOT NULL")
    return Dataset(
        "specimens", with_binary_label(labeled_df), SPECIMEN_FEATURES, BINARY
    )


def load_fold_results(
    spark: SparkSession,
    data_dir: str,
    metric: str = "roc_auc",
    run_file: str | None = None,
) -> DataFrame:
    """Load the workspace's fold results that have ``metric``, optionally filtered to one run."""
    tables = (load(spark, data_dir, name) for name in ("fold_results", "split_configs"))
    return get_run_results(*tables, metric, run_file)
