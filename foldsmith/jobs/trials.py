"""Helpers for cross-validating learners on a dataset and returning the results as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

from foldsmith.jobs.inputs import Dataset, OutputDir
from foldsmith.learning.stage import Learner
from foldsmith.learning.table import TrainingTable
from foldsmith.plans.cross_validation import (
    PipelineConfig,
    Fold,
    FoldArtifacts,
    cross_validate,
)
from foldsmith.sources.tables import create_local_frame


def per_chain_column(
    chains: Iterable[PipelineConfig],
    name: str,
    value_fn: Callable[[PipelineConfig], Any],
) -> Column:
    """Build a column ``name`` that maps each row's ``chain_id`` to ``value_fn(chain)``."""
    entries = (lit(item) for chain in chains for item in (chain.id, value_fn(chain)))
    return create_map(*entries)[col("chain_id")].alias(name)


@dataclass(frozen=True)
class Trial:
    """The fitted folds and stored artifacts of a cross-validation run."""

    table: TrainingTable
    chains: Sequence[PipelineConfig]
    folds: Sequence[Fold]
    stored: FoldArtifacts

    def setting(
        self, name: str, value_fn: Callable[[Learner], Any] | None = None
    ) -> Column:
        """Build a column from each row's learner, using its ``name`` attribute by default."""
        get_value = value_fn or (lambda learner: getattr(learner, name))
        return per_chain_column(
            self.chains, name, lambda chain: get_value(chain.learner)
        )

    def predictions(self) -> DataFrame:
        """Read the stored held-out predictions for each ``chain_id`` and ``fold``."""
        return self.stored.predictions.read().withColumnRenamed("file_id", "fold")

    def importances(self) -> DataFrame:
        """Read the stored feature importances for each ``algorithm`` and ``fold``."""
        importances_df = self.stored.importances.read().withColumnRenamed(
            "file_id", "fold"
        )
        algorithm = self.setting("algorithm", lambda learner: learner.name)
        return importances_df.select(algorithm, "fold", "name", "importance", "rank")

    def models(
        self, schema: str, build_rows: Callable[[Fold], Iterable[Sequence]]
    ) -> DataFrame:
        """Return rows describing each fold's model, with its ``test_rows`` and ``accuracy``."""
        rows = (
            (fold.chain.id, fold.file_id, fold.side.test_rows, *row)
            for fold in self.folds
            for row in build_rows(fold)
        )
        full_schema = f"chain_id string, fold int, test_rows bigint, {schema}"
        accuracy = expr("avg(double(prediction = label)) AS accuracy")
        scores = self.predictions().groupBy("chain_id", "fold").agg(accuracy)
        return create_local_frame(self.table.spark, rows, full_schema).join(
            scores, ["chain_id", "fold"]
        )


@contextmanager
def trial(
    dataset: Dataset,
    learners: Sequence[Learner],
    output: str | None,
    details: Sequence[str] = (),
) -> Iterator[Trial]:
    """Run 5-fold cross-validation, storing models, predictions and importances under ``output``.

    The training table stays cached inside the ``with`` block.
    """
    chains = [PipelineConfig(learner) for learner in learners]
    with dataset.table() as table:
        output_path = OutputDir(table.spark, output, learners[0].name).path
        yield Trial(table, chains, *cross_validate(table, chains, output_path, details))


def predicted_rows(
    dataset: Dataset,
    learners: Sequence[Learner],
    output: str | None,
    *details: str,
    **settings: Callable[[Learner], Any],
) -> DataFrame:
    """Run a :func:`trial` and return one prediction row per learner and example.

    Each entry in ``settings`` becomes a leading column that identifies the learner.
    """
    with trial(dataset, learners, output, details) as result:
        setting_columns = (
            result.setting(name, value_fn) for name, value_fn in settings.items()
        )
        base_columns = ("row_id", "fold", "label", "prediction")
        return result.predictions().select(*setting_columns, *base_columns, *details)
