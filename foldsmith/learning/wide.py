"""Linear models over one-hot encoded text columns, with weights stored in a DataFrame.

With the ``Indicators`` preparation, a training table stores each text value as a dictionary code.
Each code represents an indicator feature named ``<column>=<value>``. There may be as many
indicators as rows, so names, weights and importances are never collected to the driver. The solver
is in ``learning.wide_solver``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from foldsmith.learning.fitted import TableModel
from foldsmith.learning.linear import LinearLearner, LinearModel
from foldsmith.learning.sides import Side
from foldsmith.learning.table import TrainingTable
from foldsmith.learning.wide_solver import FeatureLayout, minimise_wide
from foldsmith.operators.joins import FIELD_OVERHEAD_BYTES, lookup_join
from foldsmith.session import checkpoint_frame
from foldsmith.sources.tables import create_local_frame


@dataclass(frozen=True)
class WideLinearModel(TableModel):
    """A ``dense`` model for the numeric features, plus a weight table for the ``coded`` features.

    ``indicators`` is a DataFrame with the ``code``, ``name`` and ``weights`` of all
    ``n_indicators`` indicators (one weight per output of the dense model), or its path once saved.
    ``vocabularies`` holds the indicator name prefix and indicator count of each encoded feature.
    """

    dense: LinearModel
    dense_names: tuple[str, ...]
    coded: tuple[bool, ...]
    n_indicators: int
    indicators: DataFrame | str
    vocabularies: tuple[tuple[str, int], ...] = ()

    @property
    def converged(self) -> bool:
        return self.dense.converged

    def copy_to(self, spark: SparkSession, folder: str) -> WideLinearModel:
        self._indicators(spark).write.parquet(folder)
        return replace(self, indicators=folder)

    def _indicators(self, spark: SparkSession) -> DataFrame:
        is_saved = isinstance(self.indicators, str)
        return spark.read.parquet(self.indicators) if is_saved else self.indicators

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the ``name`` and ``weight`` of every feature for the model's first output."""
        dense_rows = zip(self.dense_names, self.dense.weights[0].tolist())
        indicators_df = self._indicators(spark).selectExpr(
            "name", "weights[0] AS weight"
        )
        return indicators_df.union(
            create_local_frame(
                spark, dense_rows, "name string, weight double"
            ).coalesce(1)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Score rows by joining each text value to its weights. Unseen values contribute zero.

        Each column is joined only to its own weights, so only high-cardinality columns shuffle.
        """
        model = self.dense
        outputs = range(len(self.dense.labels))
        indicators_df = self._indicators(df.sparkSession)
        encoded_indices = np.flatnonzero(self.coded)
        columns = zip(
            encoded_indices,
            self.vocabularies or [("", self.n_indicators)] * len(encoded_indices),
        )
        padded_weights = np.zeros((len(outputs), len(self.coded)))
        padded_weights[:, ~np.array(self.coded)] = model.weights
        scored_df = df.withColumn(
            "_scores", expr(_scores(padded_weights, model.intercepts))
        )
        updated_scores = expr(
            "transform(_scores, (score, at) -> score + nvl(get(_own, at), 0))"
        )
        for index, (prefix, count) in sorted(columns, key=lambda column: -column[1][1]):
            vocabulary_df = indicators_df.where(col("name").startswith(prefix))
            weights_df = vocabulary_df.selectExpr("code AS _code", "weights AS _own")
            estimated_bytes = count * FIELD_OVERHEAD_BYTES * (2 + len(outputs))
            keyed_df = scored_df.selectExpr("*", f"bigint(features[{index}]) AS _code")
            joined_df = lookup_join(
                keyed_df, weights_df, ["_code"], "left", estimated_bytes
            )
            scored_df = joined_df.withColumn("_scores", updated_scores).drop(
                "_code", "_own"
            )
        labels = ", ".join(map(str, model.labels))
        best_label = f"element_at(array({labels}), int(array_position(_scores, array_max(_scores))))"
        prediction = f"double({'_scores[0] > 0' if model.two_class else best_label}) AS prediction"
        margin = ["_scores[0] AS margin"] * model.two_class
        return scored_df.selectExpr("*", prediction, *margin).drop("_scores")


def _scores(weights: np.ndarray, intercepts: np.ndarray) -> str:
    """Build SQL for the dot product of ``features`` with each weight row, plus its intercept."""
    scores = []
    for row, intercept in zip(weights.tolist(), intercepts.tolist()):
        literals = ", ".join(f"{weight!r}D" for weight in row)
        terms = f"zip_with(features, array({literals}), (x, w) -> x * w)"
        scores.append(
            f"aggregate({terms}, {intercept!r}D, (total, term) -> total + term)"
        )
    return f"array({', '.join(scores)})"


def indicator_names(table: TrainingTable) -> DataFrame:
    """Return the ``code`` and ``name`` of each indicator in ``table``."""
    dictionary_df = table.preparation.dictionary(table.spark)
    return dictionary_df.selectExpr("code", "column_name || '=' || value AS name")


def _encoded_feature_mask(table: TrainingTable) -> tuple[bool, ...]:
    return tuple(name in table.preparation.texts for name in table.features)


def fit_wide(
    table: TrainingTable, jobs: Sequence[tuple[LinearLearner, Side]]
) -> list[WideLinearModel]:
    """Fit linear learners on a table with indicator features, sharing passes over the data."""
    if any(not learner.takes_indicators or fold.maps for learner, fold in jobs):
        raise ValueError(
            "indicators need linear learners with smooth losses, and no feature stage"
        )
    if not jobs:
        return []
    names_df = indicator_names(table)
    encoded_mask = _encoded_feature_mask(table)
    problem_groups = [learner.problems(fold) for learner, fold in jobs]
    problems = [problem for group in problem_groups for problem in group]
    prefixes = [
        f"{name}="
        for name, is_encoded in zip(table.features, encoded_mask)
        if is_encoded
    ]
    count_exprs = (count_if(col("name").startswith(prefix)) for prefix in prefixes)
    n_indicators, *vocabulary_sizes = names_df.agg(F.count("*"), *count_exprs).first()
    vocabularies = tuple(zip(prefixes, vocabulary_sizes))
    layout = FeatureLayout.of(
        encoded_mask, n_indicators, table.whole().train_rows, len(problems)
    )
    heads, rare_df = minimise_wide(table, layout, problems)

    dense_names = tuple(table.features[index] for index in layout.dense)
    dense, common = np.hsplit(
        np.array([head.parameters for head in heads]), [len(dense_names) + 1]
    )
    common_df = create_local_frame(
        table.spark, enumerate(common.T.tolist()), rare_df.schema
    )
    weights_df = checkpoint_frame(
        rare_df.union(common_df).join(names_df, "code").hint("rebalance")
    )
    solutions = [
        head._replace(parameters=parameters) for head, parameters in zip(heads, dense)
    ]
    models, offset = [], 0
    for (learner, fold), group in zip(jobs, problem_groups):
        job_weights_df = weights_df.withColumn(
            "weights", F.slice("weights", offset + 1, len(group))
        )
        model = learner.model_from(fold, solutions[offset : offset + len(group)])
        models.append(
            WideLinearModel(
                model,
                dense_names,
                encoded_mask,
                n_indicators,
                job_weights_df,
                vocabularies,
            )
        )
        offset += len(group)
    return models
