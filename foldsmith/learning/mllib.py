"""Adapter for using any ``pyspark.ml`` estimator or pipeline as a learner in a search."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from foldsmith.functions.params import DEFAULT_PARAMS
from foldsmith.learning.fitted import TableModel
from foldsmith.learning.options import as_text
from foldsmith.learning.stage import Learner


@dataclass(frozen=True)
class MLlibModel(TableModel):
    """A fitted MLlib pipeline, held in memory or referenced by the path it was saved to."""

    pipeline: PipelineModel | str

    def _pipeline(self) -> PipelineModel:
        is_saved = isinstance(self.pipeline, str)
        return PipelineModel.load(self.pipeline) if is_saved else self.pipeline

    def score(self, df: DataFrame) -> DataFrame:
        features_col = array_to_vector("features").alias("features")
        vectorised_df = df.select(struct("*").alias("_row"), features_col)
        return self._pipeline().transform(vectorised_df).select("_row.*", "prediction")

    def copy_to(self, spark: SparkSession, path: str) -> MLlibModel:
        self._pipeline().save(path)
        return replace(self, pipeline=path)


class MLlibLearner(Learner):
    """Wraps an estimator that reads ``features`` and ``label`` and writes ``prediction``.

    It is registered under ``name`` with its explicitly set parameters. Unlike the built-in
    learners, it scans the table separately for each fold.
    """

    def __init__(self, name: str, estimator: Estimator):
        super().__init__()
        self.name = name
        self.stages = (
            estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
        )

    @property
    def params(self) -> str:
        items = (
            f"{type(stage).__name__}.{param.name}={as_text(stage.getOrDefault(param))}"
            for stage in self.stages
            for param in stage.params
            if stage.isSet(param)
        )
        return ";".join(sorted(items)) or DEFAULT_PARAMS

    def fit(self, train_df: DataFrame) -> MLlibModel:
        vectorised_df = train_df.withColumn("features", array_to_vector("features"))
        return MLlibModel(Pipeline(stages=self.stages).fit(vectorised_df))
