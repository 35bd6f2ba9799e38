"""Model search: cross-validate and rank every pipeline (``chain``) in a grid of candidate stages.

All search progress is persisted in the output directory::

    stage_configs/  split_configs/  fold_results/      shared by all runs in the directory
    runs/<run_file>/attempts/  dictionaries/  trained/
    runs/<run_file>/leaderboard/  best_model/  best_importances/

Rerunning after a failure or with a larger grid trains and scores only what is missing. The three
shared tables use the schemas expected by the reports in ``operators.selection``.
"""

from __future__ import annotations

import itertools
import threading
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import cached_property, partial
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, current_timestamp, expr, rank
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StringType

from foldsmith.functions.names import quoted
from foldsmith.functions.numbers import finite_mean
from foldsmith.learning.predictor import Predictor
from foldsmith.learning.preparation import Preparation
from foldsmith.learning.stage import (
    Classifier,
    Indicators,
    Learner,
    PreProcessing,
    SplitData,
    Transform,
    group_by_family,
)
from foldsmith.learning.table import TrainingTable
from foldsmith.operators.folds import DEFAULT_SEED
from foldsmith.operators.grid import REGISTERED_STAGES
from foldsmith.operators.metrics import (
    BINARY,
    PRIMARY_METRIC,
    METRICS,
    REGRESSION,
    task_metrics,
    filter_scorable,
)
from foldsmith.operators.registry import (
    SPLIT_REGISTRY,
    STAGE_IDS,
    STAGE_REGISTRY,
    UNRESOLVED,
    next_free_id,
)
from foldsmith.operators.selection import ranking_score
from foldsmith.plans.cross_validation import (
    IMPORTANCE_SCHEMA,
    PipelineConfig,
    Fold,
    FoldArtifacts,
    fit_feature_stages,
    fit_learners,
)
from foldsmith.session import run_in_parallel
from foldsmith.sources.outputs import Output
from foldsmith.sources.progress import StepLog, write_commit_marker
from foldsmith.sources.tables import SCHEMAS, create_local_frame

MODELS_PER_BATCH = 512

_CHAIN_SCHEMA = """
    run_file string, listed int, chain_id string, preparation string, split string,
    extraction string, selection string, algorithm string, params string"""
_FOLD_KEY = ["chain_id", "file_id"]
_FOLD_SCHEMA = f"""
    result_id bigint, chain_id string, file_id int, attempt int, converged boolean,
    {", ".join(f"{name} bigint" for name in STAGE_IDS)},
    model_path string, feature_importance_path string"""
_LABEL_TYPES = (
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "boolean",
    "string",
)
# Serializes access to the shared tables across concurrent searches in one application.
_shared_tables_lock = threading.Lock()


class SearchResult(NamedTuple):
    """Persisted search reports. ``best_model`` has one row, or is empty if nothing was fitted."""

    leaderboard: DataFrame
    fold_results: DataFrame
    best_model: DataFrame
    best_importances: DataFrame

    def best_predictor(self) -> Predictor:
        """Load the best fold model of the top-ranked pipeline."""
        best_row = self.best_model.first()
        if best_row is None:
            raise LookupError("the search fitted no model")
        return Predictor.load(self.best_model.sparkSession, best_row.model_path)


@dataclass
class Search:
    """A single attempt at a model search over ``frame``, validated on construction.

    Each stage takes a list of candidates, such as the result of ``Stage.grid``; ``None`` skips an
    optional stage. ``features`` defaults to all columns except ``key`` and ``label``. ``metrics``
    adds custom aggregates over ``label`` and ``prediction``. Pipelines are ranked by the mean of
    ``rank_by``, which defaults to the task's primary metric; for custom metrics, higher is better.
    A binary task rejects a third class unless ``one_against_rest`` is set, in which case every
    class except ``positive`` is treated as negative.
    """

    frame: DataFrame
    label: str
    learners: Sequence[Learner]
    output: str
    _: KW_ONLY
    preparations: Sequence[PreProcessing | None] = (None,)
    splits: Sequence[SplitData] = (SplitData(),)
    extractions: Sequence[Transform | None] = (None,)
    selections: Sequence[Transform | None] = (None,)
    task: str = BINARY
    positive: Any = 1
    one_against_rest: bool = False
    classes: Sequence = ()
    metrics: Mapping[str, Column] = field(default_factory=dict)
    rank_by: str | None = None
    features: Sequence[str] | None = None
    key: str = "row_id"
    run_file: str = "dataset"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.features is None:
            self.features = [
                c for c in self.frame.columns if c not in (self.key, self.label)
            ]
        self._check_stages()
        self._check_columns()
        self.rank_by = self.rank_by or PRIMARY_METRIC[self.task]
        if self.rank_by not in (*METRICS[self.task], *self.metrics):
            raise ValueError(f"{self.rank_by!r} is not a metric of this search")
        stages = (
            self.preparations,
            self.splits,
            self.extractions,
            self.selections,
            self.learners,
        )
        combinations = itertools.product(*map(dict.fromkeys, stages))
        self.chains = [
            PipelineConfig(learner, split, extraction, selection, preparation)
            for preparation, split, extraction, selection, learner in combinations
        ]

    def _check_stages(self) -> None:
        if self.task not in METRICS:
            raise ValueError(
                f"the task must be one of {list(METRICS)}, not {self.task!r}"
            )
        expected_types = {
            "preparations": PreProcessing | None,
            "splits": SplitData,
            "extractions": Transform | None,
            "selections": Transform | None,
            "learners": Learner,
        }
        for role, stage_type in expected_types.items():
            candidates = getattr(self, role)
            if not candidates or not all(
                isinstance(stage, stage_type) for stage in candidates
            ):
                raise ValueError(
                    f"{role} must list one or more of {stage_type}, not {candidates!r}"
                )
        if any(split.label not in (None, self.label) for split in self.splits):
            raise ValueError(
                f"every split must be stratified by the label {self.label!r}"
            )
        classifiers = [
            learner for learner in self.learners if isinstance(learner, Classifier)
        ]
        if self.task == REGRESSION and classifiers:
            raise ValueError(
                f"{classifiers} are classifiers and can't be used for regression"
            )
        if any(isinstance(stage, Indicators) for stage in self.preparations):
            unsupported = [
                learner for learner in self.learners if not learner.takes_indicators
            ]
            if unsupported := [
                *unsupported,
                *filter(None, (*self.extractions, *self.selections)),
            ]:
                raise ValueError(f"{unsupported} can't work on indicators")

    def _check_columns(self) -> None:
        types = {column.name: column.dataType for column in self.frame.schema}
        if missing := [
            c for c in (self.label, self.key, *self.features) if c not in types
        ]:
            raise ValueError(
                f"the dataset lacks the label, key or feature columns {missing}"
            )
        if not self.features or self.label in self.features:
            raise ValueError(
                "there must be at least one feature, and the label can't be one"
            )
        if not isinstance(types[self.key], IntegralType):
            raise ValueError(f"the key {self.key!r} must be an integer column")
        if types[self.label].simpleString() not in _LABEL_TYPES:
            raise ValueError(
                f"the label {self.label!r} must have one of the types {_LABEL_TYPES}"
            )
        allowed_types = NumericType | BooleanType
        if all(preparation and preparation.encode for preparation in self.preparations):
            allowed_types |= StringType
        if unsupported := [
            c for c in self.features if not isinstance(types[c], allowed_types)
        ]:
            raise ValueError(
                f"the features {unsupported} aren't numbers and wouldn't be encoded"
            )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the input DataFrame."""
        return self.frame.sparkSession

    def _shared(self, name: str) -> Output:
        return Output(self.spark, f"{self.output}/{name}")

    def _own(self, name: str) -> Output:
        return self._shared(
            f"runs/{quote(self.run_file, safe='').replace('%', '~')}/{name}"
        )

    def _progress(self, name: str) -> StepLog:
        return StepLog(self.spark, self._own(name).path)

    def run(self) -> SearchResult:
        """Run any pending training and scoring, then write the reports."""
        self.train()
        self.score()
        return self.report()

    @cached_property
    def attempt(self) -> int:
        """This attempt's number. Raises if the run was started with different data or settings.

        The data is fingerprinted with a checksum of its keys, labels and features.
        """
        columns = [quoted(name) for name in (self.key, self.label, *self.features)]
        # xxhash64 skips nulls, so hash null flags to detect a value moving to an adjacent null column.
        checksum = expr(
            f"bit_xor(xxhash64({', '.join(f'{c}, isnull({c})' for c in columns)}))"
        )
        fingerprint = {
            "rows": list(self.frame.agg(count("*"), checksum).first()),
            "label": self.label,
            "features": list(self.features),
            "task": self.task,
            "positive": self.positive,
            "metrics": sorted(self.metrics),
            "seed": self.seed,
        }
        log = self._progress("attempts")
        previous_attempts = [metadata for _, metadata in log.finished()]
        if previous_attempts and previous_attempts[0] != fingerprint:
            raise ValueError(f"{log.path} belongs to the search {previous_attempts[0]}")
        write_commit_marker(self.spark, log.next_folder(), fingerprint)
        return len(previous_attempts) + 1

    @cached_property
    def stage_ids(self) -> dict[str, tuple[int, ...]]:
        """Each pipeline's ``STAGE_IDS`` values. Registers any new configurations."""

        def get_stage_keys(
            pipeline: PipelineConfig,
        ) -> list[tuple[str, str, str] | None]:
            stages = (
                pipeline.preparation,
                pipeline.extraction,
                pipeline.selection,
                pipeline.learner,
            )
            return [
                s and (role, s.name, s.params)
                for role, s in zip(REGISTERED_STAGES, stages)
            ]

        split_keys = [(self.run_file, split.params) for split in self.splits]
        stage_keys = list(
            {key for pipeline in self.chains for key in get_stage_keys(pipeline) if key}
        )
        with _shared_tables_lock:
            split_ids, config_ids = run_in_parallel(
                self.spark,
                lambda: SPLIT_REGISTRY.ids_for(
                    self._shared("split_configs"), split_keys
                ),
                lambda: STAGE_REGISTRY.ids_for(
                    self._shared("stage_configs"), stage_keys
                ),
            )
        return {
            pipeline.id: (
                split_ids[self.run_file, pipeline.split.params],
                *(config_ids.get(key, UNRESOLVED) for key in get_stage_keys(pipeline)),
            )
            for pipeline in self.chains
        }

    def trained(self) -> list[FoldArtifacts]:
        """Return the fold batches whose models, predictions and importances are committed."""
        committed = self._progress("trained").finished()
        return [
            FoldArtifacts(self.spark, path, metadata["folds"])
            for path, metadata in committed
        ]

    def train(self, learners: Sequence[Learner] | None = None) -> None:
        """Fit the untrained pipelines, optionally only those that use one of ``learners``."""
        attempt = self.attempt
        trained_ids = {
            fold["chain_id"] for batch in self.trained() for fold in batch.folds
        }
        selected_learners = set(self.learners if learners is None else learners)
        pending = [
            p
            for p in self.chains
            if p.id not in trained_ids and p.learner in selected_learners
        ]

        def train_pending() -> None:
            for preparation, pipelines in itertools.groupby(
                pending, lambda p: p.preparation
            ):
                self._train(attempt, preparation, list(pipelines))

        run_in_parallel(self.spark, train_pending, lambda: self.stage_ids)

    def _train(
        self, attempt: int, stage: PreProcessing | None, pipelines: list[PipelineConfig]
    ) -> None:
        preparation = None
        if stage:
            path = self._own(f"dictionaries/attempt{attempt}-{pipelines[0].id}").path
            preparation = Preparation.fit(stage, self.frame, self.features, path)
        with TrainingTable(
            self.frame,
            self.label,
            self.features,
            self.splits,
            key=self.key,
            seed=self.seed,
            regression=self.task == REGRESSION,
            classes=self.classes,
            preparation=preparation,
        ) as table:
            is_binary = len({self.positive, *(table.classes or ())}) <= 2
            if self.task == BINARY and not (is_binary or self.one_against_rest):
                raise ValueError(
                    f"a binary task needs the class {self.positive!r} and one other, "
                    f"but the labels are {table.classes[:10]}"
                )

            def train_batch(folds: list[Fold]) -> None:
                fitted = fit_learners(table, folds)
                FoldArtifacts.write(
                    table, fitted, self._progress("trained").next_folder()
                )

            batches = _batch_folds(fit_feature_stages(table, pipelines))
            run_in_parallel(
                self.spark, *(partial(train_batch, folds) for folds in batches)
            )

    def score(self) -> None:
        """Append one result row for each fold that is trained but not yet scored."""
        pipeline_ids = self.stage_ids.keys()
        results_output = self._shared("fold_results")
        with _shared_tables_lock:
            scored, first_id = set(), 1
            if results_output.exists():
                scored = set(
                    map(tuple, self.fold_results().select(*_FOLD_KEY).collect())
                )
                first_id = next_free_id(self._all_results(), "result_id")
            pending = [
                (batch, fold)
                for batch in self.trained()
                for fold in batch.folds
                if fold["chain_id"] in pipeline_ids
                and (fold["chain_id"], fold["file_id"]) not in scored
            ]
            if pending:
                results_output.append(self._results_of(pending, first_id))

    def _results_of(
        self, folds: Sequence[tuple[FoldArtifacts, dict]], first_id: int
    ) -> DataFrame:
        fold_rows = [
            (
                *(
                    result_id,
                    fold["chain_id"],
                    fold["file_id"],
                    self.attempt,
                    fold["converged"],
                ),
                *self.stage_ids[fold["chain_id"]],
                *(fold["model_path"], batch.importances.path),
            )
            for result_id, (batch, fold) in enumerate(folds, first_id)
        ]
        batches = dict.fromkeys(batch for batch, _ in folds)
        predictions = self.spark.read.parquet(
            *(batch.predictions.path for batch in batches)
        )
        scores = task_metrics(self.task, predictions, _FOLD_KEY, positive=self.positive)
        if self.metrics:
            custom_aggs = [
                column.cast("double").alias(name)
                for name, column in self.metrics.items()
            ]
            scores = scores.join(
                filter_scorable(predictions).groupBy(*_FOLD_KEY).agg(*custom_aggs),
                _FOLD_KEY,
            )
        results = scores.join(
            create_local_frame(self.spark, fold_rows, _FOLD_SCHEMA), _FOLD_KEY
        )
        results = results.withColumn("computed_at", current_timestamp())
        empty_df = create_local_frame(self.spark, [], self._result_schema())
        return empty_df.unionByName(results, allowMissingColumns=True)

    def _result_schema(self) -> str:
        custom_fields = "".join(f", {quoted(name)} double" for name in self.metrics)
        search_fields = "chain_id string, attempt int, converged boolean, n_rows bigint"
        return f"{SCHEMAS['fold_results']}, {search_fields}{custom_fields}"

    def _all_results(self) -> DataFrame:
        results_output = self._shared("fold_results")
        if not results_output.exists():
            return create_local_frame(self.spark, [], self._result_schema())
        return self.spark.read.schema(self._result_schema()).parquet(
            results_output.path
        )

    def _chain_frame(self) -> DataFrame:
        def to_row(pipeline: PipelineConfig) -> tuple:
            stages = (
                pipeline.preparation,
                pipeline.split,
                pipeline.extraction,
                pipeline.selection,
            )
            descriptions = (stage and str(stage) for stage in stages)
            return (
                pipeline.id,
                *descriptions,
                pipeline.learner.name,
                pipeline.learner.params,
            )

        rows = (
            (self.run_file, i, *to_row(pipeline))
            for i, pipeline in enumerate(self.chains)
        )
        return create_local_frame(self.spark, rows, _CHAIN_SCHEMA)

    def fold_results(self) -> DataFrame:
        """Return this search's stored fold results, joined with their pipeline descriptions."""
        run_filter = col("sd_id").isin({ids[0] for ids in self.stage_ids.values()})
        return (
            self._all_results().where(run_filter).join(self._chain_frame(), "chain_id")
        )

    def report(self) -> SearchResult:
        """Write the leaderboard, the top pipeline's best fold model, and its feature importances.

        The model is not refit on all rows. Ties are broken by pipeline order, then by lowest fold.
        """
        results = self.fold_results()
        score_order = ranking_score(self.rank_by).desc_nulls_last()
        mean_metrics = results.groupBy("chain_id").agg(
            count("*").cast("int").alias("folds"),
            *map(finite_mean, (*METRICS[self.task], *self.metrics)),
        )

        def rank_within(*partition_cols: str) -> Column:
            return rank().over(
                Window.partitionBy("run_file", *partition_cols).orderBy(score_order)
            )

        ranked = (
            self._chain_frame()
            .join(mean_metrics, "chain_id", "left")
            .fillna(0, ["folds"])
            .withColumn("rank", rank_within())
            .withColumn("best_of_algorithm", rank_within("algorithm") == 1)
        )
        leaderboard = self._own("leaderboard").replace(ranked)
        ranks = leaderboard.select(
            "chain_id", "rank", col(self.rank_by).alias("chain_mean")
        )
        candidates = results.join(ranks, "chain_id")
        best_rows = candidates.orderBy("rank", "listed", score_order, "file_id").take(1)
        importances = create_local_frame(self.spark, [], IMPORTANCE_SCHEMA)
        for fold in best_rows:
            fold_filter = (col("chain_id") == fold.chain_id) & (
                col("file_id") == fold.file_id
            )
            importances = (
                Output(self.spark, fold.feature_importance_path)
                .read()
                .where(fold_filter)
            )
        best_df = create_local_frame(self.spark, best_rows, candidates.schema)
        best_model, best_importances = run_in_parallel(
            self.spark,
            lambda: self._own("best_model").replace(best_df),
            lambda: self._own("best_importances").replace(importances),
        )
        return SearchResult(leaderboard, results, best_model, best_importances)


def _batch_folds(folds: Sequence[Fold]) -> Iterator[list[Fold]]:
    """Yield size-limited commit batches, each holding whole pipelines of one learner family."""
    for family in group_by_family(folds, lambda fold: fold.chain.learner):
        batch: list[Fold] = []
        for _, pipeline_folds in itertools.groupby(family, lambda fold: fold.chain):
            if (
                len({(fold.chain.learner, fold.side) for fold in batch})
                >= MODELS_PER_BATCH
            ):
                yield batch
                batch = []
            batch.extend(pipeline_folds)
        yield batch
