"""Configurable stages of a model search: preprocessing, splitting, transforms and learners."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import TYPE_CHECKING, Any, ClassVar, Self

from pyspark.sql import DataFrame

from foldsmith.functions.params import (
    DEFAULT_FOLDS,
    DEFAULT_PARAMS,
    DEFAULT_REPETITIONS,
)
from foldsmith.learning import options
from foldsmith.learning.fitted import Fitted
from foldsmith.learning.options import Option
from foldsmith.session import run_in_parallel

if TYPE_CHECKING:
    from foldsmith.learning.passes import Work
    from foldsmith.learning.sides import Side
    from foldsmith.learning.table import TrainingTable

MAX_FOLDS = 999_999


class Stage:
    """A parameterized pipeline stage. Unknown or invalid parameters are rejected on construction.

    Subclasses set ``name`` and declare each parameter as an :class:`Option`. ``ignored_flags``
    lists single-machine solver flags, which cannot affect results and are skipped when parsing
    parameter strings.
    """

    name: ClassVar[str]
    ignored_flags: ClassVar[tuple[str, ...]] = ()
    _by_name: ClassVar[dict[str, type[Stage]]] = {}

    def __init_subclass__(cls) -> None:
        if "name" in vars(cls):
            Stage._by_name[cls.name.lower()] = Stage._by_name[cls.__name__.lower()] = (
                cls
            )

    def __init__(self, **params: Any):
        declared = self.options()
        self.given = {}
        for name, value in params.items():
            if name not in declared:
                raise ValueError(
                    f"{self.name} has no parameter {name!r}, only {list(declared)}"
                )
            try:
                self.given[name] = declared[name].check(value)
            except (TypeError, ValueError) as error:
                raise ValueError(
                    f"{self.name}: invalid {name}={value!r}: {error}"
                ) from None
        self.validate()

    def validate(self) -> None:
        """Raise ``ValueError`` if individually valid parameters are incompatible."""

    @classmethod
    def options(cls) -> dict[str, Option]:
        """Return the declared parameters, keyed by name."""
        members = (
            item for base in reversed(cls.__mro__) for item in vars(base).items()
        )
        return {name: member for name, member in members if isinstance(member, Option)}

    @classmethod
    def grid(cls, **param_grid: Iterable[Any]) -> list[Self]:
        """Build one stage per parameter combination, with the last parameter varying fastest."""
        return [
            cls(**dict(zip(param_grid, values)))
            for values in itertools.product(*param_grid.values())
        ]

    @staticmethod
    def parse(stage_name: str, params: str = DEFAULT_PARAMS) -> Stage:
        """Build a stage from its name or class name and a parameter string like ``d=7;t=50``."""
        stage_cls = Stage._by_name.get(stage_name.lower())
        if stage_cls is None:
            raise ValueError(f"unknown stage {stage_name!r}")
        name_by_flag = {
            option.flag: name for name, option in stage_cls.options().items()
        }
        items = (
            []
            if params == DEFAULT_PARAMS
            else [i.partition("=") for i in params.split(";")]
        )
        return stage_cls(
            **{
                name_by_flag.get(f, f): v
                for f, _, v in items
                if f not in stage_cls.ignored_flags
            }
        )

    @property
    def params(self) -> str:
        """The explicitly set parameters, as the string under which the stage is registered."""
        declared = self.options()
        items = (
            f"{declared[name].flag}={options.as_text(v)}"
            for name, v in self.given.items()
        )
        return ";".join(sorted(items)) or DEFAULT_PARAMS

    def __repr__(self) -> str:
        return f"{self.name} {self.params}"

    def __eq__(self, other: object) -> bool:
        return type(other) is type(self) and repr(other) == repr(self)

    def __hash__(self) -> int:
        return hash(repr(self))


class PreProcessing(Stage):
    """Replace missing values with ``fill`` and, if ``encode``, encode text columns as integers."""

    name = "pre_processing"
    fill = Option("m", 0, options.integer)
    encode = Option("l", True, options.boolean)


class Indicators(PreProcessing):
    """Fill missing values and one-hot encode the text columns.

    Logistic regression and linear classifiers with squared hinge loss support any number of
    indicator features.
    """

    name = "indicators"

    def validate(self) -> None:
        if not self.encode:
            raise ValueError("indicators always encode their texts")


class SplitData(Stage):
    """Assign rows to stratified ``folds``, reshuffling for each repetition."""

    name = "split_data"
    folds = Option("k", DEFAULT_FOLDS, options.integer_between(2, MAX_FOLDS))
    repetitions = Option("r", DEFAULT_REPETITIONS, options.count)
    label = Option("l", None, str)


class Trainable(Stage):
    """A stage that is fitted on the training rows of each split.

    Custom stages implement :meth:`fit`. The built-in stages override :meth:`fit_all` instead, so
    that all their folds and parameter settings share the same table scans.
    """

    def fit(self, train_df: DataFrame) -> Fitted:
        """Fit on a DataFrame with ``row_id``, ``label``, ``features`` and ``weight`` columns.

        For classifiers, ``label`` is the zero-based class index.
        """
        raise NotImplementedError

    @staticmethod
    def fit_all(
        table: TrainingTable, jobs: Sequence[tuple[Trainable, Side]]
    ) -> list[Fitted]:
        """Fit each stage on its fold view, returning the results in the order of ``jobs``."""
        fit_fns = [
            partial(stage.fit, table.training_frame(view)) for stage, view in jobs
        ]
        return run_in_parallel(table.spark, *fit_fns)

    def training(self, view: Side) -> Work:
        """Express the fit on one fold view as a sequence of sum aggregations.

        In this form, the fit can also run as a row of a table.
        """
        raise NotImplementedError

    @property
    def fits_by_sums(self) -> bool:
        """Whether the stage implements :meth:`training`, as all built-in learners do."""
        return type(self).training is not Trainable.training


class Transform(Trainable):
    """A feature extraction or selection stage; fitting returns a ``FeatureMap``."""


class Learner(Trainable):
    """A classifier or regressor; fitting returns a ``Model``."""

    importance_by_permutation: ClassVar[bool] = False
    takes_indicators: ClassVar[bool] = False


class Classifier(Learner):
    """A learner that requires class labels and cannot be used in a regression search."""


def group_by_family(
    items: Iterable[Any], get_stage: Callable[[Any], Trainable]
) -> list[list[Any]]:
    """Group items whose stages have the same ``fit_all`` and can therefore share table scans."""
    families = defaultdict(list)
    for item in items:
        families[get_stage(item).fit_all].append(item)
    return list(families.values())


def fit_stages(
    table: TrainingTable, jobs: Sequence[tuple[Trainable, Side]]
) -> list[Fitted]:
    """Fit any mix of stages, deduplicating jobs and running stage families in parallel."""
    families = group_by_family(dict.fromkeys(jobs), lambda job: job[0])
    fit_fns = [partial(family[0][0].fit_all, table, family) for family in families]
    results = run_in_parallel(table.spark, *fit_fns)
    fitted_by_job = dict(
        zip(itertools.chain(*families), itertools.chain(*results), strict=True)
    )
    return [fitted_by_job[job] for job in jobs]
