"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from foldsmith.jobs import (
    features,
    file_models,
    importances,
    learners,
    preparation,
    raw_files,
    reports,
    results,
    scoring,
    searches,
    settings,
    streams,
)

JOB_MODULES = (
    searches,
    file_models,
    raw_files,
    preparation,
    features,
    learners,
    importances,
    settings,
    results,
    reports,
    scoring,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
