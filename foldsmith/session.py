"""SparkSession setup and cluster utilities shared by all jobs."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from foldsmith.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()
_applications_with_package: set[str] = set()
_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with sensible defaults. All jobs also work with a user-supplied session."""
    builder = SparkSession.builder.appName("foldsmith")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def by_default(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily set the config ``name`` to ``value``, unless the session already defines it.

    Contexts are reference counted and may nest or overlap; the last to exit unsets the config.
    """
    key = spark, name
    with _settings_lock:
        if acquired := key in _setting_ref_counts or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _setting_ref_counts[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            if acquired:
                _setting_ref_counts[key] -= 1
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If none is configured, a local session falls back to a temporary directory. A cluster session
    raises instead, because a node-local directory would be lost with its node.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_DIR_SETTING} to a folder on shared storage"
                )
            shared_dir = tempfile.mkdtemp(prefix="foldsmith-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/foldsmith/{prefix}-{uuid.uuid4().hex[:12]}"


def make_default_output_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for a job that doesn't specify one.

    On a cluster the path is under the SQL warehouse, since checkpoint storage has short retention.
    """
    if spark.sparkContext.master.startswith("local"):
        return make_unique_path(spark, job_name)
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/foldsmith/{job_name}-{uuid.uuid4().hex[:12]}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Run :func:`checkpoint_frame` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_frame(df.observe(observation, *metrics))
    # Spark reports no observed metrics for a plan it optimizes to empty, so fall back to agg().
    return checkpointed_df, list(
        observation.get.values() or checkpointed_df.agg(*metrics).first()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if ``df`` has fewer, ahead of costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_in_parallel(
    spark: SparkSession | None, *actions: Callable[[], Any]
) -> list[Any]:
    """Run independent actions concurrently (serially without a session); return results in order."""
    if spark is None or len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    root = Path(__file__).parent
    with _setup_lock:
        # If the package isn't a directory, it came from an archive that spark-submit already shipped.
        if sc.applicationId in _applications_with_package or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(root.rglob("*.py")):
                archive.writestr(
                    source.relative_to(root.parent).as_posix(), source.read_bytes()
                )
        path = f"{make_unique_path(spark, 'package')}/{root.name}-{uuid.uuid4().hex[:8]}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _applications_with_package.add(sc.applicationId)
