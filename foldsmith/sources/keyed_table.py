"""A hash-bucketed Parquet table with upserts whose cost scales with the number of changed keys.

Rows are stored in one ``bucket=<n>`` directory per hash bucket of their key, so any Spark reader
can open it as a partitioned table. An upsert reads and rewrites only the affected buckets. Bucket
size stays stable as the table grows because buckets are split one at a time (linear hashing;
Litwin, 1980). A key's bucket is computed from the bucket count, with no listing or index lookup.

New buckets are staged next to the table and committed with a single rename. An interrupted swap is
completed the next time the table is opened. Old buckets are moved out before new ones are moved in,
so readers never see both versions of a key; as with ``Output``, old buckets are archived in
``_superseded`` rather than deleted.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from foldsmith.functions.names import quoted
from foldsmith.session import (
    by_default,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)
from foldsmith.sources import files
from foldsmith.sources.outputs import METADATA_FILE, SUPERSEDED_DIR
from foldsmith.sources.tables import create_local_frame

BUCKET_COLUMN = "bucket"
ROWS_PER_BUCKET = 8192
STATE_DIR = "_state"
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class _TableState(NamedTuple):
    """Table metadata as of the latest commit.

    ``change`` is the commit ID and ``replaced`` lists the bucket directories it replaced.
    ``highest`` is the high-water mark of the serial column.
    """

    schema: dict
    buckets: int = 1
    rows: int = 0
    change: str = ""
    replaced: Sequence[str] = ()
    highest: int = 0


class KeyedTable:
    """A table at ``path`` in which upserted rows replace all existing rows with the same ``keys``.

    Key matching is null-safe. Each bucket holds ``bucket_rows`` rows on average. Rows are bucketed
    by ``keys``, or by the subset in ``bucket_by`` to co-locate small groups of related keys. If a
    ``serial`` column is given, its next unused value is available without a scan. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        bucket_by: Sequence[str] = (),
        bucket_rows: int = ROWS_PER_BUCKET,
        serial: str | None = None,
    ):
        if not set(bucket_by) <= set(keys) or bucket_rows < 1:
            raise ValueError(
                "buckets must be chosen by keys, and hold at least one row"
            )
        self.spark = spark
        self.path = files.to_absolute_path(spark, path)
        self.serial = serial
        self.keys = list(keys)
        self.bucket_by = bucket_by or keys
        self.bucket_rows = bucket_rows
        self._parent, self._name = self.path.rsplit("/", 1)
        self._ready = f"{self._parent}/_{self._name}.ready"

    def exists(self) -> bool:
        """Return whether any upsert has been committed, including an empty one."""
        return self._layout() is not None

    def next_serial(self) -> int:
        """Return a positive integer above every ``serial`` value written, including replaced rows."""
        state = self._layout()
        return state.highest + 1 if state else 1

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Read all rows, or ``default`` if the table doesn't exist. Valid until the next upsert."""
        if state := self._layout():
            schema = StructType.fromJson(state.schema)
            return self._scan([self.path], schema).drop(BUCKET_COLUMN)
        if default is None:
            raise FileNotFoundError(f"no table in {self.path}")
        return default

    def around(self, keys_df: DataFrame, default: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but pruned to the buckets that the rows of ``keys_df`` hash to."""
        state = self._layout()
        if state is None or state.buckets == 1:
            return self.read(default)
        (bucket_ids,) = keys_df.agg(collect_set(self._bucket(state))).first()
        return self._rows_in(self._folders(bucket_ids), state)

    def rows_around(self, num_keys: int) -> int:
        """Estimate the rows :meth:`around` reads for ``num_keys`` keys in distinct buckets."""
        state = self._layout()
        return min(state.rows, num_keys * self.bucket_rows) if state else 0

    def upsert(self, df: DataFrame) -> None:
        """Upsert the rows of ``df`` by key. The operation is idempotent."""
        if BUCKET_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"the column name {BUCKET_COLUMN!r} is taken by the table's folders"
            )
        old_state = self._layout() or _TableState(df.schema.toNullable().jsonValue())
        serial = col(quoted(self.serial)) if self.serial else lit(0)
        metrics = count("*"), collect_set(self._bucket(old_state)), F.max(serial)
        updates_df, (num_rows, affected_buckets, max_serial) = checkpoint_with_metrics(
            df, *metrics
        )
        if old_state.change and not num_rows:
            return
        num_buckets = max(
            old_state.buckets, math.ceil((old_state.rows + num_rows) / self.bucket_rows)
        )
        new_state = _TableState(
            old_state.schema,
            num_buckets,
            old_state.rows + num_rows,
            uuid.uuid4().hex[:12],
        )
        new_state = new_state._replace(highest=max(old_state.highest, max_serial or 0))
        split_buckets = (
            _bucket_for_hash(i, old_state.buckets)
            for i in range(old_state.buckets, new_state.buckets)
        )
        replaced_dirs = self._folders({*affected_buckets, *split_buckets})

        staging_dir = f"{self._parent}/_{self._name}.{new_state.change}"
        if num_rows:
            num_output_buckets = (
                max(len(replaced_dirs), len(affected_buckets))
                + new_state.buckets
                - old_state.buckets
            )
            num_tasks = min(num_output_buckets, get_shuffle_partitions(self.spark))
            new_state = self._merge(
                self._rows_in(replaced_dirs, old_state),
                updates_df,
                new_state,
                staging_dir,
                num_tasks,
            )
        else:
            updates_df.write.parquet(f"{staging_dir}/{BUCKET_COLUMN}=0")
        metadata = json.dumps(
            new_state._replace(replaced=replaced_dirs)._asdict()
        ).encode()
        if files.exists(self.spark, self.path):
            files.write_bytes(self.spark, f"{staging_dir}/{METADATA_FILE}", metadata)
            files.move(self.spark, staging_dir, self._ready)
            self._swap()
        else:
            files.write_bytes(
                self.spark, f"{staging_dir}/{STATE_DIR}/{METADATA_FILE}", metadata
            )
            files.move(self.spark, staging_dir, self.path)

    def _merge(
        self,
        existing_df: DataFrame,
        updates_df: DataFrame,
        state: _TableState,
        staging_dir: str,
        num_tasks: int,
    ) -> _TableState:
        """Stage the merged buckets and return the new state. Input ``state.rows`` includes replaced rows."""
        combined_df = existing_df.withColumn("_fresh", lit(False)).unionByName(
            updates_df.withColumn("_fresh", lit(True)), allowMissingColumns=True
        )
        key_window = Window.partitionBy(BUCKET_COLUMN, *map(quoted, self.keys))
        observation = Observation()
        merged_df = (
            combined_df.withColumn(BUCKET_COLUMN, self._bucket(state))
            .repartitionById(num_tasks, BUCKET_COLUMN)
            .withColumn("_stale", F.max("_fresh").over(key_window) != col("_fresh"))
            .observe(observation, count_if("_stale"))
            .where("NOT _stale")
            .drop("_fresh", "_stale")
        )
        merged_df.write.partitionBy(BUCKET_COLUMN).parquet(staging_dir)
        schema = merged_df.drop(BUCKET_COLUMN).schema.toNullable().jsonValue()
        return state._replace(
            schema=schema, rows=state.rows - sum(observation.get.values())
        )

    def _bucket(self, state: _TableState) -> Column:
        """Column form of :func:`_bucket_for_hash`. Integer keys hash the same regardless of width."""
        schema = StructType.fromJson(state.schema)
        key_types = (schema[name].dataType for name in self.bucket_by)
        key_types = (
            "bigint" if isinstance(dtype, IntegralType) else dtype
            for dtype in key_types
        )
        key_hash = xxhash64(
            *(col(quoted(c)).cast(t) for c, t in zip(self.bucket_by, key_types))
        )
        modulus = _next_power_of_two(state.buckets)
        bucket_id = pmod(key_hash, lit(modulus))
        return (
            when(bucket_id < state.buckets, bucket_id)
            .otherwise(bucket_id - modulus // 2)
            .cast("int")
        )

    def _folders(self, bucket_ids: Iterable[int]) -> list[str]:
        names = (f"{BUCKET_COLUMN}={bucket_id}" for bucket_id in sorted(bucket_ids))
        return files.filter_existing(self.spark, self.path, names)

    def _rows_in(self, bucket_dirs: Sequence[str], state: _TableState) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        if not bucket_dirs:
            return create_local_frame(self.spark, [], schema)
        return self._scan([f"{self.path}/{name}" for name in bucket_dirs], schema)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read ``paths`` with capped listing parallelism, to avoid a task per single-file bucket."""
        parallelism = self.spark.sparkContext.defaultParallelism
        with by_default(self.spark, LISTING_PARALLELISM_SETTING, parallelism):
            return self.spark.read.schema(schema).parquet(*paths)

    def _layout(self) -> _TableState | None:
        if files.exists(self.spark, self._ready):
            self._swap()
        if files.exists(self.spark, f"{self.path}/{STATE_DIR}"):
            return self._notes_in(f"{self.path}/{STATE_DIR}")
        if files.children(self.spark, self.path):
            raise ValueError(f"{self.path} holds something other than a keyed table")
        return None

    def _notes_in(self, directory: str) -> _TableState:
        return _TableState(
            **json.loads(files.read_bytes(self.spark, f"{directory}/{METADATA_FILE}"))
        )

    def _swap(self) -> None:
        """Move the committed buckets into the table. Safe to retry: completed steps are skipped."""
        state = self._notes_in(self._ready)
        archive_dir = f"{self._parent}/{SUPERSEDED_DIR}/{self._name}-{state.change}"
        archived = set(files.children(self.spark, archive_dir))
        for name in files.filter_existing(
            self.spark, self.path, (*state.replaced, STATE_DIR)
        ):
            if name not in archived:
                files.move(self.spark, f"{self.path}/{name}", f"{archive_dir}/{name}")
        for name in files.children(self.spark, self._ready):
            if name.startswith(f"{BUCKET_COLUMN}="):
                files.move(self.spark, f"{self._ready}/{name}", f"{self.path}/{name}")
        files.move(self.spark, self._ready, f"{self.path}/{STATE_DIR}")


def _next_power_of_two(n: int) -> int:
    return 1 << (n - 1).bit_length()


def _bucket_for_hash(key_hash: int, num_buckets: int) -> int:
    """Map a hash to a bucket by its low bits, using one bit fewer if that bucket doesn't exist yet."""
    bucket_id = key_hash % _next_power_of_two(num_buckets)
    return (
        bucket_id
        if bucket_id < num_buckets
        else bucket_id - _next_power_of_two(num_buckets) // 2
    )
