"""Output tables at fixed paths, readable by any Spark reader or external tool.

A rerun replaces a table like Spark's overwrite mode, with two differences. First, the new table is
written to a staging directory and renamed into place, so a failed job leaves the old data intact
and a job can read the table it overwrites. Second, the old table is archived in a sibling
``_superseded`` directory, since this library never deletes data from earlier runs or other writers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldsmith.functions.names import quoted
from foldsmith.sources import files

METADATA_FILE = "_notes.json"
SUPERSEDED_DIR = "_superseded"


class Output:
    """An output table at ``path`` that supports overwrite and append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.to_absolute_path(spark, path)
        self._parent, self._name = self.path.rsplit("/", 1)
        self._ready = f"{self._parent}/_{self._name}.ready"
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether a write has committed, first completing any interrupted between renames."""
        if files.exists(self.spark, self._ready):
            files.move(self.spark, self._ready, self.vacated())
        return files.exists(self.spark, self.path)

    def vacated(self) -> str:
        """Archive any existing data at the table path and return the path."""
        if files.exists(self.spark, self.path):
            timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
            files.move(
                self.spark,
                self.path,
                f"{self._parent}/{SUPERSEDED_DIR}/{self._name}-{timestamp}",
            )
        return self.path

    def replace(
        self,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        **options: Any,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the written data.

        ``notes`` is saved as a JSON metadata file, and ``options`` are passed to Spark's writer.
        """
        staging_path = f"{self._parent}/_{self._name}.{uuid.uuid4().hex[:12]}"
        df.write.save(
            staging_path, file_format, partitionBy=list(partition_by) or None, **options
        )
        if notes:
            files.write_bytes(
                self.spark,
                f"{staging_path}/{METADATA_FILE}",
                json.dumps(notes).encode(),
            )
        if self.exists():
            files.move(self.spark, staging_path, self._ready)
            files.move(self.spark, self._ready, self.vacated())
        else:
            files.move(self.spark, staging_path, self.path)
        self._schema = df.schema
        written_df = self.spark.read.load(self.path, file_format, df.schema, **options)
        return written_df.selectExpr(*map(quoted, df.columns))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to a Parquet table, creating the table if needed."""
        if self.exists():
            df.write.parquet(self.path, mode="append")
        else:
            self.replace(df)

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Read a Parquet table, or return ``default`` if it has not been written yet."""
        if self.exists():
            return self.spark.read.load(self.path, "parquet", self._schema)
        if default is None:
            raise FileNotFoundError(f"no finished output in {self.path}")
        return default

    def notes(self) -> dict[str, Any]:
        """Return the metadata saved with the table."""
        return json.loads(files.read_bytes(self.spark, f"{self.path}/{METADATA_FILE}"))
