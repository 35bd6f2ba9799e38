"""Commit markers that let a restarted job distinguish completed steps from partial writes."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import SparkSession

from foldsmith.sources import files

COMMIT_MARKER_FILE = "_manifest.json"
STEP_NAME_PATTERN = re.compile(r"(\d{8})-[0-9a-f]+")


def write_commit_marker(
    spark: SparkSession, directory: str, metadata: Mapping[str, Any]
) -> None:
    """Mark ``directory`` as committed by writing a marker file containing ``metadata``."""
    files.write_bytes(
        spark, f"{directory}/{COMMIT_MARKER_FILE}", json.dumps(metadata).encode()
    )


class StepLog:
    """A log of job steps, each stored in a numbered directory under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.to_absolute_path(spark, path)

    def next_folder(self) -> str:
        """Return a unique path for the next step; commit it with :func:`write_commit_marker`."""
        last_step = max(
            (int(STEP_NAME_PATTERN.fullmatch(name)[1]) for name in self._names()),
            default=0,
        )
        return f"{self.path}/{last_step + 1:08d}-{uuid.uuid4().hex[:8]}"

    def finished(
        self, newest_first: bool = False
    ) -> Iterator[tuple[str, dict[str, Any]]]:
        """Yield the directory and metadata of each committed step."""
        for name in sorted(self._names(), reverse=newest_first):
            marker_path = f"{self.path}/{name}/{COMMIT_MARKER_FILE}"
            if files.is_file(self.spark, marker_path):
                yield f"{self.path}/{name}", json.loads(
                    files.read_bytes(self.spark, marker_path)
                )

    def _names(self) -> list[str]:
        return [
            name
            for name in files.children(self.spark, self.path)
            if STEP_NAME_PATTERN.fullmatch(name)
        ]
