"""Registries that assign a stable id to every stage configuration and split configuration."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from foldsmith.functions.params import canonicalize_params
from foldsmith.operators.grid import EXTRACTION, LEARNER, PREPARATION, SELECTION
from foldsmith.operators.joins import lookup_join, measure_table_bytes
from foldsmith.operators.ranking import with_position
from foldsmith.session import checkpoint_frame
from foldsmith.sources.outputs import Output
from foldsmith.sources.tables import SCHEMAS, create_local_frame

UNRESOLVED = -1
STAGE_IDS = (
    "sd_id",
    "pp_id",
    "feature_extraction_id",
    "feature_selection_id",
    "algo_id",
)

# Maps each id column to its stage and the manifest columns for its executable and parameters.
_MANIFEST_STAGES = {
    "pp_id": (PREPARATION, None, "preprocessing_params"),
    "feature_extraction_id": (EXTRACTION, "extraction_algorithm", "extraction_params"),
    "feature_selection_id": (SELECTION, "selection_algorithm", "selection_params"),
    "algo_id": (LEARNER, "algorithm", "algo_params"),
}


def next_free_id(df: DataFrame, column: str) -> int:
    """Return the next positive id greater than every id in ``column``."""
    return max(df.agg(F.max(column)).first()[0] or 0, 0) + 1


@dataclass(frozen=True)
class Registry:
    """A registry table definition. Entries are keyed by ``scope`` and their canonical params."""

    table: str
    id_column: str
    scope: tuple[str, ...]

    def merge(self, registered: DataFrame, candidates: DataFrame) -> DataFrame:
        """Combine registered and candidate entries into one row per distinct entry.

        ``known_id`` is the entry's highest existing id. The id column holds that id, or a newly
        assigned one for a new entry. ``submissions`` counts the candidates that match the entry.
        """
        existing = registered.selectExpr(
            *self.scope, "params", f"{self.id_column} AS known_id"
        )
        entries = checkpoint_frame(
            existing.unionByName(
                candidates.select(*self.scope, "params"), allowMissingColumns=True
            )
            .groupBy(*self.scope, canonicalize_params("params").alias("params"))
            .agg(
                F.max("known_id").alias("known_id"),
                count_if(isnull("known_id")).alias("submissions"),
            )
        )
        new_entries = with_position(
            entries.where("known_id IS NULL"),
            [],
            [col(name) for name in (*self.scope, "params")],
            self.id_column,
            start=next_free_id(registered, self.id_column),
        )
        known_entries = entries.where("known_id IS NOT NULL").withColumn(
            self.id_column, col("known_id")
        )
        columns = [*self.scope, "params", "known_id", self.id_column, "submissions"]
        return known_entries.unionByName(new_entries).select(*columns)

    def extended(self, registered: DataFrame, merged: DataFrame) -> DataFrame:
        """Return the existing registry rows, unchanged, plus the new entries from a merge."""
        return registered.unionByName(
            merged.where("known_id IS NULL").select(*registered.columns)
        )

    def ids_for(
        self, output: Output, entries: Sequence[tuple[str, ...]]
    ) -> dict[tuple, int]:
        """Get or create ids for a small number of entries, appending new ones to ``output``.

        Each entry is a tuple of its scope values followed by its params in canonical form.
        """
        spark = output.spark
        key_cols = [*self.scope, "params"]
        known_ids = {}
        next_id = 1
        if output.exists():
            registered = output.read().withColumn(
                "params", canonicalize_params("params")
            )
            requested = create_local_frame(
                spark, entries, ", ".join(f"{name} string" for name in key_cols)
            )
            matched = (
                registered.join(requested, key_cols, "left_semi")
                .groupBy(*key_cols)
                .max(self.id_column)
            )
            known_ids = {tuple(row[:-1]): row[-1] for row in matched.collect()}
            if known_ids.keys() >= set(entries):
                return known_ids
            next_id = next_free_id(registered, self.id_column)
        new_ids = dict(
            zip(sorted(set(entries) - known_ids.keys()), itertools.count(next_id))
        )
        rows = [(new_id, *entry) for entry, new_id in new_ids.items()]
        output.append(create_local_frame(spark, rows, SCHEMAS[self.table]).coalesce(1))
        return known_ids | new_ids


STAGE_REGISTRY = Registry("stage_configs", "config_id", ("stage", "executable"))
SPLIT_REGISTRY = Registry("split_configs", "sd_id", ("run_file",))


def attach_lineage(
    manifests: DataFrame, split_configs: DataFrame, stage_configs: DataFrame
) -> DataFrame:
    """Add the five ``STAGE_IDS`` to each manifest; ``UNRESOLVED`` if unused or unregistered.

    If a configuration is registered more than once, its latest id is used.
    """

    def resolve_id(df, id_column, owner, params_col, entries, size_bytes):
        ids = entries.groupBy(
            "_owner", canonicalize_params("params").alias("_params")
        ).agg(F.max("id").alias(id_column))
        keyed = df.withColumns(
            {"_owner": owner, "_params": canonicalize_params(params_col)}
        )
        return lookup_join(keyed, ids, ["_owner", "_params"], "left", size_bytes).drop(
            "_owner", "_params"
        )

    splits = split_configs.selectExpr("run_file AS _owner", "params", "sd_id AS id")
    resolved = resolve_id(
        manifests,
        "sd_id",
        col("run_file"),
        "split_params",
        splits,
        measure_table_bytes(splits),
    )
    registry_bytes = measure_table_bytes(stage_configs)
    for id_column, (stage, executable_col, params_col) in _MANIFEST_STAGES.items():
        entries = stage_configs.where(col("stage") == stage).selectExpr(
            f"{'executable' if executable_col else 'stage'} AS _owner",
            "params",
            "config_id AS id",
        )
        owner = col(executable_col) if executable_col else lit(stage)
        resolved = resolve_id(
            resolved, id_column, owner, params_col, entries, registry_bytes
        )
    return resolved.fillna(UNRESOLVED, list(STAGE_IDS))
