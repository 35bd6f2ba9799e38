"""Jobs that expand, validate and register submitted run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from foldsmith.functions.params import count_train_test_pairs
from foldsmith.jobs.inputs import OutputDir
from foldsmith.operators import grid
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.registry import SPLIT_REGISTRY, STAGE_REGISTRY, Registry
from foldsmith.sources.tables import load


def param_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand each entry into its parameter combinations, and write out entries that yield none."""
    entries = load(spark, data_dir, "run_settings")
    OutputDir(spark, output, "grid")("empty_entries").replace(
        grid.find_invalid_entries(entries)
    )
    return grid.expand_grid(entries)


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each submitted search without running it."""
    return grid.compute_search_sizes(load(spark, data_dir, "run_settings"))


def validate_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return validation errors for submitted runs, and write the runs partitioned by verdict."""
    output_dir = OutputDir(spark, output, "validation")
    entries = load(spark, data_dir, "run_settings")
    problems = grid.find_run_problems(entries, load(spark, data_dir, "stage_configs"))
    saved_problems = output_dir("problems").replace(problems)
    rejected_runs = saved_problems.select(
        "run_file", lit("rejected").alias("verdict")
    ).distinct()
    validated_df = lookup_join(entries, rejected_runs, ["run_file"], "left").fillna(
        "sound", ["verdict"]
    )
    output_dir("runs").replace(validated_df, partition_by=["verdict"])
    return saved_problems


def _merge_into_registry(
    registry: Registry, candidates: DataFrame, data_dir: str, output_dir: OutputDir
) -> DataFrame:
    """Merge candidates into the registry in ``output_dir``, seeded from the workspace's table."""
    registry_table = output_dir(registry.table)
    existing_df = registry_table.read(
        default=load(output_dir.spark, data_dir, registry.table)
    )
    merged_df = output_dir("submissions").replace(
        registry.merge(existing_df, candidates)
    )
    registry_table.replace(registry.extended(existing_df, merged_df))
    return merged_df


def register_configs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register new stage configurations and return all submitted configurations."""
    entries = load(spark, data_dir, "run_settings").where(
        isnotnull("executable") & col("stage").isin(*grid.REGISTERED_STAGES)
    )
    output_dir = OutputDir(spark, output, "stage_registry")
    return _merge_into_registry(
        STAGE_REGISTRY, grid.expand_grid(entries), data_dir, output_dir
    )


def register_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register new split settings and return each submitted setting's train/test pair count.

    Also writes the train and test file names, up to the largest pair count.
    """
    entries = load(spark, data_dir, "run_settings").where(col("stage") == grid.SPLIT)
    output_dir = OutputDir(spark, output, "split_registry")
    merged_df = _merge_into_registry(
        SPLIT_REGISTRY, grid.expand_grid(entries), data_dir, output_dir
    )
    settings = merged_df.drop("submissions").withColumn(
        "pairs", count_train_test_pairs("params")
    )
    max_pairs = settings.agg(F.max("pairs")).first()[0] or 0
    name_exprs = (
        f"'{role}_' || id || '.csv' AS {role}_file" for role in ("train", "test")
    )
    output_dir("pair_files").replace(
        spark.range(1, max_pairs + 1).selectExpr("id AS file_id", *name_exprs)
    )
    return settings
