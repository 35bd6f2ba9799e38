"""Expand, size and validate the parameter grids in submitted run settings.

Each settings entry specifies a stage, an executable and parameter ``axes``. An axis has a ``flag``,
``choices`` and a ``kind`` that determines how the choices are interpreted: ``single`` uses the
first, ``list`` uses all of them, and ``range`` steps from a start to an exclusive end.

An invalid grid is reported in its entry's row rather than raised, so other entries are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from foldsmith.functions.decimal_ranges import range_lengths, range_values
from foldsmith.functions.params import (
    DEFAULT_PARAMS,
    canonicalize_params,
    count_train_test_pairs,
)
from foldsmith.operators.joins import lookup_join
from foldsmith.session import ship_package, get_shuffle_partitions

PREPARATION, SPLIT = "pre_processing", "datasplit"
EXTRACTION = "feature_extraction"
SELECTION = "feature_selection"
LEARNER = "algorithm"
SCORING = "metric_calculation"
STAGES = (PREPARATION, SPLIT, EXTRACTION, SELECTION, LEARNER, SCORING)
REGISTERED_STAGES = (PREPARATION, EXTRACTION, SELECTION, LEARNER)
REQUIRED_STAGES = (SPLIT, LEARNER, SCORING)

MAX_GRID_SIZE = 2**40
CANDIDATES_PER_SPAN = 2**25
CANDIDATES_PER_CHUNK = 2**10
EMPTY_GRID = "empty_grid"
OVERSIZED_GRID = "oversized_grid"

_RANGES_SQL = "transform(axes, a -> if(a.kind = 'range', a.choices, NULL))"
_LENGTHS_SQL = """zip_with(axes, _lengths, (a, range_length) -> CASE
    WHEN a.flag IS NULL OR a.choices IS NULL OR exists(a.choices, c -> c IS NULL) THEN 0
    WHEN a.kind = 'single' THEN least(size(a.choices), 1)
    WHEN a.kind = 'list' THEN size(a.choices)
    ELSE range_length
END)"""
_PRODUCT_SQL = "aggregate({}, 1L, (product, length) -> try_multiply(product, length))"
# Decode the candidate index as a mixed-radix number with one digit per axis.
_DIGITS_SQL = f"""transform(_lengths, (length, i) ->
    (candidate - 1) div {_PRODUCT_SQL.format("slice(_lengths, i + 2, size(axes))")} % length)"""
_ITEMS_SQL = "transform(axes, (a, i) -> a.flag || '=' || nvl(_values[i], a.choices[int(_digits[i])]))"


def with_grid_size(entries: DataFrame, max_size: int = MAX_GRID_SIZE) -> DataFrame:
    """Add each entry's grid size (``candidates``) and ``fault`` without expanding the grid.

    An entry with no axes has size 1. A malformed or empty axis gives size 0 and the fault
    ``empty_grid``. A grid larger than ``max_size`` gets a null size and ``oversized_grid``.
    """
    ship_package(entries.sparkSession)
    grid_size = expr(_PRODUCT_SQL.format("sort_array(_lengths)"))
    num_candidates = col("candidates")
    fault = when(num_candidates.isNull(), OVERSIZED_GRID).when(
        num_candidates == 0, EMPTY_GRID
    )
    return (
        entries.withColumn("axes", expr("nvl(axes, array())"))
        .withColumn("_lengths", range_lengths(expr(_RANGES_SQL)))
        .withColumn("_lengths", expr(_LENGTHS_SQL))
        .withColumn(
            "candidates", when(grid_size <= min(max_size, MAX_GRID_SIZE), grid_size)
        )
        .withColumn("fault", fault)
    )


def expand_grid(entries: DataFrame) -> DataFrame:
    """Return one row per valid entry and parameter combination, with ``candidate`` and ``params``.

    Candidates are numbered from 1 and the last axis varies fastest. Grids are split into chunks
    before expansion so that a large grid is distributed across tasks.
    """

    def explode_range_sql(step: int, start_sql: str, length: int) -> str:
        end_sql = f"least({start_sql} + {length - 1}L, candidates)"
        return f"explode(if(fault IS NULL, sequence({start_sql}, {end_sql}, {step}L), NULL))"

    params_sql = f"if(size(axes) > 0, array_join({_ITEMS_SQL}, ';'), '{DEFAULT_PARAMS}') AS params"
    return (
        with_grid_size(entries)
        .withColumn(
            "_span", expr(explode_range_sql(CANDIDATES_PER_SPAN, "1L", MAX_GRID_SIZE))
        )
        .withColumn(
            "_chunk",
            expr(explode_range_sql(CANDIDATES_PER_CHUNK, "_span", CANDIDATES_PER_SPAN)),
        )
        .repartition(get_shuffle_partitions(entries.sparkSession), "entry_id", "_chunk")
        .withColumn(
            "candidate", expr(explode_range_sql(1, "_chunk", CANDIDATES_PER_CHUNK))
        )
        .withColumn("_digits", expr(_DIGITS_SQL))
        .withColumn("_values", range_values(expr(_RANGES_SQL), col("_digits")))
        .selectExpr(
            "entry_id", "candidate", "run_file", "stage", "executable", params_sql
        )
    )


def find_invalid_entries(
    entries: DataFrame, max_size: int = MAX_GRID_SIZE
) -> DataFrame:
    """Return the entries whose grid is empty or oversized, with the reason in ``fault``."""
    invalid_entries = with_grid_size(entries, max_size).where("fault IS NOT NULL")
    return invalid_entries.select(
        "entry_id", "run_file", "stage", "executable", "fault"
    )


def compute_search_sizes(entries: DataFrame) -> DataFrame:
    """Count each run's distinct configurations per stage, pipeline ``chains`` and model ``fits``.

    An oversized grid is excluded from the counts and makes its run's ``chains`` and ``fits`` null.
    """
    stage_by_column = {
        "preparations": PREPARATION,
        "splits": SPLIT,
        "extractions": EXTRACTION,
        "selections": SELECTION,
        "learners": LEARNER,
    }
    stage = col("stage")
    is_counted = isnotnull("executable") & stage.isin(*stage_by_column.values())
    is_oversized = (is_counted & (col("fault") == OVERSIZED_GRID)).alias("oversized")
    oversized_flags = with_grid_size(entries).select("run_file", is_oversized)
    distinct_configs = (
        expand_grid(entries.where(is_counted))
        .select(
            "run_file",
            "stage",
            "executable",
            canonicalize_params("params").alias("params"),
        )
        .distinct()
    )
    run_counts = (
        distinct_configs.unionByName(oversized_flags, allowMissingColumns=True)
        .groupBy("run_file")
        .agg(
            *(
                count_if(stage == stage_name).alias(column)
                for column, stage_name in stage_by_column.items()
            ),
            F.sum(when(stage == SPLIT, count_train_test_pairs("params"))).alias(
                "pairs"
            ),
            when(count_if("oversized") == 0, 1).alias("known"),
        )
    )
    optional_stages_sql = (
        "greatest(preparations, 1) * greatest(extractions, 1) * greatest(selections, 1)"
    )
    return run_counts.selectExpr(
        "run_file",
        *stage_by_column,
        f"{optional_stages_sql} * learners * splits * known AS chains",
        f"try_multiply({optional_stages_sql} * learners * known, nvl(pairs, 0)) AS fits",
    )


def find_run_problems(
    entries: DataFrame, stage_configs: DataFrame, max_grid_size: int = MAX_GRID_SIZE
) -> DataFrame:
    """Return one row per run and ``problem``, with the count and lowest ID of affected entries."""
    known_executables = stage_configs.select(
        "stage", "executable", lit(True).alias("known")
    ).distinct()
    stage = col("stage")
    problem_conditions = {
        "unknown_stage": ~stage.isin(*STAGES),
        "no_label": (stage == SPLIT) & expr("NOT exists(axes, a -> a.flag <=> 'l')"),
        "unknown_executable": isnull("executable")
        | (stage.isin(*REGISTERED_STAGES) & isnull("known")),
    }
    problem_columns = (
        when(condition, name) for name, condition in problem_conditions.items()
    )
    problems = array_compact(array(*problem_columns, col("fault")))
    entry_problems = (
        with_grid_size(
            lookup_join(entries, known_executables, ["stage", "executable"], "left"),
            max_grid_size,
        )
        .select("run_file", "entry_id", explode(problems).alias("problem"))
        .groupBy("run_file", "problem")
        .agg(count("*").alias("entries"), F.min("entry_id").alias("first_entry_id"))
    )
    missing_stage_columns = [
        when(count_if(stage == name) == 0, f"no_{name}") for name in REQUIRED_STAGES
    ]
    missing_stages = (
        entries.groupBy("run_file")
        .agg(array_compact(array(*missing_stage_columns)).alias("problems"))
        .selectExpr("run_file", "explode(problems) AS problem", "0L AS entries")
    )
    return entry_problems.unionByName(missing_stages, allowMissingColumns=True)
