"""Schemas and readers for the tables of a model-selection workspace."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCREENING_FEATURES = (
    "visits",
    "glucose",
    "pressure",
    "skinfold",
    "insulin",
    "mass",
    "heredity",
    "age",
    "drift",
    "cells",
)
SCREENING_STRING_COLUMNS = ("site", "diet", "smoker", "referral")
SPECIMEN_FEATURES = tuple(f"m{index:02d}" for index in range(1, 25))


def _columns_ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_SCREENING_DDL = f"{_columns_ddl(SCREENING_FEATURES, 'double')}, {_columns_ddl(SCREENING_STRING_COLUMNS, 'string')}"

SCHEMAS = {
    "screenings": f"row_id bigint, {_SCREENING_DDL}, class int",
    "arrivals": f"row_id bigint, taken_at timestamp, {_SCREENING_DDL}, class int",
    "specimens": f"row_id bigint, {_columns_ddl(SPECIMEN_FEATURES, 'double')}, class int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "saved_models": """
        model_path string, algorithm string, features array<string>, classes array<int>,
        activation string,
        layers array<struct<weights: array<array<double>>, bias: array<double>>>""",
    "file_lines": "file_name string, line_no bigint, line string",
    "run_settings": """
        entry_id bigint, run_file string, stage string, executable string,
        axes array<struct<kind: string, flag: string, choices: array<string>>>,
        submitted_at timestamp""",
    "stage_configs": "config_id bigint, stage string, executable string, params string",
    "split_configs": "sd_id bigint, run_file string, params string",
    "manifests": """
        output_id bigint, run_file string, task string, split_params string,
        preprocessing_params string, extraction_algorithm string, extraction_params string,
        selection_algorithm string, selection_params string, algorithm string, algo_params string,
        result_files array<string>, model_files array<string>, importance_files array<string>""",
    "fold_predictions": """
        output_id bigint, file_id int, line_no bigint, label double, prediction double,
        written_at timestamp""",
    "fold_results": """
        result_id bigint, pp_id bigint, sd_id bigint, file_id int, feature_extraction_id bigint,
        feature_selection_id bigint, algo_id bigint, accuracy double, precision double,
        recall double, f1_score double, roc_auc double, mcc double, cohen_kappa double,
        standard_deviation double, evs double, mae double, mse double, medae double,
        model_path string, feature_importance_path string, computed_at timestamp""",
    "importance_rows": "feature_importance_path string, name string, importance string",
}
SCHEMAS["search_settings"] = SCHEMAS["run_settings"]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the workspace table ``name`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
