"""Jobs that ingest raw ARFF and CSV datasets.

The jobs read the ``file_lines`` table, or the text files in ``folder`` if it is provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.jobs.inputs import OutputDir
from foldsmith.plans.file_preparation import LINE, write_prepared
from foldsmith.session import checkpoint_frame
from foldsmith.sources import arff, delimited
from foldsmith.sources.lines import read_lines
from foldsmith.sources.tables import load


def _load_lines(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    return read_lines(spark, folder) if folder else load(spark, data_dir, "file_lines")


def _quarantine_malformed(
    parsed_df: DataFrame, values: list[str], output_dir: OutputDir
) -> DataFrame:
    """Quarantine malformed lines with their raw text and error, and flag them in the result.

    The parsed rows are checkpointed so that parsing runs only once.
    """
    df = checkpoint_frame(
        parsed_df.selectExpr(
            *LINE, "if(problem IS NULL, NULL, line) AS line", "problem", *values
        )
    )
    output_dir("quarantine").replace(
        df.where("problem IS NOT NULL").select(*LINE, "line", "problem")
    )
    return df.selectExpr(*LINE, "problem IS NOT NULL AS malformed", *values)


def arff_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """List the attributes of each ARFF file and report files with no attributes or no data."""
    lines = _load_lines(spark, data_dir, folder)
    OutputDir(spark, output, "arff")("incomplete_files").replace(
        arff.header_problems(lines)
    )
    return arff.attributes(lines)


def read_arff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse each ARFF data line into typed values using the schema in its file's header."""
    parsed_df = arff.parse(_load_lines(spark, data_dir, folder))
    return _quarantine_malformed(
        parsed_df, ["numbers", "texts", "dates"], OutputDir(spark, output, "arff")
    )


def read_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse each CSV data line into the fields defined by its file's header."""
    parsed_df = delimited.parse(_load_lines(spark, data_dir, folder))
    return _quarantine_malformed(parsed_df, ["fields"], OutputDir(spark, output, "csv"))


def csv_schema(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Infer each CSV column's type from all of its values and profile its counts and range."""
    lines = _load_lines(spark, data_dir, folder)
    headers = delimited.headers(lines)
    return delimited.column_profile(delimited.parse(lines, headers), headers)


def prepare_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Convert each file to numeric rows and write them by dataset with their column names."""
    lines = _load_lines(spark, data_dir, folder)
    return write_prepared(lines, OutputDir(spark, output, "prepared_files").path)
