from datetime import date

import pytest

from foldsmith.jobs import raw_files
from foldsmith.sources.lines import read_lines
from foldsmith.sources.tables import load
from tests.odd_rows import EDGE_CASE_FILES
from tests.support import assert_same_rows


@pytest.fixture
def folder(tmp_path):
    text_dir = tmp_path / "texts"
    text_dir.mkdir()
    for name, lines in EDGE_CASE_FILES.items():
        ascii_name = name if name.isascii() else "a+b%.csv"
        (text_dir / ascii_name).write_bytes("\n".join(lines).encode())
    return str(text_dir)


def test_read_arff_from_folder_matches_lines_table(spark, odd_dir, folder, tmp_path):
    from_files_df = raw_files.read_arff(spark, odd_dir, str(tmp_path), folder=folder)
    assert_same_rows(from_files_df, raw_files.read_arff(spark, odd_dir))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    errors_by_line = dict(quarantine_df.select("line", "problem").collect())
    assert errors_by_line["1,2"] == "field_count"
    assert set(errors_by_line.values()) == {
        "field_count",
        "bad_number",
        "undeclared_value",
        "bad_date",
    }


def test_line_numbers_are_consecutive_across_file_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 5001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines_df.where("line_no = bigint(line)").count() == 5000
