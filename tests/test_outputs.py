import csv
import json

import pytest

from foldsmith.jobs import preparation, results, settings
from foldsmith.sources.exports import export_prediction_column, read_split
from foldsmith.sources.outputs import Output
from foldsmith.sources.tables import SCREENING_STRING_COLUMNS, load, create_local_frame
from tests.support import assert_same_rows, to_sorted_rows


def pairs(spark, *rows):
    return create_local_frame(spark, rows, "key int, value string").coalesce(1)


def stored(spark, base_dir, name):
    return spark.read.parquet(f"{base_dir}/{name}")


def test_replace_preserves_data_on_failure_and_archives_previous_version(
    spark, tmp_path
):
    output = Output(spark, f"{tmp_path}/table")
    with pytest.raises(FileNotFoundError):
        output.read()
    output.replace(pairs(spark, (1, "first")))
    output.replace(output.read().union(pairs(spark, (2, "second"))))
    with pytest.raises(Exception, match="made up"):
        output.replace(
            spark.range(1).selectExpr("int(raise_error('a failure made up here'))")
        )
    assert to_sorted_rows(stored(spark, tmp_path, "table")) == [
        (1, "first"),
        (2, "second"),
    ]
    assert to_sorted_rows(stored(spark, tmp_path, "_superseded/table-*")) == [
        (1, "first")
    ]


def test_recovers_replace_interrupted_between_renames(spark, tmp_path):
    Output(spark, f"{tmp_path}/table").replace(pairs(spark, (1, "new")))
    (tmp_path / "table").rename(tmp_path / "_table.ready")
    assert to_sorted_rows(Output(spark, f"{tmp_path}/table").read()) == [(1, "new")]


def test_relative_output_path_resolves_to_absolute(spark):
    path = Output(spark, "some/folder/").path
    assert path.startswith("file:/") and path.endswith("/some/folder")


def test_null_prediction_is_exported_as_empty_value(spark, tmp_path):
    scored_df = create_local_frame(
        spark, [(3, 7), (2, None), (1, 5)], "row_id int, prediction int"
    )
    export_prediction_column(scored_df, f"{tmp_path}/column")
    assert (
        "".join(part.read_text() for part in sorted(tmp_path.rglob("*.csv")))
        == '5\n""\n7\n'
    )


def test_unencoded_strings_round_trip_through_prepared_csv(spark, odd_dir, tmp_path):
    preparation.prepare_dataset(spark, odd_dir, str(tmp_path))
    rerun_df = preparation.prepare_dataset(
        spark, odd_dir, str(tmp_path), fill=-1, encode=False
    )
    columns = ["row_id", "class", *SCREENING_STRING_COLUMNS]
    expected = (
        load(spark, odd_dir, "screenings").select(*columns).fillna("-1").fillna(-1)
    )
    assert_same_rows(rerun_df.select(*columns), expected)
    metadata = json.loads((tmp_path / "prepared/_notes.json").read_text())
    assert (metadata["fill"], metadata["encode"]) == (-1, False)
    csv_df = spark.read.csv(
        f"{tmp_path}/prepared", header=True, multiLine=True, escape='"'
    )
    assert_same_rows(csv_df.selectExpr("bigint(row_id)"), expected.select("row_id"))


def test_exported_train_and_test_sets_are_readable_separately(spark, odd_dir, tmp_path):
    preparation.split_dataset(spark, odd_dir, str(tmp_path))
    raw_df = load(spark, odd_dir, "screenings")
    train, test = (
        read_split(spark, str(tmp_path), 7, role) for role in ("train", "test")
    )
    assert_same_rows(
        train.union(test).select(*raw_df.columns), raw_df.where("class IS NOT NULL")
    )
    assert_same_rows(
        stored(spark, tmp_path, "quarantine"), raw_df.where("class IS NULL")
    )
    assert test.count() == pytest.approx(train.count() / 4, abs=4)


@pytest.mark.parametrize("label", [None, "no_such_column"])
def test_split_dataset_requires_label_column(spark, odd_dir, label):
    with pytest.raises(ValueError, match="label"):
        preparation.split_dataset(spark, odd_dir, label=label)


def test_write_predictions_is_idempotent_and_sorted_by_line(
    spark, odd_dir, tmp_path, no_broadcasts
):
    results.write_predictions(spark, odd_dir, str(tmp_path))
    exported_df = results.write_predictions(spark, odd_dir, str(tmp_path))
    csv_df = spark.read.csv(f"{tmp_path}/predictions", header=True)
    assert csv_df.count() == load(spark, odd_dir, "fold_predictions").count()
    part_files = list(tmp_path.glob("predictions/task=*/*.csv"))
    assert len(part_files) > 4
    for part_file in part_files:
        rows = csv.DictReader(part_file.read_text().splitlines())
        keys = [
            [int(row[name]) for name in ("output_id", "file_id", "line_no")]
            for row in rows
        ]
        assert keys == sorted(keys)
    assert (
        stored(spark, tmp_path, "index").selectExpr("sum(n_rows)").first()[0]
        == exported_df.count()
    )


def test_collect_binary_metrics_is_idempotent(spark, odd_dir, tmp_path):
    first_run = results.collect_binary_metrics(spark, odd_dir, str(tmp_path)).toArrow()
    results.collect_binary_metrics(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        stored(spark, tmp_path, "binary_results").select(first_run.column_names),
        first_run,
    )
    reasons = {row.reason for row in stored(spark, tmp_path, "quarantine").collect()}
    assert reasons == {"no_manifest", "no_label_or_prediction"}
    assert stored(spark, tmp_path, "uneven_manifests").count() > 0


def test_merge_results_is_idempotent(spark, odd_dir, tmp_path):
    results.merge_results(spark, odd_dir, str(tmp_path))
    first_run = stored(spark, tmp_path, "fold_results").toArrow()
    results.merge_results(spark, odd_dir, str(tmp_path))
    assert_same_rows(stored(spark, tmp_path, "fold_results"), first_run)
    existing_ids = {
        row.result_id for row in load(spark, odd_dir, "fold_results").collect()
    }
    new_ids = [
        row["result_id"] for row in first_run.to_pylist() if row["origin"] != "kept"
    ]
    assert new_ids and len(set(new_ids) - existing_ids) == len(new_ids)


def test_register_configs_is_idempotent(spark, odd_dir, tmp_path):
    settings.register_configs(spark, odd_dir, str(tmp_path))
    registry = stored(spark, tmp_path, "stage_configs").toArrow()
    rerun_df = settings.register_configs(spark, odd_dir, str(tmp_path))
    assert rerun_df.where("known_id IS NULL").isEmpty()
    assert set(to_sorted_rows(load(spark, odd_dir, "stage_configs"))) <= set(
        to_sorted_rows(registry)
    )
    assert_same_rows(stored(spark, tmp_path, "stage_configs"), registry)


def test_valid_and_rejected_runs_are_written_separately(spark, data_dir, tmp_path):
    errors_df = settings.validate_runs(spark, data_dir, str(tmp_path))
    runs_df = stored(spark, tmp_path, "runs")
    rejected_df = runs_df.where("verdict = 'rejected'").select("run_file").distinct()
    assert_same_rows(rejected_df, errors_df.select("run_file").distinct())
    assert runs_df.count() == load(spark, data_dir, "run_settings").count()
