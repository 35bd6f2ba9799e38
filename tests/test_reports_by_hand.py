"""Tests for reports, search plans and metrics on small tables with hand-computed expected values."""

import pytest

from foldsmith.jobs import reports, results, settings
from foldsmith.operators import grid, metrics
from foldsmith.sources.tables import SCHEMAS, load, create_local_frame
from tests.support import get_executed_plan, to_sorted_rows, write_workspace

FOLD_KEY = ["output_id", "file_id"]


def make_records(names, *rows, **common_fields):
    return [dict(zip(names.split(), row, strict=True)) | common_fields for row in rows]


def make_axis(kind, flag, *choices):
    return {"kind": kind, "flag": flag, "choices": list(choices)}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    unused_stage_ids = {
        "pp_id": -1,
        "feature_extraction_id": -1,
        "feature_selection_id": -1,
    }
    classification_results = make_records(
        "result_id sd_id algo_id file_id roc_auc f1_score model_path",
        (1, 1, 10, 1, 0.5, 0.25, "m1"),
        (2, 2, 10, 1, 1.0, 0.75, "m2"),
        (3, 1, 11, 1, 0.25, 0.25, "m3"),
        (4, 1, 20, 1, 0.75, 0.5, "m4"),
        (5, 1, 20, 1, 0.75, 1.0, "m5"),
        (6, 1, 21, 2, 0.25, None, "m6"),
        (7, 3, 20, 1, 0.875, None, "m7"),
        (8, 99, 10, 1, 1.0, 1.0, "of no run"),
        **unused_stage_ids,
    )
    regression_results = make_records(
        "result_id sd_id algo_id file_id mse mae",
        (9, 4, 10, 1, 1.0, 1.0),
        (10, 4, 10, 2, 5.0, 2.0),
        (11, 4, 11, 1, 4.0, None),
        (12, 4, 20, 1, 2.0, 0.5),
        **unused_stage_ids,
    )
    two_files = ["first", "second"]
    return write_workspace(
        tmp_path_factory.mktemp("tiny"),
        fold_results=classification_results + regression_results,
        split_configs=make_records(
            "sd_id run_file params",
            (1, "a_1.csv", "k=2"),
            (2, "a_1.csv", "k=3"),
            (3, "a_2.arff", "k=2"),
            (4, "b_3.csv", "k=2"),
        ),
        stage_configs=make_records(
            "config_id executable params",
            (10, "Tree", "d=1"),
            (11, "Tree", "d=2"),
            (20, "Bayes", "default"),
            (21, "Bayes", "a=2"),
            stage="algorithm",
        ),
        run_settings=make_records(
            "entry_id stage executable axes",
            (
                1,
                "datasplit",
                "Split",
                [make_axis("list", "k", "2", "3"), make_axis("single", "r", "10")],
            ),
            (2, "algorithm", "Tree", [make_axis("range", "d", "1", "4")]),
            (3, "algorithm", "Tree", [make_axis("list", "d", "3", "9")]),
            (4, "feature_extraction", "PCA", [make_axis("list", "n", "1", "2", "2")]),
            run_file="new",
        ),
        manifests=make_records(
            "output_id algo_params result_files model_files",
            (1, "d=1", two_files, two_files),
            (2, "d=7", two_files, two_files),
            (3, "d=1", ["only"], two_files),
            run_file="a_1.csv",
            task="binary",
            split_params="k=2",
            algorithm="Tree",
            importance_files=two_files,
        ),
        fold_predictions=make_records(
            "output_id file_id line_no prediction",
            *[(1, 1, 1, 1.0), (1, 2, 1, 1.0), (1, 2, 2, 0.0), (1, 3, 1, 1.0)],
            *[(2, 1, 1, 1.0), (2, 2, 1, None), (3, 1, 1, 1.0)],
            label=1.0,
        ),
    )


def test_selection_report_aggregates_across_splits_and_keeps_ties(spark, tiny):
    columns = (
        "run_file",
        "algo_id",
        "results",
        "roc_auc",
        "best_of_algorithm",
        "best_of_run",
    )
    assert to_sorted_rows(reports.selection_report(spark, tiny).select(*columns)) == [
        ("a_1.csv", 10, 2, 0.75, True, True),
        ("a_1.csv", 11, 1, 0.25, False, False),
        ("a_1.csv", 20, 2, 0.75, True, True),
        ("a_1.csv", 21, 1, 0.25, False, False),
        ("a_2.arff", 20, 1, 0.875, True, True),
    ]


def test_regression_report_selects_lowest_mse(spark, tiny):
    columns = ("algo_id", "mse", "mae", "best_of_algorithm", "best_of_run")
    assert to_sorted_rows(reports.regression_report(spark, tiny).select(*columns)) == [
        (10, 3.0, 1.5, True, False),
        (11, 4.0, None, False, False),
        (20, 2.0, 0.5, True, True),
    ]


def test_best_model_breaks_ties_by_lowest_config_id_and_selects_best_fold(spark, tiny):
    assert to_sorted_rows(reports.best_model(spark, tiny)) == [
        ("a_1.csv", 10, 0.75, 2, 2, 1, 1.0, "m2"),
        ("a_2.arff", 20, 0.875, 1, 7, 1, 0.875, "m7"),
    ]


def test_metric_stddev_is_computed_across_config_means(spark, tiny):
    columns = ("run_file", "configs", "roc_auc_std", "f1_score_std", "accuracy_std")
    assert to_sorted_rows(reports.metric_spread(spark, tiny).select(*columns)) == [
        ("a_1.csv", 4, pytest.approx(0.25), pytest.approx((1 / 24) ** 0.5), None),
        ("a_2.arff", 1, 0.0, None, None),
    ]


def test_leaderboard_ranks_pipelines_without_aggregating_across_splits(spark, tiny):
    columns = ("rank", "split_params", "learner", "results", "folds", "f1_score")
    assert to_sorted_rows(reports.chain_leaderboard(spark, tiny).select(*columns)) == [
        (1, "k=2", "Bayes default", 2, 1, 0.75),
        (1, "k=3", "Tree d=1", 1, 1, 0.75),
        (3, "k=2", "Tree d=1", 1, 1, 0.25),
        (3, "k=2", "Tree d=2", 1, 1, 0.25),
    ]


def test_benchmark_matrix_selects_best_trial_per_algorithm_across_runs(spark, tiny):
    assert to_sorted_rows(reports.benchmark_matrix(spark, tiny)) == [
        ("a", "Bayes", 2, 3, 0.875, 1),
        ("a", "Tree", 1, 2, 0.75, 2),
    ]


def test_search_plan_deduplicates_overlapping_grids(spark, tiny):
    assert to_sorted_rows(settings.search_plan(spark, tiny)) == [
        ("new", 0, 2, 2, 0, 4, 16, 400)
    ]


def test_incomplete_folds_report_first_blocking_state(spark, tiny):
    assert to_sorted_rows(results.unfinished_folds(spark, tiny)) == [
        (1, 2, "unscored", 2),
        (1, 3, "unexpected", 1),
        (2, 1, "unregistered", 1),
        (2, 2, "no_predictions", 0),
        (3, 1, "uneven_lists", 1),
    ]


def test_range_expansion_preserves_decimal_precision(spark):
    def expand_range(*choices):
        entry = (
            1,
            "run",
            "algorithm",
            "Tree",
            [make_axis("range", "x", *choices)],
            None,
        )
        candidates_df = grid.expand_grid(
            create_local_frame(spark, [entry], SCHEMAS["run_settings"])
        )
        return [
            params
            for _, params in to_sorted_rows(candidates_df.select("candidate", "params"))
        ]

    decimal_zeros = "." + "0" * 50
    assert expand_range("1." + "0" * 37, "3") == ["x=1", "x=2"]
    assert expand_range("-.0", f"{decimal_zeros}2", f"+{decimal_zeros}1") == [
        "x=0",
        f"x=0{decimal_zeros}1",
    ]
    assert expand_range(f"1{decimal_zeros}1", "3") == [
        f"x=1{decimal_zeros}1",
        f"x=2{decimal_zeros}1",
    ]


@pytest.mark.parametrize("task", [metrics.BINARY, metrics.MULTICLASS])
def test_classification_metrics_scan_predictions_once(spark, tiny, task):
    plan = get_executed_plan(
        metrics.task_metrics(task, load(spark, tiny, "fold_predictions"), FOLD_KEY)
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" not in plan


def test_regression_metrics_filter_outputs_before_aggregating(spark, tiny, monkeypatch):
    plans, original_median = [], metrics.exact_median
    monkeypatch.setattr(
        metrics,
        "exact_median",
        lambda *args: plans.append(get_executed_plan(args[0]))
        or original_median(*args),
    )
    predictions_df = load(spark, tiny, "fold_predictions")
    output_ids_df = spark.range(1, 2).toDF("output_id")
    exact_df = metrics.regression_metrics(predictions_df, FOLD_KEY, output_ids_df)
    assert to_sorted_rows(exact_df.select("file_id", "medae")) == [
        (1, 0.0),
        (2, 0.5),
        (3, 0.0),
    ]
    for plan in (
        *plans,
        get_executed_plan(
            metrics.approximate_median_error(predictions_df, FOLD_KEY, output_ids_df)
        ),
    ):
        assert plan.rindex("Aggregate") < plan.index("LeftSemi")
