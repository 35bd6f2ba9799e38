"""Tests for arbitrary-precision ranges and per-run isolation of invalid parameter grids."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from foldsmith.operators import grid
from foldsmith.sources.tables import SCHEMAS, create_local_frame
from tests.support import to_sorted_rows

TINY_DECIMAL_PREFIX = "0." + "0" * 54
DECIMAL_STRINGS = st.from_regex(
    r"[+-]?([0-9]{1,60}\.?[0-9]{0,60}|\.[0-9]{1,60})", fullmatch=True
)


def make_submitted_runs(spark, axes_by_run):
    """Build complete settings for each run, using the given axes for its naive Bayes learner."""
    rows = [
        (run, stage, executable, axes, None)
        for run, learner_axes in axes_by_run.items()
        for stage, executable, axes in [
            (grid.SPLIT, "SplitData", [("single", "l", ["y"])]),
            (grid.LEARNER, "BernoulliNaiveBayes", learner_axes),
            (grid.SCORING, "BinaryMetrics", None),
        ]
    ]
    return create_local_frame(
        spark,
        [(entry_id, *row) for entry_id, row in enumerate(rows)],
        SCHEMAS["run_settings"],
    )


def make_stage_configs(spark):
    row = (1, grid.LEARNER, "BernoulliNaiveBayes", "default")
    return create_local_frame(spark, [row], SCHEMAS["stage_configs"])


def test_expands_high_precision_range_and_reports_oversized_grids(spark):
    entries_df = make_submitted_runs(
        spark,
        {
            "fine": [
                (
                    "range",
                    "a",
                    [
                        f"-{TINY_DECIMAL_PREFIX}1",
                        f"{TINY_DECIMAL_PREFIX}25",
                        f"{TINY_DECIMAL_PREFIX}1",
                    ],
                )
            ],
            "endless": [("range", "a", ["0", "1", f"{TINY_DECIMAL_PREFIX}1"])],
            "overflowing": [("range", flag, ["0", "4000000000"]) for flag in "abc"],
            "empty": [("range", "a", ["0", "9" * 5000]), ("list", "b", [])],
        },
    )
    expanded_df = grid.expand_grid(entries_df).where(f"stage = '{grid.LEARNER}'")
    expected_values = [
        f"-{TINY_DECIMAL_PREFIX}1",
        "0",
        f"{TINY_DECIMAL_PREFIX}1",
        f"{TINY_DECIMAL_PREFIX}2",
    ]
    assert to_sorted_rows(expanded_df.select("run_file", "candidate", "params")) == [
        ("fine", candidate, f"a={value}")
        for candidate, value in enumerate(expected_values, 1)
    ]
    expected_errors = {
        "empty": "empty_grid",
        "endless": "oversized_grid",
        "overflowing": "oversized_grid",
    }
    problems_df = grid.find_run_problems(entries_df, make_stage_configs(spark)).select(
        "run_file", "problem"
    )
    assert to_sorted_rows(problems_df) == sorted(expected_errors.items())
    assert (
        dict(
            grid.find_invalid_entries(entries_df).select("run_file", "fault").collect()
        )
        == expected_errors
    )
    search_sizes = dict(
        grid.compute_search_sizes(entries_df).select("run_file", "fits").collect()
    )
    assert search_sizes == {
        "fine": 20,
        "empty": 0,
        "endless": None,
        "overflowing": None,
    }
