"""Tests for the search entry point, saved models and the CLI, using small synthetic tables."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

import foldsmith as fs
from foldsmith.cli import main
from foldsmith.learning.mllib import MLlibLearner
from foldsmith.learning.stage import Classifier
from foldsmith.operators import selection
from foldsmith.sources.tables import create_local_frame
from tests.support import to_sorted_rows

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture(scope="module")
def pets(spark):
    rng = np.random.default_rng(0)
    rows = [
        (i, kind, rng.normal(30 if kind == "dog" else 4, 2), sound, i % 3 == 0)
        for i, (kind, sound) in enumerate(
            [("dog", "woof"), ("cat", "meow"), ("cat", None)] * 30
        )
    ]
    schema = "id int, `the.kind` string, `kg ``x``` double, sound string, tag boolean"
    return create_local_frame(spark, rows, schema)


def make_pet_search(pets, learners, output, **overrides):
    settings = {
        "key": "id",
        "positive": "dog",
        "preparations": [fs.PreProcessing()],
    } | overrides
    return fs.Search(
        pets, settings.pop("label", "the.kind"), learners, str(output), **settings
    )


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"label": "missing"}, "lacks"),
        ({"label": None}, "lacks"),
        ({"key": "sound"}, "integer"),
        ({"preparations": [None]}, "wouldn't be encoded"),
        ({"extractions": [fs.SplitData()]}, "extractions must list"),
        ({"task": "ranking"}, "task must be"),
        ({"task": "regression"}, "are classifiers"),
        ({"rank_by": "mse"}, "not a metric"),
    ],
)
def test_invalid_search_config_fails_before_writing_output(
    pets, tmp_path, changes, complaint
):
    with pytest.raises(ValueError, match=complaint):
        make_pet_search(pets, [fs.GaussianNaiveBayes()], tmp_path, **changes)
    assert not list(tmp_path.iterdir())


def test_loading_invalid_or_missing_model_raises_clear_error(spark, tmp_path):
    (tmp_path / "notes").write_text("not a model")
    with pytest.raises(ValueError, match="not a readable model"):
        fs.Predictor.load(spark, f"{tmp_path}/notes")
    with pytest.raises(FileNotFoundError, match="no model file"):
        fs.Predictor.load(spark, f"{tmp_path}/absent")


class FailingLearner(Classifier):
    name = "crashing"

    def fit(self, training):
        raise RuntimeError("a failure made up for the test")


def test_fit_reaching_max_passes_is_marked_not_converged(pets, tmp_path):
    learners = fs.LogisticRegression.grid(max_passes=[2, 300])
    with pytest.warns(UserWarning, match="pass limit"):
        results = make_pet_search(pets, learners, tmp_path).run().fold_results
    assert set(to_sorted_rows(results.select("params", "converged"))) == {
        ("x=2", False),
        ("x=300", True),
    }


def test_mllib_regressor_supports_search_save_and_load(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "id AS row_id", "id % 7 AS x", "3 * (id % 7) + 1 AS y"
    )
    learner = MLlibLearner("least_squares", LinearRegression())
    splits = [fs.SplitData(folds=2)]
    result = fs.Search(
        df, "y", [learner], str(tmp_path), task="regression", splits=splits
    ).run()
    assert result.leaderboard.first().mse == pytest.approx(0, abs=1e-9)
    assert (
        result.best_predictor()
        .transform(df)
        .where("abs(prediction - y) < 1e-6")
        .count()
        == 40
    )


def test_cli_search_and_predict(spark, tmp_path, capsys):
    lines = [f"{i % 10},{'ab'[i % 2]},{int(i % 10 > 4)}" for i in range(100)]
    csv_path = tmp_path / "small.csv"
    csv_path.write_text("\n".join(["size,kind,class", *lines]))
    settings_path = str(EXAMPLES_DIR / "two_class_search.json")
    main(
        [
            "search",
            str(csv_path),
            "--settings",
            settings_path,
            "--output",
            f"{tmp_path}/search",
        ]
    )
    run_dir = f"{tmp_path}/search/runs/small.csv"
    assert spark.read.parquet(f"{run_dir}/leaderboard").count() == 15
    model_path = spark.read.parquet(f"{run_dir}/best_model").first().model_path
    assert model_path in capsys.readouterr().out

    main(
        [
            "predict",
            str(csv_path),
            "--model",
            model_path,
            "--label",
            "class",
            "--output",
            str(tmp_path),
        ]
    )
    predictions_csv = "".join(
        p.read_text() for p in sorted(tmp_path.glob("predictions/*.csv"))
    )
    assert predictions_csv.split() == [line[-1] for line in lines]
    assert "1.0|" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, odd_dir, capsys):
    main(["jobs"])
    assert "metric_spread " in capsys.readouterr().out
    main(["run", "metric_spread", odd_dir, "run_file=set_1.csv"])
    stdout = capsys.readouterr().out
    assert "set_1.csv" in stdout and "set_2.arff" not in stdout
