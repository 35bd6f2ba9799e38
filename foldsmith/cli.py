"""Command-line interface: run a model search, score rows with a saved model, or run a named job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from foldsmith.jobs.catalog import JOBS
from foldsmith.learning.predictor import Predictor
from foldsmith.operators.folds import DEFAULT_SEED
from foldsmith.operators.scoring import accuracy_counts
from foldsmith.plans.submitted import search_from_settings
from foldsmith.session import build_session
from foldsmith.sources.datasets import read_dataset
from foldsmith.sources.exports import export_prediction_column
from foldsmith.sources.outputs import Output
from foldsmith.sources.tables import SCHEMAS, create_local_frame


def _parse_arg_value(text: str) -> object:
    """Parse ``text`` as JSON (e.g. a number or boolean), falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _read_run_settings(spark: SparkSession, path: str, run_file: str) -> DataFrame:
    def make_axis(kind: str, flag: str, *choices: object) -> dict:
        return {
            "kind": kind,
            "flag": flag,
            "choices": [str(choice) for choice in choices],
        }

    # Keep decimals as strings so that ranges expand exactly, without floating-point error.
    entries = json.loads(Path(path).read_text("utf-8"), parse_float=str)
    rows = (
        (
            entry_number,
            run_file,
            entry["stage"],
            entry["executable"],
            [make_axis(*axis) for axis in entry.get("axes", ())],
            None,
        )
        for entry_number, entry in enumerate(entries, 1)
    )
    return create_local_frame(spark, rows, SCHEMAS["run_settings"])


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    settings_df = _read_run_settings(spark, args.settings, Path(args.data).name)
    options = {
        name: getattr(args, name) for name in ("key", "seed", "positive", "rank_by")
    }
    df = read_dataset(spark, args.data, args.key)
    result = search_from_settings(df, settings_df, args.output, **options).run()
    ranked_df = result.leaderboard.orderBy("rank", "listed").drop(
        "run_file", "listed", "chain_id"
    )
    ranked_df.show(args.rows, truncate=False)
    result.best_model.select("algorithm", "params", "file_id", "model_path").show(
        truncate=False
    )


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    scored_df = Predictor.load(spark, args.model).transform(
        read_dataset(spark, args.data, args.key)
    )
    written_df = Output(spark, f"{args.output}/scored").replace(scored_df)
    export_prediction_column(written_df, f"{args.output}/predictions", args.key)
    if args.label:
        written_df.agg(*accuracy_counts(args.label)).show()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    pairs = (argument.partition("=") for argument in args.arguments)
    job_kwargs = {name: _parse_arg_value(value) for name, _, value in pairs}
    JOBS[args.job](spark, args.data_dir, **job_kwargs).show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldsmith", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    search_parser = subparsers.add_parser(
        "search", help="run the search that a settings file describes"
    )
    predict_parser = subparsers.add_parser(
        "predict", help="score a dataset with a saved model"
    )
    for subparser, handler in (
        (search_parser, _run_search),
        (predict_parser, _run_predict),
    ):
        subparser.add_argument(
            "data", help="a .parquet table, an .arff file or a headed CSV file"
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.add_argument(
            "--key", default="row_id", help="the unique integer column, if any"
        )
        subparser.set_defaults(action=handler)
    search_parser.add_argument(
        "--settings", required=True, help="a JSON file with the stages and grids"
    )
    search_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    search_parser.add_argument(
        "--positive", type=_parse_arg_value, default=1, help="the positive class"
    )
    search_parser.add_argument("--rank-by", help="the metric that decides")
    predict_parser.add_argument(
        "--model", required=True, help="the path of a model file"
    )
    predict_parser.add_argument(
        "--label", help="also report the accuracy against this column"
    )

    run_parser = subparsers.add_parser("run", help="run a named job on a workspace")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="the folder with the workspace's tables")
    run_parser.add_argument(
        "arguments", nargs="*", metavar="name=value", help="such as output=FOLDER"
    )
    run_parser.set_defaults(action=_run_job)
    subparsers.add_parser("jobs", help="list the named jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    else:
        args.action(SparkSession.getActiveSession() or build_session(args.master), args)
