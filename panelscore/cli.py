"""Command-line interface: ``panelscore score``, ``close``, ``run`` and ``list``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from fractions import Fraction
from typing import get_args

from pyspark.sql import SparkSession

from panelscore.config import (
    DEFAULT_METHOD,
    RATING_SHARE,
    Baseline,
    Method,
    Tiers,
    WeightScope,
)
from panelscore.errors import GateFailure, InputError
from panelscore.jobs.leaderboard import run_leaderboard
from panelscore.jobs.season import close_season
from panelscore.operators.tiers import load_tiers
from panelscore.queries import catalog
from panelscore.session import build_session, local_session
from panelscore.sources import filesystem
from panelscore.sources.inputs import INPUT_TABLES, ReadOptions
from panelscore.sources.sinks import Output


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on invalid input."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except InputError as error:
        if isinstance(error, GateFailure):
            error.report.show()
            for check, violations_df in error.culprits.items():
                print(f"{check}:")
                violations_df.show(truncate=60)
        print(f"panelscore: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelscore",
        description="Rank rated subjects, adjusted for the raters' habits.",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine only"
    )
    subparsers = parser.add_subparsers(dest="subcommand", required=True)

    score_parser = subparsers.add_parser(
        "score", help="publish the leaderboard and the rater report"
    )
    score_parser.set_defaults(command=_run_score_job)
    _add_job_arguments(score_parser)

    close_parser = subparsers.add_parser(
        "close", help="publish the discussion sheet and final standings"
    )
    close_parser.set_defaults(command=_run_close_job)
    _add_job_arguments(close_parser)
    close_parser.add_argument(
        "--discussions", help="the verdicts; without them only the sheet is made"
    )
    close_parser.add_argument(
        "--rating-share",
        type=Fraction,
        default=RATING_SHARE,
        help="the ratings' part of the blend",
    )

    run_parser = subparsers.add_parser("run", help="run a query on a season's folder")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("query", choices=catalog.QUERIES, metavar="query")
    run_parser.add_argument("data", help="folder with one <table>.parquet per input")
    run_parser.add_argument(
        "output", help="folder for the table 'result' and whatever else is written"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    for name in INPUT_TABLES:
        parser.add_argument(
            name, help=f"file or folder of the {name}, as Parquet or CSV"
        )
    parser.add_argument("output", help="folder for the results")
    parser.add_argument(
        "--strict", action="store_true", help="stop on any bad key or line"
    )
    parser.add_argument(
        "--baseline", choices=get_args(Baseline), default=DEFAULT_METHOD.baseline
    )
    parser.add_argument(
        "--weight-scope",
        choices=get_args(WeightScope),
        default=DEFAULT_METHOD.weight_scope,
    )
    parser.add_argument("--tiers", help="Parquet table of cutoff and weight")
    parser.add_argument(
        "--seed", type=int, default=0, help="for drawing among tied raters"
    )
    parser.add_argument(
        "--header",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "OWN_NAME"),
        help="your name for an input or output column, such as: rater_id email",
    )
    parser.add_argument(
        "--raw-uploads",
        action="store_true",
        help="set score files with a bad header aside",
    )


def _create_session(options: argparse.Namespace) -> SparkSession:
    return local_session(options.local) if options.local else build_session()


def _build_job_settings(spark: SparkSession, options: argparse.Namespace) -> dict:
    tiers = (
        _load_stored_tiers(spark, options.tiers)
        if options.tiers
        else DEFAULT_METHOD.tiers
    )
    return {
        **{f"{name}_path": getattr(options, name) for name in INPUT_TABLES},
        "output_dir": options.output,
        "method": Method(tiers, options.baseline, options.weight_scope, options.seed),
        "strict": options.strict,
        "options": ReadOptions(
            headers=dict(options.header), raw_uploads=options.raw_uploads
        ),
    }


def _run_close_job(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    sheet_df, standings_df = close_season(
        spark,
        discussions_path=options.discussions,
        rating_share=options.rating_share,
        **_build_job_settings(spark, options),
    )
    (sheet_df if standings_df is None else standings_df).show()


def _run_score_job(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    result = run_leaderboard(spark, **_build_job_settings(spark, options))
    result.cleaning_counts.show()
    result.score_summary.orderBy("scope", "cohort").show()


def _load_stored_tiers(spark: SparkSession, path: str) -> Tiers:
    tiers = load_tiers(spark.read.parquet(filesystem.escape_glob(path)))
    if tiers is None:
        raise InputError(f"{path} holds no tiers")
    return tiers


def _run(options: argparse.Namespace) -> None:
    output_kwargs = (
        {"output_dir": options.output} if catalog.writes_output(options.query) else {}
    )
    result_df = catalog.QUERIES[options.query](
        _create_session(options), options.data, **output_kwargs
    )
    Output(options.output).write_table("result", result_df).show()


def _list_queries(_: argparse.Namespace) -> None:
    for name in catalog.QUERIES:
        print(f"{name}: {catalog.get_description(name)}")
