"""Command-line interface for the text jobs. Run ``python -m fxloom.llm --help`` to list them."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fxloom.llm import queries
from fxloom.session import build_session

JOBS: tuple[Callable[[SparkSession, str], DataFrame], ...] = (
    queries.language_predictions,
    queries.quality_scores,
    queries.jaccard_components,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.sentencepiece_tokens,
    queries.shard_assignment,
    queries.warc_round_trip,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fxloom.llm", description="Prepare text corpora for training on Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local threads instead of the configured master",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(
        args.cores, dict(setting.split("=", 1) for setting in args.conf)
    )
    args.job(spark, args.data).write.parquet(args.output)
