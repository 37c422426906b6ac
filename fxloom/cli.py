"""The command line. Run ``python -m fxloom --help`` for the commands."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fxloom.answering.intents import QuestionReader
from fxloom.answering.replies import (
    Knowledge,
    answer_questions,
    tag_and_deduplicate_questions,
)
from fxloom.config import (
    BACKFILL,
    CONCEPTUAL_HITS,
    INCREMENTAL,
    MAX_RESULT_ROWS,
    Settings,
)
from fxloom.operators.dimension import version_timeline
from fxloom.operators.reports import run_query_with_limit
from fxloom.plans.full_run import ALL_TABLES, Feeds, run_all
from fxloom.plans.knowledge import build_index, read_index, refresh_index
from fxloom.plans.serving import served_tables
from fxloom.queries import catalog
from fxloom.runtime import EmptyInputError, materialize, require_non_empty
from fxloom.search.context import assemble_context
from fxloom.search.encoders import embed_texts, encoder_from_session, get_hosted_encoder
from fxloom.search.exact import cosine_top_k
from fxloom.session import build_session
from fxloom.sources import feeds
from fxloom.sources.catalog import register_tables
from fxloom.sources.database import Database
from fxloom.sources.documents import read_documents
from fxloom.sources.inputs import SCHEMAS, default_currency_map
from fxloom.sources.lake import Lake, TableSpec
from fxloom.streaming import history, requests, snapshots
from fxloom.tables import CHUNKS, CURRENCY_DIM, RATES


def _load_lookups(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame | None]:
    def read(name: str, path: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(path)

    currency_map = (
        read("currency_map", args.currency_map)
        if args.currency_map
        else default_currency_map(spark)
    )
    return currency_map, read("regime_ranges", args.regimes) if args.regimes else None


def _open_lake_with_table(
    spark: SparkSession, args: argparse.Namespace, spec: TableSpec
) -> Lake:
    lake = Lake(spark, args.root)
    if not lake.table(spec).exists():
        raise EmptyInputError(
            f"there is no {spec.layer} table {spec.name} under {args.root}"
        )
    return lake


def _read_questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = spark.read.schema(SCHEMAS["reviewed_questions"]).json(
        args.questions, mode="FAILFAST"
    )
    return lines.fillna("", ["text"]).distinct()


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take landed feeds through bronze, silver and gold, and export the results."""
    settings = Settings(
        mode=args.mode,
        backfill_start=args.backfill_start,
        incremental_dates=args.incremental_dates,
        anchor=args.anchor,
        insert_new_keys=args.insert_new_keys,
        update_existing=args.update_existing,
        single_csv_files=args.single_csv_files,
    )
    lines = feeds.history_scan(spark, args.history)
    read_snapshots = feeds.response_scan if args.raw_snapshots else feeds.snapshot_scan
    inputs = Feeds(
        lines, read_snapshots(spark, args.snapshots), *_load_lookups(spark, args)
    )
    lake = Lake(spark, args.root)
    report = run_all(lake, inputs, settings, Database.from_session(spark))
    if args.catalog_prefix:
        register_tables(lake, ALL_TABLES, args.catalog_prefix)
    exports = {
        name: {"sink": e.sink, "location": e.location, "error": e.error}
        for name, e in report.exports.items()
    }
    print(
        json.dumps(
            {
                "run_id": report.run.run_id,
                "row_counts": report.row_counts,
                "exports": exports,
            },
            indent=2,
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one table current from files that land in a folder."""
    lake, (currency_map, regimes) = Lake(spark, args.root), _load_lookups(spark, args)
    watch_history = partial(
        feeds.history_stream, quoted_line_breaks=not args.split_history_files
    )
    match args.table:
        case "facts":
            watch = watch_history
            job = history.ingest_facts
            lookups = [currency_map, regimes]
        case "weekly-bars":
            watch = watch_history
            job = history.keep_weekly_bars
            lookups = [currency_map]
        case "load-monitor":
            watch = watch_history
            job = history.monitor_loads
            lookups = [currency_map]
        case "dimension":
            watch = feeds.snapshot_stream
            job = snapshots.keep_dimension
            lookups = [currency_map]
        case "alerts":
            watch = feeds.snapshot_stream
            job = snapshots.keep_alerts
            lookups = [currency_map]
        case _:
            timeline = materialize(
                version_timeline(
                    _open_lake_with_table(spark, args, CURRENCY_DIM).read(CURRENCY_DIM)
                )
            )
            watch = feeds.request_stream
            job = requests.price_requests
            lookups = [timeline]
    job(watch(spark, args.inbox), lake, *lookups, every=args.every).awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a read-only SQL query over the served tables."""
    parameters = dict(parameter.split("=", 1) for parameter in args.param)
    _write_or_show(
        run_query_with_limit(
            spark,
            args.query,
            served_tables(_open_lake_with_table(spark, args, RATES)),
            parameters,
        ),
        args,
    )


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the search index of a folder of Markdown files, or bring it up to date."""
    lake = Lake(spark, args.root)
    documents = require_non_empty(
        read_documents(spark, args.documents), "the knowledge folder"
    )
    step = (
        refresh_index
        if lake.table(CHUNKS).exists() and not args.rebuild
        else build_index
    )
    step(lake, documents, encoder_from_session(spark))
    print(f"the index holds {lake.read(CHUNKS).count()} chunks")


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find passages for questions given as JSON lines of question_id and text."""
    encoder = encoder_from_session(spark)
    index = read_index(_open_lake_with_table(spark, args, CHUNKS), encoder)
    questions = materialize(
        embed_texts(_read_questions(spark, args).select("question_id", "text"), encoder)
    )
    _write_or_show(assemble_context(cosine_top_k(questions, index, args.hits)), args)


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer questions given as JSON lines of question_id and text, from the fact table and the index."""
    lake, (currency_map, regimes) = _open_lake_with_table(
        spark, args, CHUNKS
    ), _load_lookups(spark, args)
    index = read_index(lake, encoder_from_session(spark))
    knowledge = Knowledge(
        lake.read(RATES), currency_map, index, regimes, get_hosted_encoder(spark)
    )
    questions, wordings = tag_and_deduplicate_questions(
        _read_questions(spark, args), knowledge
    )
    reader = None if args.train else QuestionReader.load(lake)
    if reader is None:
        reader = QuestionReader.train(
            questions.dropna(subset="route") if args.train else questions.limit(0)
        )
        reader.save(lake)
    _write_or_show(answer_questions(lake, questions, wordings, reader, knowledge), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of the silver tables, and list the folders that no table uses any more."""
    tables = [Lake(spark, args.root).table(spec) for spec in ALL_TABLES]
    for table in tables:
        if table.spec.layer == "silver" and table.exists():
            table.compact()
    print("\n".join(folder for table in tables for folder in table.unused_folders()))


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of input tables."""
    _write_or_show(catalog()[args.name](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fxloom", description="Exchange-rate analytics on Spark."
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
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made jobs.")

    lake, lookups, result = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument("--root", required=True, help="storage root of the lake")
    lookups.add_argument(
        "--currency-map",
        help="Parquet table of tracked currencies (default: eleven built in)",
    )
    lookups.add_argument(
        "--regimes",
        help="Parquet table of named periods (default: around the pandemic)",
    )
    result.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    result.add_argument(
        "--rows", type=int, default=MAX_RESULT_ROWS, help="how many rows to print"
    )

    def command(handler, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        summary = handler.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(handler=handler)
        return added

    run = command(_run, lake, lookups)
    run.add_argument("--history", required=True, help="folder of history CSV files")
    run.add_argument(
        "--snapshots", required=True, help="folder of snapshot fetches in JSON lines"
    )
    run.add_argument(
        "--raw-snapshots",
        action="store_true",
        help="snapshots are saved responses, such as USD.json",
    )
    run.add_argument("--mode", choices=[BACKFILL, INCREMENTAL], default=Settings.mode)
    run.add_argument(
        "--backfill-start", type=date.fromisoformat, default=Settings.backfill_start
    )
    run.add_argument(
        "--incremental-dates", type=int, default=Settings.incremental_dates
    )
    run.add_argument(
        "--anchor",
        default=Settings.anchor,
        help="currency that alerts and correlations are about",
    )
    run.add_argument(
        "--insert-new-keys",
        action="store_true",
        help="version currencies that the dimension lacks",
    )
    run.add_argument(
        "--update-existing",
        action="store_true",
        help="let restated rates replace stored ones",
    )
    run.add_argument(
        "--single-csv-files",
        action="store_true",
        help="write each CSV export as one file",
    )
    run.add_argument(
        "--catalog-prefix",
        help="offer the tables in Spark's catalog as PREFIX_<layer>.<table>",
    )

    stream = command(_stream, lake, lookups)
    stream.add_argument(
        "table",
        choices=[
            "facts",
            "weekly-bars",
            "load-monitor",
            "dimension",
            "alerts",
            "requests",
        ],
    )
    stream.add_argument("--inbox", required=True, help="folder to watch")
    stream.add_argument(
        "--every",
        help="poll at this interval, such as '1 minute' (default: catch up and end)",
    )
    stream.add_argument(
        "--split-history-files",
        action="store_true",
        help="no CSV value holds a line break",
    )

    sql = command(_sql, lake, result)
    sql.add_argument("query")
    sql.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="value of a :NAME marker",
    )

    index = command(_index, lake)
    index.add_argument("--documents", required=True, help="folder of Markdown files")
    index.add_argument("--rebuild", action="store_true", help="embed everything again")

    search = command(_search, lake, result)
    search.add_argument("--questions", required=True)
    search.add_argument("--hits", type=int, default=CONCEPTUAL_HITS)

    answer = command(_answer, lake, lookups, result)
    answer.add_argument("--questions", required=True)
    answer.add_argument(
        "--train",
        action="store_true",
        help="first learn from the lines that have labels",
    )

    command(_compact, lake)

    job = command(_job, result)
    job.add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="see the list command"
    )
    job.add_argument("--data", required=True, help="folder of input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in catalog().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fxloom").setLevel(logging.INFO)
    spark = build_session(
        args.cores, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        args.handler(spark, args)
    except EmptyInputError as error:
        raise SystemExit(f"stopped: {error}") from error
