"""Command-line interface with one subcommand per job, plus ``query`` to run any other query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyflow.catalog import discover_queries, is_stateful
from tallyflow.plans.delivery.publishing import get_report_publication
from tallyflow.plans.jobs.chain import POLL_SECONDS, TIMEOUT_SECONDS, refresh_store
from tallyflow.plans.jobs.configurable import ReportSpec
from tallyflow.plans.jobs.report import ReportJob
from tallyflow.plans.jobs.workflow import run_workflow
from tallyflow.session import build_session
from tallyflow.streaming.deliveries import InboxWatcher
from tallyflow.streaming.landing import ingest_files, ingest_records
from tallyflow.streaming.loader import load_marked_reports, load_publication
from tallyflow.streaming.report_files import ReportFileLoader
from tallyflow.vocabulary import (
    DEFAULT_SEED,
    LOCATIONS_FILE,
    NAMES_FILE,
    POPULATION_FRACTION,
)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger("tallyflow").setLevel(logging.INFO)
    args.command(build_session(args.master), args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate one CSV report per country from the locations and names files."""
    _build_report_job(args).run(spark, args.output_file)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Wait for both input files, then build and publish reports, write markers and load the keyed table."""
    refresh_store(
        spark,
        _build_report_job(args),
        args.output_folder,
        args.table,
        args.batch_id,
        args.timeout,
        args.poll,
    )


def _run_workflow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and publish reports and write markers for every run in the inbox that has both inputs."""
    run_workflow(
        spark, args.inbox, args.output_folder, args.table, args.seed, args.fraction
    )


def _load_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load reports that have a marker from an output folder into the keyed table."""
    load_publication(
        get_report_publication(spark, args.output_folder), args.table, every=args.every
    )


def _load_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load reports that have a marker into the keyed table, reading markers and report lines from Parquet."""
    load_marked_reports(spark, args.markers, args.report_lines, args.table, args.every)


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load external report files that have a marker into the keyed table, using per-file headers and a journal."""
    ReportFileLoader(spark, args.reports, args.markers, args.table).catch_up(args.every)


def _watch_inbox(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and publish reports, write markers and reload whenever a run's input arrives in the inbox."""
    watcher = InboxWatcher(
        spark,
        args.inbox,
        args.output_folder,
        args.table,
        args.state,
        args.seed,
        args.fraction,
    )
    watcher.follow(args.every)


def _ingest_csv_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each CSV file in a folder to a table exactly once, and quarantine unreadable input."""
    if args.schema:
        ingest_files(spark, args.inbox, args.schema, args.table, args.every)
    else:
        ingest_records(spark, args.inbox, args.table, args.every)


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count categories per key in a Parquet table, then publish the counts and load them into a keyed table."""
    spec = ReportSpec(
        args.keys, {column: values for column, *values in args.category}, args.carry
    )
    spec.run(
        spark.read.parquet(args.source), args.output_folder, args.table, args.batch_id
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the library's queries over a folder of input tables."""
    query = discover_queries()[args.name]
    if args.state and not is_stateful(query):
        raise SystemExit(f"{args.name} takes no --state")
    result_df = (
        query(spark, args.data_dir, args.state)
        if args.state
        else query(spark, args.data_dir)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_report_job(args: argparse.Namespace) -> ReportJob:
    return ReportJob(
        args.input_folder,
        names_file=args.names_file,
        locations_file=args.locations_file,
        seed=args.seed,
        fraction=args.fraction,
        replayable=args.replayable,
        multi_line=not args.single_line,
    )


def _build_parser() -> argparse.ArgumentParser:
    sampling, inputs, batch, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    sampling.add_argument("--seed", type=int, default=DEFAULT_SEED)
    sampling.add_argument(
        "--fraction",
        type=float,
        default=POPULATION_FRACTION,
        help="share of pairs to keep",
    )
    inputs.add_argument("--names-file", default=NAMES_FILE)
    inputs.add_argument("--locations-file", default=LOCATIONS_FILE)
    inputs.add_argument(
        "--replayable",
        action="store_true",
        help="use draws that any system with MD5 can repeat",
    )
    inputs.add_argument(
        "--single-line", action="store_true", help="refuse values that span lines"
    )
    batch.add_argument(
        "--batch-id",
        type=int,
        help="by default today's date and the number of its delivery",
    )
    stream.add_argument(
        "--every",
        help="keep running and look for arrivals at this interval, such as '30 seconds'",
    )

    parser = argparse.ArgumentParser(prog="tallyflow")
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--log-file", help="write the log here instead of to standard error"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_cmd(
        name: str, command: Command, path_args: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg)
        return subparser

    add_cmd("report", _run_report, "input_folder output_file", sampling, inputs)
    refresh = add_cmd(
        "refresh",
        _run_refresh,
        "input_folder output_folder table",
        sampling,
        inputs,
        batch,
    )
    refresh.add_argument(
        "--timeout",
        type=float,
        default=TIMEOUT_SECONDS,
        help="seconds to wait for the inputs",
    )
    refresh.add_argument(
        "--poll",
        type=float,
        default=POLL_SECONDS,
        help="seconds between looks for the inputs",
    )
    add_cmd("workflow", _run_workflow, "inbox output_folder table", sampling)
    add_cmd("load", _load_reports, "output_folder table", stream)
    add_cmd("load-uploads", _load_uploads, "markers report_lines table", stream)
    add_cmd("load-files", _load_files, "reports markers table", stream)
    add_cmd("watch", _watch_inbox, "inbox output_folder table state", sampling, stream)
    ingest = add_cmd("land", _ingest_csv_files, "inbox table", stream)
    ingest.add_argument(
        "--schema",
        help="columns such as 'name string, n int'; by default person records, once per id",
    )

    count = add_cmd("count", _count, "source output_folder table", batch)
    count.add_argument("--keys", nargs="+", required=True)
    count.add_argument("--carry", nargs="+", default=[])
    count.add_argument(
        "--category",
        nargs="+",
        action="append",
        required=True,
        metavar=("COLUMN", "VALUE"),
    )

    queries = discover_queries()
    query = add_cmd("query", _run_query, "")
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    query.add_argument(
        "--state",
        help="where a stream or a job keeps what it stores, so that a rerun resumes",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(func).splitlines()[0]}"
        for name, func in queries.items()
    )
    return parser
