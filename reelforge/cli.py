"""Load the film warehouse, or run one of the jobs on a data folder."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from reelforge.errors import ReelforgeError
from reelforge.jobs import JOBS
from reelforge.plans.loading.deliveries import load_files
from reelforge.plans.loading.ledger import audit_files
from reelforge.plans.loading.warehouse import load_tables
from reelforge.session import build_session
from reelforge.sinks.reports import log
from reelforge.sinks.scratch import remove_on_exit
from reelforge.sinks.targets import JdbcTarget


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = parse_arguments(argv)
    if options.command == "jobs":
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        remove_on_exit(spark)
        options.action(spark, options)
    except ReelforgeError as error:
        log.error("%s", error)
        return 1
    return 0


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. The result's `action` is the subcommand handler."""
    parser = argparse.ArgumentParser(prog="reelforge", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    load = subparsers.add_parser("load", help="replace the movies and ratings tables")
    load.set_defaults(action=_load)
    load.add_argument("--pages", required=True, help="scraped pages")
    load.add_argument("--metadata", required=True, help="the metadata export")
    load.add_argument("--ratings", required=True, help="the ratings")
    load.add_argument(
        "--format",
        choices=("json", "json-lines", "parquet"),
        default="json",
        help="pages as JSON arrays or JSON Lines with the rest as CSV, or three Parquet tables",
    )
    load.add_argument(
        "--target", required=True, help="a folder, or a URL that starts with jdbc:"
    )
    load.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and so on"
    )
    load.add_argument(
        "--ratings-limit", type=int, help="load only the first ratings, as a trial"
    )
    load.add_argument(
        "--allow-empty", action="store_true", help="accept a source without rows"
    )

    audit = subparsers.add_parser(
        "audit", help="check delivered files and store a ledger of them"
    )
    audit.set_defaults(action=_audit)
    audit.add_argument("--pages", required=True, help="JSON arrays of scraped pages")
    audit.add_argument(
        "--metadata", required=True, help="CSV files of the metadata export"
    )
    audit.add_argument(
        "--target", required=True, help="folder for table delivery_ledger"
    )
    audit.add_argument(
        "--require-usable", action="store_true", help="fail on an unusable source"
    )

    run = subparsers.add_parser("run", help="run one job on a data folder")
    run.set_defaults(action=_run)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `jobs` lists"
    )
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument("--target", help="folder for the tables that the job stores")
    run.add_argument(
        "--output", help="new folder for the result; without it, its top is shown"
    )

    options = parser.parse_args(argv)
    if options.command == "run" and options.target:
        if "target" not in inspect.signature(JOBS[options.job]).parameters:
            parser.error(f"{options.job} stores no tables, so it takes no --target")
    return options


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    target = options.target
    if target.startswith("jdbc:"):
        jdbc_options = (
            json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
        )
        target = JdbcTarget(spark, target, jdbc_options)
    load_args = (
        options.pages,
        options.metadata,
        options.ratings,
        target,
        options.ratings_limit,
    )
    if options.format == "parquet":
        load_tables(spark, *load_args)
    else:
        json_lines = options.format == "json-lines"
        load_files(
            spark, *load_args, json_lines=json_lines, allow_empty=options.allow_empty
        )
    log.info("Replaced tables movies and ratings")


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = (options.pages, options.metadata, options.target)
    ledger = audit_files(spark, *paths, options.require_usable)
    ledger.groupBy("source", "verdict").count().orderBy("source", "verdict").show()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {"target": options.target} if options.target else {}
    result = JOBS[options.job](spark, options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
