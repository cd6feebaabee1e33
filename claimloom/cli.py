"""The command line. Run ``python -m claimloom --help`` for the commands."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.catalog import get_all_queries
from claimloom.functions.dates import today
from claimloom.incremental.master import FIRST_LOAD, MasterTable
from claimloom.jobs import archive, batch, editions, ingest, publish, spotcheck
from claimloom.jobs.resume import ResumableBatch
from claimloom.session import build_session
from claimloom.sources.csv_files import read_csv, read_csv_feeds
from claimloom.sources.deliveries import read_delivered_lines
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import exists, store
from claimloom.sources.tables import (
    AMENDMENTS,
    RAW_CLAIMS,
    RAW_LOG,
    RAW_PAYOUTS,
    read_feeds,
)
from claimloom.streaming import dashboard, per_claim, settlements, stalls, volume
from claimloom.streaming.ingest import ExtractIngest

_STREAM_JOBS = {
    "extract-ingest": ExtractIngest,
    "latest-status": per_claim.LatestStatus,
    "claim-metrics": per_claim.ClaimMetrics,
    "payout-totals": per_claim.PayoutTotals,
    "transition-volume": volume.TransitionVolume,
    "stall-alerts": stalls.StallAlerts,
    "settlement-payments": settlements.SettlementPayments,
    "summary-dashboard": dashboard.SummaryDashboard,
}


def _load_feeds(spark: SparkSession, input_dir: str) -> Feeds:
    is_parquet = exists(spark, RAW_CLAIMS.path(input_dir))
    return (
        read_feeds(spark, input_dir) if is_parquet else read_csv_feeds(spark, input_dir)
    )


def _batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build all relations from three CSV feeds and export them as CSV."""
    run = ingest.run_delivered_batch if args.deliveries else batch.run_batch
    return run(spark, args.input, args.output, args.as_of)["kpi_summary_dashboard"]


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Divide a data folder into an archive of finished claims and a live store."""
    return archive.archive_finished_claims(
        read_feeds(spark, args.input), args.before, args.output
    )


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the claims that were added to the master or changed in it between two days."""
    feeds = read_feeds(spark, args.input)
    return editions.claim_master_changes(feeds, args.since, args.until, args.output)


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the derived relations as Parquet, going on from where an earlier run stopped."""
    job = ResumableBatch(spark, args.output)
    return job.manifest(job.run(_load_feeds(spark, args.input), args.as_of))


def _spotcheck(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export every layer up to the master for one claim, or for a list of claims."""
    feeds = _load_feeds(spark, args.input)
    if args.requests:
        requests = read_csv(
            spark, args.requests, "claim_id string, claim_reference string"
        )
        return spotcheck.spotcheck_claims(feeds, requests, args.output, args.as_of)
    keys = args.claim_id, args.claim_reference
    return spotcheck.spotcheck_claim(
        feeds, *keys, args.output, args.as_of, not args.part_files
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load damaged CSV deliveries line by line, then store the master and export the summary."""
    return ingest.extract_to_dashboard(
        read_delivered_lines(spark, args.input), args.output
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the master with a folder per report month, or rebuild one month of it."""
    feeds = _load_feeds(spark, args.input)
    if args.month:
        publish.republish_month(feeds, args.output, args.month)
    else:
        publish.publish_master(feeds, args.output)
    return publish.monthly_control_totals(publish.read_published(spark, args.output))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a data folder of new rows to the stored master. Repeating a load changes nothing."""
    table = MasterTable(spark, f"{args.output}/claim_master")
    if args.load == FIRST_LOAD:
        table.start(read_feeds(spark, args.input))
    elif args.amendments:
        table.amend(args.load, AMENDMENTS.read(spark, args.input))
    else:
        log = RAW_LOG.read(spark, args.input)
        payouts = RAW_PAYOUTS.read(spark, args.input)
        table.add_activity(args.load, log, payouts)
    return table.read()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files that land in a data folder."""
    job_class = _STREAM_JOBS[args.job]
    fixed = (
        [RAW_CLAIMS.read(spark, args.input)]
        if job_class is dashboard.SummaryDashboard
        else []
    )
    job = job_class(spark, args.output, *fixed)
    job.run(args.input, args.every, args.files_per_batch)
    return job.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder and store its result as Parquet."""
    query = get_all_queries()[args.name]
    parameters = inspect.signature(query).parameters
    if args.as_of and "as_of" not in parameters:
        raise SystemExit(f"{args.name} does not depend on a day; leave out --as-of.")
    options = {"as_of": args.as_of or today()} if "as_of" in parameters else {}
    if "output_dir" in parameters:
        options["output_dir"] = args.output
    return store(
        query(spark, args.input, **options), f"{args.output}/results/{args.name}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Claims analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run: Callable, **leading: Sequence[str]) -> argparse.ArgumentParser:
        purpose = run.__doc__
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=purpose, description=purpose
        )
        for name, choices in leading.items():
            sub.add_argument(
                name, choices=choices, metavar=name, help="one of: %(choices)s"
            )
        sub.add_argument("input", help="the folder to read")
        sub.add_argument("output", help="the folder to write to")
        sub.set_defaults(run=run)
        return sub

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    as_of = {**day, "help": "the day to look from"}
    full = command(_batch)
    full.add_argument("--as-of", **as_of)
    full.add_argument(
        "--deliveries", action="store_true", help="quarantine broken lines and go on"
    )
    changes = command(_changes)
    changes.add_argument(
        "--since", required=True, help="the day of the old edition", **day
    )
    changes.add_argument(
        "--until", required=True, help="the day of the new edition", **day
    )
    command(_archive).add_argument(
        "--before", required=True, help="the first live day", **day
    )
    command(_resume).add_argument("--as-of", required=True, **as_of)
    command(_query, name=list(get_all_queries())).add_argument("--as-of", **as_of)
    command(_ingest)
    command(_publish).add_argument(
        "--month", metavar="YYYY-MM", help="rebuild this month only"
    )

    check = command(_spotcheck)
    wanted = check.add_mutually_exclusive_group(required=True)
    wanted.add_argument(
        "--requests", help="a CSV file with the header claim_id,claim_reference"
    )
    wanted.add_argument("--claim-id", help="selects claim records and log rows")
    check.add_argument("--claim-reference", help="selects payouts")
    check.add_argument(
        "--part-files", action="store_true", help="write a huge claim in parallel"
    )
    check.add_argument("--as-of", **as_of)

    refresh = command(_refresh)
    refresh.add_argument(
        "--load", type=int, required=True, help="1 for all feeds, then rising"
    )
    refresh.add_argument(
        "--amendments", action="store_true", help="instead of log and payouts"
    )

    stream = command(_stream, job=list(_STREAM_JOBS))
    stream.add_argument(
        "--every", help='keep running and look for files every, say, "5 minutes"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take at a time"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    args.run(build_session(f"claimloom {args.command}"), args).show(truncate=30)
