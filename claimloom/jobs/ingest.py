"""Ingest CSV deliveries into typed tables, quarantine malformed lines and build the reports."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.batch import export_batch
from claimloom.plans.kpis import kpi_summary_dashboard
from claimloom.plans.master import claim_master
from claimloom.sources.csv_files import write_csv, write_csv_file
from claimloom.sources.deliveries import (
    filter_by_feeds,
    quarantined_lines,
    read_delivered_lines,
    parse_feed_rows,
)
from claimloom.sources.feeds import ALL_FEEDS, Feed, Feeds
from claimloom.sources.storage import materialize, run_concurrently, store


def ingest_feed(lines: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    """Write a feed's valid rows, quarantine its rejected lines and return the typed table.

    Overwrites ``<output_dir>/<feed>`` and ``<output_dir>/quarantine/<feed>``.
    """
    rejected = quarantined_lines(filter_by_feeds(lines, [feed]))
    writes = {
        "table": partial(
            store, parse_feed_rows(lines, feed), f"{output_dir}/{feed.name}"
        ),
        "quarantine": partial(store, rejected, f"{output_dir}/quarantine/{feed.name}"),
    }
    return run_concurrently(lines.sparkSession, writes)["table"]


def extract_to_dashboard(lines: DataFrame, output_dir: str) -> DataFrame:
    """Ingest all three feeds, write the claim master, then export and return the summary."""
    ingest_jobs = {
        feed.name: partial(ingest_feed, lines, feed, output_dir) for feed in ALL_FEEDS
    }
    feeds = Feeds(*run_concurrently(lines.sparkSession, ingest_jobs).values())
    master = store(claim_master(feeds), f"{output_dir}/int_claim_master")
    summary = materialize(kpi_summary_dashboard(master))
    write_csv_file(summary, f"{output_dir}/kpi_summary_dashboard")
    return summary


def batch_from_lines(
    lines: DataFrame, output_dir: str, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Run the full batch on the valid lines and export the rejected lines as ``quarantine``."""
    feeds = Feeds(
        *(parse_feed_rows(lines, feed).select(feed.columns) for feed in ALL_FEEDS)
    ).stored()
    rejected = quarantined_lines(filter_by_feeds(lines)).drop("line_id")
    write_csv(rejected, f"{output_dir}/quarantine")
    return export_batch(feeds, output_dir, as_of) | {"quarantine": rejected}


def run_delivered_batch(
    spark: SparkSession, delivery_dir: str, output_dir: str, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Run the full batch on a directory of CSV deliveries, rejecting only the malformed lines."""
    return batch_from_lines(
        read_delivered_lines(spark, delivery_dir), output_dir, as_of
    )
