"""Archive old finished claims so that daily jobs scan only live claims."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.columns import all_not_null
from claimloom.functions.dates import midnight
from claimloom.functions.statuses import is_terminal
from claimloom.operators.joins import filter_by_keys, lookup_join
from claimloom.plans.facts import step_order
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import materialize, run_concurrently, work_scope
from claimloom.sources.tables import RAW_CLAIMS, RAW_LOG, RAW_PAYOUTS, Table

STORES = ("archive", "live")
_FEED_KEYS = {
    RAW_CLAIMS: "claim_id",
    RAW_LOG: "claim_id",
    RAW_PAYOUTS: "claim_reference",
}


def find_finished_claims(feeds: Feeds, cutoff: date) -> DataFrame:
    """Return IDs of claims in a terminal status with no step or payout on or after the cutoff."""
    last_step = F.max(F.struct(*step_order(through="status_category"))).alias("last")
    terminal_claims = (
        feeds.log.groupBy("claim_id")
        .agg(last_step)
        .where(F.col("last.transition_ts") < midnight(cutoff))
        .where(is_terminal("last.status_category"))
    )
    recent_payouts = feeds.payouts.where(F.col("transaction_ts") >= midnight(cutoff))
    recently_paid = (
        filter_by_keys(feeds.claims, recent_payouts, "claim_reference")
        .select("claim_id")
        .distinct()
    )
    claim_ids = feeds.claims.select("claim_id").distinct()
    return claim_ids.join(terminal_claims, "claim_id", "left_semi").join(
        recently_paid, "claim_id", "left_anti"
    )


@work_scope()
def archive_finished_claims(feeds: Feeds, cutoff: date, output_dir: str) -> DataFrame:
    """Split the feeds into ``archive`` and ``live`` data directories without modifying rows.

    A payout is archived only if every claim record with its reference is archived, so live claims
    keep all their payouts. Returns row and distinct key counts for each table in each store.

    Raises:
        RuntimeError: If the total output row count does not match the input row count.
    """
    spark = feeds.claims.sparkSession
    archived_ids = materialize(
        find_finished_claims(feeds, cutoff).withColumn("archived", F.lit(True))
    )
    archived_references = (
        lookup_join(
            feeds.claims.where(all_not_null("claim_reference")),
            archived_ids,
            "claim_id",
        )
        .groupBy("claim_reference")
        .agg(F.bool_and(F.isnotnull("archived")).alias("archived"))
        .where("archived")
    )

    def split_table(table: Table, df: DataFrame, archived_keys: DataFrame) -> None:
        flagged_df = materialize(lookup_join(df, archived_keys, _FEED_KEYS[table]))
        table.replace(flagged_df.where("archived"), f"{output_dir}/archive")
        table.replace(flagged_df.where(F.isnull("archived")), f"{output_dir}/live")
        output_count = sum(
            table.read(spark, f"{output_dir}/{name}").count() for name in STORES
        )
        if output_count != (input_count := df.count()):
            raise RuntimeError(
                f"{table.name} has {input_count} rows, but {output_count} were stored."
            )

    split_args = zip(
        _FEED_KEYS, feeds, (archived_ids, archived_ids, archived_references)
    )
    run_concurrently(
        spark, {args[0].name: partial(split_table, *args) for args in split_args}
    )
    counts = (
        table.read(spark, f"{output_dir}/{name}").agg(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("store"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for table, key in _FEED_KEYS.items()
        for name in STORES
    )
    return reduce(DataFrame.union, counts)
