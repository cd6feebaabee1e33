"""Spot checks: export every layer up to the master for manual inspection of selected claims."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.jobs.batch import register_views
from claimloom.jobs.layers import build_model
from claimloom.operators.joins import filter_by_keys
from claimloom.sources.csv_files import export_relations, read_csv
from claimloom.sources.feeds import Feeds
from claimloom.sources.storage import materialize


def _select_claim(
    feeds: Feeds, claim_id: str | None, claim_reference: str | None
) -> Feeds:
    has_id = F.col("claim_id") == F.lit(claim_id)
    has_reference = F.col("claim_reference") == F.lit(claim_reference)
    return Feeds(
        feeds.claims.where(has_id),
        feeds.log.where(has_id),
        feeds.payouts.where(has_reference),
    )


def _layers(feeds: Feeds, as_of: date | None) -> dict[str, DataFrame]:
    """Build the nine layers, each computed in parallel and materialized."""
    feeds = feeds.stored()
    model = build_model(feeds, as_of, keep=lambda name, builder: materialize(builder()))
    return feeds.raw_relations() | model


def _export_layers(
    layers: Mapping[str, DataFrame], output_dir: str, single_files: bool
) -> DataFrame:
    """Export the layers to a subdirectory so spot checks can share ``output_dir`` with a batch."""
    master = layers["int_claim_master"]
    export_dir = f"{output_dir}/spotcheck"
    export_relations(
        master.sparkSession, layers, export_dir, layers if single_files else ()
    )
    return read_csv(
        master.sparkSession, f"{export_dir}/int_claim_master", master.schema
    )


def spotcheck_layers(
    feeds: Feeds,
    claim_id: str | None,
    claim_reference: str | None,
    as_of: date | None = None,
) -> dict[str, DataFrame]:
    """Register one claim's raw rows, facts, rollups and master as views and return them by name.

    Claim records and log rows are filtered by ID; payouts are filtered independently by reference.
    The views replace those of any earlier spot check or batch in the session.
    """
    layers = _layers(_select_claim(feeds, claim_id, claim_reference), as_of)
    register_views(layers)
    return layers


def spotcheck_claim(
    feeds: Feeds,
    claim_id: str | None,
    claim_reference: str | None,
    output_dir: str,
    as_of: date | None = None,
    single_files: bool = True,
) -> DataFrame:
    """Export the layers of ``spotcheck_layers`` to ``<output_dir>/spotcheck``, creating no views.

    Args:
        single_files: Write one CSV file per layer, copied from the materialized layer by a single
            task. Disable it to write the files for a very large claim in parallel.

    Returns:
        The master rows, read back from the export.
    """
    layers = _layers(_select_claim(feeds, claim_id, claim_reference), as_of)
    return _export_layers(layers, output_dir, single_files)


def spotcheck_claims(
    feeds: Feeds, requests: DataFrame, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Like ``spotcheck_claim``, but for any number of (``claim_id``, ``claim_reference``) rows."""
    filtered_feeds = Feeds(
        filter_by_keys(feeds.claims, requests, "claim_id"),
        filter_by_keys(feeds.log, requests, "claim_id"),
        filter_by_keys(feeds.payouts, requests, "claim_reference"),
    )
    return _export_layers(
        _layers(filtered_feeds, as_of), output_dir, single_files=False
    )


def _to_canonical_string(column: str, dtype: str) -> Column:
    """Cast to a string that preserves equality, avoiding ambiguous local times and signed zeros."""
    normalized_by_type = {
        "timestamp": F.unix_micros(column),
        "double": F.col(column) + 0.0,
    }
    return normalized_by_type.get(dtype, F.col(column)).cast("string").alias("value")


def column_summary(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts for every column of every relation in one pass."""

    def unpivot(relation: str, df: DataFrame) -> DataFrame:
        def build_cell(column: str, value: Column, weight: int) -> Column:
            return F.struct(
                F.lit(relation), F.lit(column.lower()), value, F.lit(weight)
            )

        values = {name: _to_canonical_string(name, dtype) for name, dtype in df.dtypes}
        cells = (build_cell(column, value, 1) for column, value in values.items())
        # Zero-weight placeholders keep the columns of an empty relation in the result.
        placeholders = (
            build_cell(column, F.lit(None).cast("string"), 0) for column in values
        )
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            F.inline(F.array(*placeholders))
        )
        return df.select(F.inline(F.array(*cells))).union(placeholder_df)

    return (
        reduce(DataFrame.union, (unpivot(name, df) for name, df in relations.items()))
        .toDF("relation", "column_name", "value", "weight")
        .groupBy("relation", "column_name")
        .agg(
            F.sum("weight").alias("row_count"),
            (F.sum("weight") - F.count("value")).alias("null_count"),
            F.count_distinct("value").alias("distinct_count"),
        )
    )
