"""Skew-aware joins that salt hot keys or avoid shuffling them.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Here one side is nearly always a per-key aggregate, so that optimization does not apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.skew import HotKeys, find_hot_keys, fits_broadcast, is_small
from claimloom.sources.storage import materialize

_SALT = "_salt"
_MATCHED = "_matched"

# Maximum number of 64-bit words in the pre-join Bloom filter. Each word is one row of a broadcast
# table, so this keeps the filter no larger than any other broadcast table.
_BLOOM_FILTER_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _add_salt(
    df: DataFrame, spread: HotKeys, copied: HotKeys, number: str | None = None
) -> DataFrame:
    """Salt rows of ``spread`` keys, replicate rows of ``copied`` keys per salt, and default to 0.

    The salt is derived from the row number column ``number`` if given, otherwise from the partition
    id after a round-robin repartition of the hot rows. Unlike a row hash, both separate duplicate
    rows, and unlike a random salt, both are deterministic across task retries.
    """
    salted_df = df.withColumn(_SALT, F.lit(0))
    if spread and number:
        salted_df = df.withColumn(_SALT, F.col(number) % spread.task_count())
    elif spread:
        repartitioned_df = df.where(spread.matches()).repartition(
            max(spread.tasks.values())
        )
        hot_df = repartitioned_df.withColumn(
            _SALT, F.spark_partition_id() % spread.task_count()
        )
        salted_df = salted_df.where(~spread.matches()).union(hot_df)
    if not copied:
        return salted_df
    all_salts = F.sequence(F.lit(0), copied.task_count() - 1)
    salts = F.when(copied.matches(), all_salts).otherwise(F.array(_SALT))
    return salted_df.withColumn(_SALT, F.explode(salts))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    *,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
    right_number: str | None = None,
    more_keys: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, left semi or left anti join, salting hot keys across tasks.

    Args:
        hot_left: The left side's hot keys. Detected by sampling if omitted; pass those of a source
            table when the left side is expensive to compute.
        hot_right: The right side's hot keys, for inner and left joins. Each must match at least
            one right row.
        right_number: A per-key row number column on the right side, used to salt it more evenly.
        more_keys: Additional join keys. Only ``key`` determines which rows are hot.
        null_safe: Whether null keys match each other.
    """
    hot_left = find_hot_keys(left, key) if hot_left is None else hot_left
    hot_right = (hot_right or HotKeys(key)).without(hot_left)
    join = null_safe_join if null_safe else DataFrame.join
    if not hot_left and not hot_right:
        return join(left, right, [key, *more_keys], how)

    left = _add_salt(left, spread=hot_left, copied=hot_right)
    right = _add_salt(right, spread=hot_right, copied=hot_left, number=right_number)
    joined_df = join(
        left, right.withColumn(_MATCHED, F.lit(True)), [key, *more_keys, _SALT], how
    )
    if hot_right:
        # Drop unmatched replicas: a replicated left row may match under only some of its salts.
        joined_df = joined_df.where(F.col(_MATCHED) | ~hot_right.matches())
    return joined_df.drop(_SALT, _MATCHED)


def _join_key_hash(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    """Hash the join keys, cast to a common type so equal keys hash identically on both sides."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return F.xxhash64(
        *(F.col(key).cast(field.dataType) for key, field in zip(keys, common_schema))
    )


def _apply_bloom_filter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop most unmatched rows without shuffling ``df``. Matching rows are never dropped.

    Each lookup key sets one bit in a bitmap of bounded size, which can be broadcast regardless of
    key cardinality. The false positive rate is 14% at ten million keys.
    """
    key_hash = _join_key_hash(df, lookup_df, key)
    word_index = F.pmod(F.shiftright(key_hash, 6), _BLOOM_FILTER_WORDS)
    bit_index = F.pmod(key_hash, 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (F.col("_word") == word_index) & (F.getbit("_bits", bit_index) == 1)
    return df.join(F.broadcast(bitmap_df), is_set, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    null_safe: bool = False,
    more_keys: Sequence[str] = (),
) -> DataFrame:
    """Join a large DataFrame to a much smaller lookup table, shuffling as few rows as possible.

    The lookup table is materialized, sized and broadcast if it fits. Otherwise this falls back to
    ``salted_join``, with a Bloom filter applied before the shuffle for inner and semi joins.
    """
    join = null_safe_join if null_safe else DataFrame.join
    if is_small(df):
        return join(df, lookup_df, [key, *more_keys], how)
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return join(df, F.broadcast(lookup_df), [key, *more_keys], how)
    hot_keys = find_hot_keys(df, key)
    if how in ("inner", "left_semi"):
        df = _apply_bloom_filter(df, lookup_df, key)
    return salted_join(
        df,
        lookup_df,
        key,
        how,
        hot_left=hot_keys,
        more_keys=more_keys,
        null_safe=null_safe,
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``, preserving column order."""
    distinct_keys_df = keys_df.select(key).distinct()
    return lookup_join(df, distinct_keys_df, key, "left_semi", null_safe).select(
        df.columns
    )


def with_group_values(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add columns from a table with one row per composite key, using a null-safe left join."""
    # Detect hot groups by their hash, since a hot key must be a scalar value.
    key_cols = _join_key_hash(df, groups_df, *keys).alias("_hash"), F.struct(
        *keys
    ).alias("_group")
    value_cols = [name for name in groups_df.columns if name not in keys]
    join_inputs = df.select("*", *key_cols), groups_df.select(*key_cols, *value_cols)
    return lookup_join(*join_inputs, "_hash", more_keys=["_group"]).drop(
        "_hash", "_group"
    )
