"""Skew-tolerant joins that broadcast only tables known to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from gridlake.operators.partitioning import get_max_group_rows, get_shuffle_partitions
from gridlake.storage.scratch import staged

BROADCAST_ROWS_SETTING = "spark.gridlake.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(rows: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` narrow rows (a few ids and numbers) fit the broadcast limit."""
    limit = rows.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return row_count <= int(limit)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise return it unchanged."""
    return broadcast(rows) if fits_broadcast(rows, row_count) else rows


def null_safe_join(
    rows: DataFrame, other: DataFrame, how: str, on: Sequence[str] = ()
) -> DataFrame:
    """Join on the columns `on` (default: all columns of `other`) using null-safe equality.

    Use this join when a key may be skewed. Adaptive query execution (AQE) splits a hot key across
    tasks only if both sides come directly from a shuffle and no later step relies on the output
    partitioning. A plain join to a deduplicated or aggregated table reuses that table's shuffle
    and so cannot be split. Null-safe keys hash differently, which satisfies both conditions.
    """
    aliases = {name: f"_match_{name}" for name in on or other.columns}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def enriched(rows: DataFrame, dimension: DataFrame, *on: str) -> DataFrame:
    """Left join `dimension` using `null_safe_join`. Its columns are null for unmatched rows."""
    return null_safe_join(rows, dimension, "left", on)


def join_raw(
    records: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    max_lookup_rows: int,
) -> DataFrame:
    """Join records that are not yet deduplicated to a narrow lookup of at most `max_lookup_rows`.

    A small lookup table is broadcast. Otherwise records are counted per key and hot keys are
    salted: duplicates compress so well that AQE, which detects skew by byte size, misses them.
    Null keys never match.
    """
    if fits_broadcast(lookup, max_lookup_rows):
        return records.join(broadcast(lookup), list(on), how)
    hot_keys = staged(
        records.groupBy(*on).count().filter(col("count") > get_max_group_rows(records))
    )
    salt_counts = hot_keys.select(
        *on, lit(get_shuffle_partitions(records)).alias("_salt")
    )
    salt_counts = broadcast_if_small(salt_counts, hot_keys.count())

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return enriched(rows, salt_counts, *on).withColumn("_salt", salt)

    num_salts = coalesce("_salt", lit(1))
    salted = add_salt(records, spark_partition_id() % num_salts)
    replicated = add_salt(
        lookup.dropna(subset=list(on)), explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated, how, [*on, "_salt"]).drop("_salt")


class KeyFilter:
    """Filter large tables by a set of keys. Null keys never match.

    Args:
        keys: the keys to filter by. May contain duplicates.
        bound: an upper bound on the row count of `keys`. If omitted or above the broadcast limit,
            the keys are deduplicated, staged and counted.
    """

    def __init__(self, keys: DataFrame, bound: int | None = None):
        if bound is None or not fits_broadcast(keys, bound):
            keys = staged(keys.dropna().distinct())
            bound = keys.count()
        self.keys = keys
        self.is_short = fits_broadcast(keys, bound)
        self._bound = bound

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the key set (semi join)."""
        return join_raw(rows, self.keys, self.keys.columns, "left_semi", self._bound)

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the key set (anti join)."""
        return join_raw(rows, self.keys, self.keys.columns, "left_anti", self._bound)
