"""Top-N rows per group and deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number, xxhash64

from gridlake.operators.partitioning import get_shuffle_partitions

# The largest per-group limit that Spark applies within each task before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top `limit` rows of each group, with their rank in `rank_col`.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles only a
    few rows per task. Limits too large for that optimisation are first applied to salted subgroups.
    With `with_ties`, tied rows share a rank and are all kept.
    """
    rank_expr = F.rank() if with_ties else row_number()

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = rank_expr.over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= limit)

    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = take_top_n(
            df, *by, pmod(xxhash64(*df.columns), get_shuffle_partitions(df))
        )
    return take_top_n(df, *by)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row that sorts first by `order`."""
    return top_per_group(df, key, order, 1, "_version").drop("_version")
