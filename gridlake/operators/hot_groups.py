"""Detect skewed (hot) groups that are too large for one task and split them into sorted slices.

A window function processes each group in a single task. That is optimal for most groups but becomes
a bottleneck when one holds a large share of the table, so group sizes are checked before applying a
window. Operators accept `bound`, a known upper bound on rows per group. If it is missing or exceeds
the limit, they count the rows in each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from gridlake.operators.joins import broadcast_if_small, null_safe_join
from gridlake.operators.partitioning import (
    get_max_group_rows,
    get_shuffle_partitions,
    get_repartition_args,
)
from gridlake.storage.scratch import staged


def get_max_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the row count of the largest group. Triggers a scan of `group_cols`."""
    largest_group = df.groupBy(*group_cols).count().orderBy(desc("count")).first()
    return largest_group["count"] if largest_group else 0


def gathered(
    df: DataFrame, group_cols: Sequence[str], bound: int, row_count: int = 0
) -> DataFrame:
    """Repartition by `group_cols` so later steps on the same or finer groups share one shuffle.

    If a group may be hot, `df` is returned unchanged and each later step reduces it before shuffling.
    The partition count scales with `row_count` to keep memory per task bounded.
    """
    if bound > get_max_group_rows(df):
        return df
    return df.repartition(*get_repartition_args(df, row_count), *group_cols)


def split_hot_groups(
    df: DataFrame, group_cols: Sequence[str], bound: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups within the size limit and hot groups (None if there are none)."""
    max_group_rows = get_max_group_rows(df)
    if bound is not None and bound <= max_group_rows:
        return df, None
    df = staged(df)
    hot_keys_df = (
        df.groupBy(*group_cols)
        .count()
        .filter(col("count") > max_group_rows)
        .drop("count")
    )
    hot_key_count = hot_keys_df.count()
    if not hot_key_count:
        return df, None
    if not group_cols:
        return df.filter("false"), df
    hot_keys_df = broadcast_if_small(staged(hot_keys_df), hot_key_count)
    return null_safe_join(df, hot_keys_df, "left_anti"), null_safe_join(
        df, hot_keys_df, "left_semi"
    )


def sort_into_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Sort globally, adding a partition id `_slice` and row id `_row` that increase in sort order.

    The result is materialized because recomputing it after executor loss could change the
    partition boundaries.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df), *group_cols, *order_cols
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return staged(
        partitioned_df.sortWithinPartitions(*group_cols, *order_cols).withColumns(
            position_cols
        )
    )
