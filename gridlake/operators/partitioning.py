"""Helpers for sizing partition counts to the data volume and the cluster."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame

GROUP_ROWS_SETTING = "spark.gridlake.maxGroupRows"
DEFAULT_GROUP_ROWS = 1_000_000

# In iterative jobs, a task with fewer narrow rows than this takes longer to schedule than to run.
_ROWS_PER_TASK = 200_000

# A task needs about 100 MB of memory to sort or hash this many records.
_ROWS_IN_MEMORY = 500_000


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism (the number of concurrent tasks)."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame, key: Column) -> DataFrame:
    """Repartition a scan by `key` if it has fewer splits than cores, before costly per-row work.

    A scan that already has enough partitions is not shuffled.
    """
    parallelism = get_parallelism(df)
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def get_repartition_args(df: DataFrame, row_count: int) -> list[int]:
    """Return `[num_partitions]` for a shuffle of `row_count` rows, or `[]` to let Spark choose.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count, so the number of rows per task would otherwise grow with the table.
    """
    task_waves = ceil(row_count / _ROWS_IN_MEMORY / get_parallelism(df))
    return [task_waves * get_parallelism(df)] if task_waves > 1 else []


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to the partition count needed for `row_count` rows, avoiding undersized tasks."""
    return df.coalesce(max(1, ceil(row_count / _ROWS_PER_TASK)))
