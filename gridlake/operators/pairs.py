"""Self-joins within groups, for inherently pairwise computations."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gridlake.operators.joins import null_safe_join
from gridlake.operators.partitioning import get_max_group_rows
from gridlake.storage.scratch import staged


def pair_within_groups(df: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """Return `by` and each pair of a group's rows as structs `a` and `b`, with a's `id_col` lower.

    A regular group uses a single join key. A large group is hashed into buckets, sized so that one
    task can handle each pair of buckets, which distributes the group's work across the cluster.
    """
    df = staged(df)
    group_sizes = (
        df.groupBy(*by).agg(count("*").alias("_members")).filter("_members > 1")
    )
    num_buckets = ceil(col("_members") / isqrt(get_max_group_rows(df)))
    members = null_safe_join(df, group_sizes, "inner", by).select(
        *by,
        pmod(xxhash64(id_col), num_buckets).alias("_own_band"),
        explode(sequence(lit(0), num_buckets - 1)).alias("_other_band"),
        struct(*(name for name in df.columns if name not in by)),
    )
    left = members.toDF(*by, "_band_a", "_band_b", "a")
    right = members.toDF(*by, "_band_b", "_band_a", "b")
    # A broadcast join would leave all of a group's bucket pairs in the task that read the group.
    pairs = null_safe_join(
        left, right.hint("merge"), "inner", [*by, "_band_a", "_band_b"]
    )
    return pairs.filter(col("a")[id_col] < col("b")[id_col]).select(*by, "a", "b")
