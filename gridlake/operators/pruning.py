"""Pushdown predicates built from a set of keys, since a join is not pushed down to the scan."""

from __future__ import annotations

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Limits on the distinct keys collected to the driver and on the ranges used to cover them.
_MAX_IN_LIST_KEYS = 10_000
_MAX_RANGES = 32


def build_pruning_predicate(keys: DataFrame, key_col: str) -> Column:
    """Build a predicate on the integer or string column `key_col` matching all its values in `keys`.

    Parquet skips row groups and pages that cannot match. False positives are possible, so an exact
    join must follow. A very large key set falls back to a single min/max range.
    """
    column = col(key_col)
    distinct_keys = [
        key
        for (key,) in keys.select(key_col)
        .distinct()
        .limit(_MAX_IN_LIST_KEYS + 1)
        .collect()
    ]
    if len(distinct_keys) > _MAX_IN_LIST_KEYS:
        return (
            column.between(*keys.agg(F.min(key_col), F.max(key_col)).first())
            | column.isNull()
        )
    values = sorted(key for key in distinct_keys if key is not None)
    is_integer_key = values and isinstance(values[0], int)
    predicate = (
        _build_range_predicate(key_col, values)
        if is_integer_key
        else column.isin(values)
    )
    return predicate | column.isNull() if None in distinct_keys else predicate


def _build_range_predicate(key_col: str, ids: list[int]) -> Column:
    """Cover the ascending `ids` with BETWEEN ranges, splitting at the widest gaps."""
    gaps = (gap for gap in pairwise(ids) if gap[1] - gap[0] > 1)
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [ids[0], *(bound for gap in widest_gaps for bound in gap), ids[-1]]
    ranges = (
        f"`{key_col}` BETWEEN {low} AND {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(ranges))
