"""Skew-tolerant running aggregates, lagged values, ranks and as-of joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    first,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gridlake.operators.hot_groups import sort_into_slices, split_hot_groups
from gridlake.operators.joins import null_safe_join
from gridlake.operators.partitioning import get_shuffle_partitions
from gridlake.operators.union import union_all

Aggregate = Callable[..., Column]

# Order-dependent aggregates, mapped to equivalents that take an explicit row number.
_BY_ROW_NUMBER = {first: min_by, last: max_by}
_ASSOCIATIVE_AGGREGATES = (F.sum, F.min, F.max, *_BY_ROW_NUMBER)


class Running(NamedTuple):
    """A cumulative aggregate of `value` within a group, ignoring nulls."""

    function: Aggregate
    value: Column
    includes_row: bool

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate as an expression over an ordered window."""
        options = {"ignorenulls": True} if self.function in _BY_ROW_NUMBER else {}
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_row else -1
        )
        return self.function(self.value, **options).over(frame)

    def of_slice(self) -> Column:
        """Return the aggregate over an entire slice, ordered by `_row`."""
        if ordered_agg := _BY_ROW_NUMBER.get(self.function):
            return ordered_agg(self.value, when(self.value.isNotNull(), col("_row")))
        return self.function(self.value)


def running_inclusive(function: Aggregate, value: Column | str) -> Running:
    """Build a running `F.sum`, `F.min`, `F.max`, `F.first` or `F.last`, including the current row."""
    if function not in _ASSOCIATIVE_AGGREGATES:
        raise ValueError(
            f"{function.__name__} cannot be carried from one slice to the next"
        )
    return Running(
        function, col(value) if isinstance(value, str) else value, includes_row=True
    )


def running_exclusive(function: Aggregate, value: Column | str) -> Running:
    """Like `running_inclusive`, but excluding the current row. Null for a group's first row."""
    return running_inclusive(function, value)._replace(includes_row=False)


def row_number() -> Running:
    """Build a running aggregate for the 1-based row number within a group."""
    return running_inclusive(F.sum, lit(1))


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    *steps: Mapping[str, Running],
    bound: int | None = None,
) -> DataFrame:
    """Add running aggregates within each group, sorted by `order`, which must have no ties.

    Each step maps new column names to aggregates and may use the columns of earlier steps.
    Regular groups use a window; hot groups are split into slices, each seeded with the aggregate
    of the preceding slices.
    """
    regular_df, hot_df = split_hot_groups(df, by, bound)
    window = Window.partitionBy(*by).orderBy(*order)
    for step in steps:
        regular_df = _with_window_aggregates(regular_df, step, window)
    if hot_df is None:
        return regular_df
    hot_df = sort_into_slices(hot_df, by, order)
    for step in steps:
        hot_df = _with_aggregates_across_slices(hot_df, by, step)
    return regular_df.unionByName(hot_df.drop("_slice", "_row"))


def _with_window_aggregates(
    df: DataFrame, step: Mapping[str, Running], window: WindowSpec
) -> DataFrame:
    return df.withColumns({name: agg.over(window) for name, agg in step.items()})


def _with_aggregates_across_slices(
    df: DataFrame, by: Sequence[str], step: Mapping[str, Running]
) -> DataFrame:
    """Add running aggregates per slice. Associativity lets one seed row summarise earlier slices."""
    inputs = df.withColumns({name: agg.value for name, agg in step.items()})
    aggregates = {name: agg._replace(value=col(name)) for name, agg in step.items()}
    slice_summaries = inputs.groupBy(*by, "_slice").agg(
        *(agg.of_slice().alias(name) for name, agg in aggregates.items())
    )
    prefix_aggs = {
        name: running_exclusive(agg.function, name) for name, agg in aggregates.items()
    }
    seed_rows = _with_window_aggregates(
        slice_summaries, prefix_aggs, Window.partitionBy(*by).orderBy("_slice")
    )
    seeded_df = union_all([inputs, seed_rows.withColumn("_row", lit(-1))])
    partitioned_df = seeded_df.repartitionById(get_shuffle_partitions(df), "_slice")
    slice_window = Window.partitionBy(*by, "_slice").orderBy("_row")
    return _with_window_aggregates(partitioned_df, aggregates, slice_window).filter(
        "_row >= 0"
    )


def compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], value_col: str, order: Column
) -> DataFrame:
    """Return each group's distinct values with their `count` and cumulative count (`reached`)."""
    counts = df.groupBy(*by, value_col).count()
    return with_running_aggregates(
        counts, by, [order], {"reached": running_inclusive(F.sum, "count")}
    )


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    rank_col: str,
    descending: bool = False,
    bound: int | None = None,
) -> DataFrame:
    """Add `rank_col`, each row's rank by `value_col` within its group, with gaps after ties."""
    order = desc(value_col) if descending else asc(value_col)
    regular_df, hot_df = split_hot_groups(df, by, bound)
    rank = F.rank().over(Window.partitionBy(*by).orderBy(order))
    regular_df = regular_df.withColumn(rank_col, rank.cast("bigint"))
    if hot_df is None:
        return regular_df
    ranks = compute_cumulative_counts(hot_df, by, value_col, order).select(
        *by, value_col, (col("reached") - col("count") + 1).alias(rank_col)
    )
    return regular_df.unionByName(
        null_safe_join(hot_df, ranks, "inner", [*by, value_col])
    )


def as_of(
    events: DataFrame,
    states: DataFrame,
    by: Sequence[str],
    event_time: str,
    state_time: str,
    bound: int | None = None,
) -> DataFrame:
    """Join each event to its group's latest state at or before the event time, or nulls if none.

    Both sides are unioned into one timeline, so the join costs a sort and never fans out. States
    must be unique by group and time, and share only the `by` columns with the events.
    """
    state = struct(*(name for name in states.columns if name not in by))
    timeline = union_all(
        [
            events.withColumn("_at", col(event_time)),
            states.select(*by, col(state_time).alias("_at"), state.alias("_state")),
        ]
    )
    tiebreakers = [name for name in events.columns if name not in (*by, event_time)]
    order = ["_at", isnull("_state"), *tiebreakers]
    joined = with_running_aggregates(
        timeline, by, order, {"_held": running_inclusive(last, "_state")}, bound=bound
    )
    return joined.filter("_state IS NULL").select(*events.columns, "_held.*")
