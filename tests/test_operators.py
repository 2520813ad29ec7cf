"""Test the generic operators against plain Python reference results on skewed data."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    desc,
    first,
    last,
    lit,
    sort_array,
    spark_partition_id,
)

from gridlake.operators.components import find_connected_components
from gridlake.operators.fixed_point import ConvergenceError, solve_fixed_point
from gridlake.operators.hot_groups import sort_into_slices, split_hot_groups
from gridlake.operators.joins import KeyFilter, enriched
from gridlake.operators.kmeans import kmeans
from gridlake.operators.latest import top_per_group
from gridlake.operators.ordered import (
    as_of,
    running_exclusive,
    with_rank,
    row_number,
    with_running_aggregates,
    running_inclusive,
)
from gridlake.operators.pairs import pair_within_groups
from gridlake.storage.literals import create_local_dataframe
from tests.compare import values

_rng = Random(3)
ROWS = [
    (team, step, _rng.choice([None, 1, 2, 2, 5, 9]))
    for step, team in enumerate(
        _rng.sample(["hot"] * 40 + [None] * 9 + ["a"] * 4 + ["b"], 54)
    )
]


@pytest.fixture
def rows(spark):
    return create_local_dataframe(
        spark, ROWS, "team string, step int, value int"
    ).repartition(3)


def non_null_values(team, last_step=len(ROWS)):
    return [
        row[2]
        for row in ROWS
        if row[0] == team and row[1] <= last_step and row[2] is not None
    ]


def test_running_aggregates(rows, at_any_size):
    aggregates = {
        "place": row_number(),
        "total": running_inclusive(F.sum, "value"),
        "first": running_inclusive(first, "value"),
        "lowest": running_exclusive(F.min, "value"),
        "previous": running_exclusive(last, "value"),
    }
    actual_df = with_running_aggregates(
        rows,
        ["team"],
        ["step"],
        aggregates,
        {"highest": running_inclusive(F.max, "previous")},
    )
    expected = []
    for team, step, _ in ROWS:
        running_values = non_null_values(team, step)
        prior_values = non_null_values(team, step - 1)
        row_num = sum(row[0] == team for row in ROWS[: step + 1])
        inclusive = (
            (sum(running_values), running_values[0]) if running_values else (None, None)
        )
        exclusive = (
            (min(prior_values), prior_values[-1], max(prior_values))
            if prior_values
            else (None,) * 3
        )
        expected.append((step, row_num, *inclusive, *exclusive))
    assert values(actual_df, "step", *aggregates, "highest") == expected


def test_running_aggregates_without_partition_keys(rows, at_any_size):
    numbered_df = with_running_aggregates(
        rows, [], [desc("step")], {"place": row_number()}
    )
    assert values(numbered_df, "step", "place") == [
        (step, len(ROWS) - step) for _, step, _ in ROWS
    ]


def test_unsupported_running_aggregate_raises(spark):
    with pytest.raises(ValueError, match="avg"):
        running_inclusive(avg, "value")


def test_hot_group_is_distributed_across_all_slices(rows, as_if_huge):
    regular_df, hot_df = split_hot_groups(rows, ["team"], bound=None)
    assert set(values(regular_df, "team")) == {("a",), ("b",)}
    slice_sizes = values(
        sort_into_slices(hot_df, ["team"], ["step"]).groupBy("_slice").count(), "count"
    )
    assert len(slice_sizes) == 5 and max(slice_sizes)[0] <= 12


def test_equal_values_share_a_rank(rows, at_any_size):
    ranked_df = with_rank(
        rows.dropna(subset="value"), ["team"], "value", "rank", descending=True
    )
    assert values(ranked_df, "step", "rank") == [
        (step, 1 + sum(other > value for other in non_null_values(team)))
        for team, step, value in ROWS
        if value is not None
    ]


def test_as_of_join_matches_latest_state_at_or_before_each_event(rows, at_any_size):
    states_df = rows.filter("value = 2").select("team", col("step").alias("since"))
    joined_df = as_of(rows.drop("value"), states_df, ["team"], "step", "since")
    assert values(joined_df, "step", "since") == [
        (
            step,
            max((i for i in range(step + 1) if ROWS[i] == (team, i, 2)), default=None),
        )
        for team, step, _ in ROWS
    ]


@pytest.mark.parametrize("early_limit", [1000, 1])
def test_top_rows_per_group(rows, configure, early_limit):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": early_limit})
    top_df = top_per_group(
        rows.dropna(subset="value"), ["team"], ["value"], 3, "rank", with_ties=True
    )
    assert values(top_df, "step") == [
        (step,)
        for team, step, value in ROWS
        if value is not None
        and sum(other < value for other in non_null_values(team)) < 3
    ]


def test_each_pair_within_group_is_generated_once(rows, at_any_size):
    pairs_df = pair_within_groups(rows, ["team"], "step").selectExpr(
        "a.step AS low", "b.step AS high"
    )
    assert values(pairs_df) == [
        (a[1], b[1]) for a, b in combinations(ROWS, 2) if a[0] == b[0]
    ]


def test_key_filter_does_not_duplicate_rows(rows, at_any_size):
    key_filter = KeyFilter(rows.filter("team IS NULL OR team != 'hot'").select("team"))
    expected = [(step,) for team, step, _ in ROWS if team in ("a", "b")]
    assert values(key_filter.keep(rows), "step") == expected
    assert key_filter.drop(rows).count() == len(ROWS) - len(expected)


def test_large_key_filter_uses_shuffle_join_with_salted_hot_key(
    spark, as_if_huge, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    key_filter = KeyFilter(spark.range(10))
    skewed_df = spark.range(0, 4000, numPartitions=20).select(
        lit(7).cast("bigint").alias("id")
    )
    partition_sizes = values(
        key_filter.keep(skewed_df).groupBy(spark_partition_id()).count(), "count"
    )
    assert not key_filter.is_short
    assert sum(size for (size,) in partition_sizes) == 4000 and len(partition_sizes) > 1


def test_enrichment_join_is_null_safe_and_keeps_unmatched_rows(
    spark, rows, at_any_size
):
    lookup_df = create_local_dataframe(
        spark, [(None, "nobody"), ("a", "A")], "team string, name string"
    )
    enriched_df = enriched(rows, lookup_df, "team")
    assert values(enriched_df, "step", "name") == [
        (step, {None: "nobody", "a": "A"}.get(team)) for team, step, _ in ROWS
    ]


def test_connected_components_of_long_chain_star_and_self_loop(
    spark, at_any_size, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 6})
    chain = Random(5).sample(range(-30, 30), 60)
    star = [2**40, *range(100, 120)]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), (500, 500)]
    labels_df = find_connected_components(
        create_local_dataframe(spark, edges, "one bigint, other bigint")
    )
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [sorted(chain), sorted(star)]


def test_fixed_point_converges_within_tolerance_or_raises(spark):
    def step(state_df):
        proposal = cos("value") / col("id")
        return state_df.withColumns(
            {"proposal": proposal, "error": F.abs(proposal - col("value"))}
        )

    initial_df = spark.range(1, 4).withColumn("value", lit(0.0))
    for divisor, value in values(solve_fixed_point(initial_df, step, tolerance=1e-6)):
        assert value == pytest.approx(np.cos(value) / divisor, abs=1e-6)
    with pytest.raises(ConvergenceError):
        solve_fixed_point(initial_df, step, tolerance=1e-6, max_passes=2)


@pytest.mark.parametrize(
    "groups",
    [[[0.0, 1.0], [10.0, 11.0], [50.0, 51.0]], [[1.0, 1.0], [2.0]]],
    ids=["many", "few"],
)
def test_kmeans_reseeds_empty_clusters_while_distinct_points_remain(spark, groups):
    points_df = create_local_dataframe(
        spark, [(x,) for group in groups for x in group], "x double"
    )
    clustered_df = kmeans(points_df, ["x"], [[0.0], [0.0], [0.0]], 3, misplaced_share=0)
    clusters = (
        clustered_df.groupBy("cluster").agg(sort_array(collect_list("x"))).collect()
    )
    assert sorted(points for _, points in clusters) == groups
