"""Compare approximate aggregations and samples with exact results."""

from __future__ import annotations

import pytest

from gridlake.analytics.circuits import approx_lap_percentiles, lap_preview_sample
from gridlake.entities import LAP_KEY
from gridlake.quality.feeds import approx_feed_cardinality
from gridlake.sources.feeds import open_feeds
from tests.compare import query_with_definitions, values


@pytest.fixture(params=["large_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    laps = query_with_definitions(
        "SELECT circuit_key, year, lap_duration FROM race_laps", tables
    ).fillna(-1)
    groups = laps.groupby(["circuit_key", "year"]).lap_duration
    actual = values(approx_lap_percentiles(spark, tables).fillna(-1))
    assert len(actual) == groups.ngroups
    for circuit, year, count, *estimates in actual:
        durations = groups.get_group((circuit, year))
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates):
            assert (durations == estimate).any()
            assert (durations < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (durations <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact = query_with_definitions(
        "SELECT * FROM exact_feed_cardinality", tables
    ).fillna(-1)
    approx = values(approx_feed_cardinality(spark, tables).fillna(-1))
    for approx_row, exact_row in zip(
        approx, sorted(exact.itertuples(index=False)), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_sample_has_expected_size_and_distribution_per_circuit(spark, tables):
    laps = query_with_definitions(
        "SELECT * FROM race_laps WHERE circuit_key IS NOT NULL", tables
    )
    sample = lap_preview_sample(spark, tables).toArrow().to_pandas()
    matched = sample.merge(
        laps, on=[*LAP_KEY, "circuit_key", "lap_duration"], validate="one_to_one"
    )
    assert len(matched) == len(sample)
    for circuit, population in laps.groupby("circuit_key"):
        circuit_sample = sample[sample.circuit_key == circuit]
        assert len(circuit_sample) == min(200, len(population))
        assert set(circuit_sample.population) == {len(population)}
        for column in ("session_key", "lap_number"):
            population_freq, sample_freq = (
                pdf[column].value_counts() / len(pdf)
                for pdf in (population, circuit_sample)
            )
            assert (
                population_freq.sub(sample_freq, fill_value=0)
                .sort_index()
                .cumsum()
                .abs()
                .max()
                < 0.2
            )


def test_sample_depends_on_seed_but_not_duplicates_or_partitioning(spark, odd_tables):
    feeds = open_feeds(spark, odd_tables)

    def duplicate_and_repartition(entity):
        return feeds(entity).union(feeds(entity)).repartition(3)

    sample = values(lap_preview_sample(spark, feeds, 20, seed=1))
    assert (
        values(lap_preview_sample(spark, duplicate_and_repartition, 20, seed=1))
        == sample
    )
    assert values(lap_preview_sample(spark, feeds, 20, seed=2)) != sample
