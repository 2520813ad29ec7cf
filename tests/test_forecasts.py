"""Evaluate forecasts and lap time imputation on held-out laps and races."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from gridlake.entities import (
    CAR_KEY,
    LAP_KEY,
    LAPS,
    PIT_STOPS,
    POSITIONS,
    SECTOR_COLUMNS,
)
from gridlake.learning.forecasts import (
    lap_time_forecast,
    pit_stop_forecast,
    podium_forecast,
)
from gridlake.learning.missing_laps import untimed_lap_estimates
from gridlake.sources.feeds import open_feeds
from tests.compare import query_with_definitions, values
from tests.samples import (
    race_time_iso,
    make_lap,
    make_position,
    session,
    stop,
    write_feeds,
)

CASES = {
    lap_time_forecast: """
        SELECT lap.session_key, lap.driver_number, lap.lap_number,
               previous.lap_duration AS previous_seconds, lap.lap_duration AS actual_seconds
        FROM race_laps AS lap
        JOIN race_laps AS previous USING (session_key, driver_number)
        WHERE lap.year = 2025 AND previous.lap_number = lap.lap_number - 1""",
    pit_stop_forecast: """
        SELECT session_key, driver_number, lap.lap_number,
               lap.lap_number - coalesce(
                   max(stop.lap_number) FILTER (stop.lap_number < lap.lap_number), 0
               ) AS laps_since_stop,
               count(*) FILTER (stop.lap_number = lap.lap_number) > 0 AS pitted
        FROM race_laps AS lap
        LEFT JOIN silver_pit_stops AS stop USING (session_key, driver_number)
        WHERE year = 2025
        GROUP BY 1, 2, 3""",
    podium_forecast: """
        SELECT session_key, driver_number, arg_min(position, date) AS start_position,
               arg_max(position, date) <= 3 AS on_podium
        FROM silver_positions
        JOIN race_sessions USING (session_key)
        WHERE year = 2025
        GROUP BY ALL""",
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def transform_feeds(feeds, transforms):
    """Return a feed reader that applies each entity's transform, if it has one."""
    return lambda entity: transforms.get(entity, lambda df: df)(feeds(entity))


def update_where(condition, **columns):
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in columns.items()
    }
    return lambda df: df.withColumns(updates)


def lap_sample_filter(num_buckets):
    return pmod(xxhash64(*LAP_KEY), num_buckets) == 0


@pytest.mark.parametrize("forecast", CASES)
def test_forecast_returns_one_valid_prediction_per_case(spark, odd_tables, forecast):
    actual = values(forecast(spark, odd_tables))
    expected = sorted(
        query_with_definitions(CASES[forecast], odd_tables).itertuples(index=False)
    )
    assert expected and [row[:-1] for row in actual] == expected
    upper_bound = 1000 if forecast is lap_time_forecast else 1
    assert all(0 < row[-1] <= upper_bound for row in actual)


@pytest.fixture(params=["medium_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_lap_time_forecast_beats_previous_lap_baseline(spark, tables):
    laps = to_pandas(lap_time_forecast(spark, tables))
    mae = (laps.predicted_seconds - laps.actual_seconds).abs().mean()
    assert mae <= 0.9 * (laps.previous_seconds - laps.actual_seconds).abs().mean()


def test_pit_stop_forecast_meets_auc_threshold(spark, tables):
    laps = to_pandas(pit_stop_forecast(spark, tables))
    num_positive = laps.pitted.sum()
    num_negative = (~laps.pitted).sum()
    u_statistic = (
        laps.pit_probability.rank()[laps.pitted].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * num_negative) >= 0.68


def test_podium_forecast_brier_score_beats_base_rate(spark, tables):
    predictions = to_pandas(podium_forecast(spark, tables))
    base_rate = predictions.on_podium.mean()
    assert (
        (predictions.podium_probability - predictions.on_podium) ** 2
    ).mean() <= 0.85 * base_rate * (1 - base_rate)


def test_lap_forecasts_have_no_leakage_from_current_or_future_laps(
    spark, medium_tables
):
    races = query_with_definitions(
        "SELECT session_key FROM race_sessions WHERE year = 2025", medium_tables
    )
    is_future = col("session_key").isin(races.session_key.tolist()) & (
        col("lap_number") >= 10
    )
    feeds = open_feeds(spark, medium_tables)
    transforms = {
        LAPS: update_where(is_future, lap_duration=col("lap_duration") / 2),
        PIT_STOPS: lambda df: df.where(~is_future),
    }
    for forecast in (lap_time_forecast, pit_stop_forecast):
        original_df, perturbed_df = (
            forecast(spark, source)
            .where("lap_number <= 10")
            .drop("actual_seconds", "pitted")
            for source in (feeds, transform_feeds(feeds, transforms))
        )
        assert values(original_df) == values(perturbed_df)


def test_podium_forecast_has_no_leakage_from_race_result(spark, medium_tables):
    feeds = open_feeds(spark, medium_tables)
    original_df = podium_forecast(spark, feeds)
    is_last_race = (
        col("session_key") == original_df.agg(F.max("session_key")).first()[0]
    )
    winner_overrides = {"position": lit(1), "date": lit("2030-01-01T00:00:00Z")}
    transforms = {
        POSITIONS: lambda df: df.union(
            df.where(is_last_race).withColumns(winner_overrides)
        )
    }
    perturbed_df = podium_forecast(spark, transform_feeds(feeds, transforms)).where(
        is_last_race
    )
    assert set(values(perturbed_df, "on_podium")) == {(True,)}
    assert values(perturbed_df.drop("on_podium")) == values(
        original_df.where(is_last_race).drop("on_podium")
    )


def test_forecasts_fall_back_to_baselines_without_prior_seasons(spark, tmp_path):
    laps = [make_lap(1, 44, 1, 95.0), make_lap(1, 44, 2, 90.0)]
    tables = write_feeds(
        tmp_path, sessions=[session(1)], laps=laps, positions=[make_position(1, 44, 1)]
    )
    assert values(lap_time_forecast(spark, tables), "predicted_seconds") == [(95.0,)]
    assert values(pit_stop_forecast(spark, tables), "pit_probability") == [
        (0.5,),
        (0.5,),
    ]
    assert values(podium_forecast(spark, tables), "podium_probability") == [(0.5,)]


def test_very_slow_laps_are_not_clipped_in_training(spark, tmp_path):
    duration_by_lap = {1: 90.0, 2: 2700.0}
    laps = [
        make_lap(key, 44, *lap_args)
        for key in (1, 2)
        for lap_args in duration_by_lap.items()
    ]
    tables = write_feeds(
        tmp_path, sessions=[session(1, year=2024), session(2)], laps=laps
    )
    ((predicted,),) = values(lap_time_forecast(spark, tables), "predicted_seconds")
    assert predicted == pytest.approx(2700, rel=0.001)


@pytest.mark.parametrize(
    "also_hidden, typical_error", [((), 0.002), (("date_start", *SECTOR_COLUMNS), 0.5)]
)
def test_masked_lap_times_are_imputed_within_tolerance(
    spark, medium_tables, also_hidden, typical_error
):
    mask_laps = update_where(
        lap_sample_filter(50), **dict.fromkeys(("lap_duration", *also_hidden))
    )
    feeds = transform_feeds(open_feeds(spark, medium_tables), {LAPS: mask_laps})
    laps = to_pandas(untimed_lap_estimates(spark, feeds))
    laps = laps.merge(
        query_with_definitions("SELECT * FROM race_laps", medium_tables),
        on=LAP_KEY,
        validate="one_to_one",
    )
    errors = (laps.estimated_seconds - laps.lap_duration).abs()
    assert len(laps) > 300 and errors.notna().all()
    assert errors.median() < typical_error and errors.quantile(0.9) < 3


def test_missing_laps_use_best_available_imputation_method(
    spark, tmp_path, at_any_size
):
    laps = [
        make_lap(1, 44, 1, None, date_start=race_time_iso(0)),
        make_lap(1, 44, 2, 90.0, date_start=race_time_iso(95)),
        make_lap(1, 44, 3, -1.0, **dict.fromkeys(SECTOR_COLUMNS, 31.0)),
        make_lap(1, 44, 6, 92.0),
        make_lap(1, 7, 1, 99.0),
        *(make_lap(1, 7, lap_number, 90.0) for lap_number in (2, 3, 4)),
    ]
    stops = [stop(1, 44, 3, 20.0)]
    tables = write_feeds(tmp_path, sessions=[session(1)], laps=laps, pit_stops=stops)
    estimates_df = untimed_lap_estimates(spark, tables)
    assert values(estimates_df, "lap_number", "method", "estimated_seconds") == [
        (1, "clock", 95.0),
        (3, "sectors", 93.0),
        (4, "field", 110.0),
        (5, "own_pace", 91.0),
    ]
    totals = values(
        estimates_df, *CAR_KEY, "timed_race_seconds", "complete_race_seconds"
    )
    assert set(totals) == {(1, 44, 182.0, 571.0)}


def test_race_time_includes_all_imputed_laps_in_long_gap(spark, tmp_path):
    laps = [make_lap(1, 44, 1, 90.0), make_lap(1, 44, 10_003, 90.0)]
    estimates_df = untimed_lap_estimates(
        spark, write_feeds(tmp_path, sessions=[session(1)], laps=laps)
    )
    actual = values(estimates_df, "lap_number", "complete_race_seconds")
    assert actual == [(lap_number, 900_270.0) for lap_number in range(2, 10_003)]


def test_estimates_cover_exactly_the_missing_laps(spark, odd_tables, empty_tables):
    missing_laps = query_with_definitions(
        """SELECT session_key, driver_number, unnest(generate_series(1, max(lap_number)))
           FROM raw_laps JOIN race_sessions USING (session_key)
           WHERE driver_number IS NOT NULL GROUP BY 1, 2
           EXCEPT SELECT session_key, driver_number, lap_number FROM silver_laps""",
        odd_tables,
    )
    actual = values(
        untimed_lap_estimates(spark, odd_tables), *LAP_KEY, "estimated_seconds"
    )
    assert [row[:3] for row in actual] == sorted(missing_laps.itertuples(index=False))
    assert all(row[3] > 0 for row in actual)
    assert untimed_lap_estimates(spark, empty_tables).isEmpty()
