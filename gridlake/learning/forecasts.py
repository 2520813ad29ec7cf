"""Forecasts for one year's races, trained on earlier years.

Every feature is an aggregate over earlier laps or earlier races, so a forecast uses only data
available at prediction time and avoids leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    last,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    rint,
    struct,
    try_subtract,
    when,
)

from gridlake.entities import CAR_KEY, LAP_KEY, LAPS, PIT_STOPS, POSITIONS, SESSIONS
from gridlake.functions.numbers import zero_if_null
from gridlake.learning.situations import Feature, SituationModel, mean, median
from gridlake.operators.ordered import (
    Running,
    running_exclusive,
    with_running_aggregates,
    running_inclusive,
)
from gridlake.plans.marts import PODIUM_PLACES
from gridlake.settings import DEFAULT_SEASON
from gridlake.sources.laps_and_stops import laps_and_stops
from gridlake.sources.silver import Silver, Source
from gridlake.storage.scratch import staged

# Fallback probability when there is no training data.
_DEFAULT_PROBABILITY = 0.5

# A lap within 2 percent of the car's best is on pace; over 25 percent slower indicates a caution.
_ON_PACE_RATIO = 1.02
_CAUTION_RATIO = 1.25

# Bin width for the log ratio of actual to expected lap time.
_RATIO_STEP = 0.0005

# Smoothing prior for podium rates: a new driver starts with two races at a 20 percent rate.
_NEWCOMER_RACES = 2
_NEWCOMER_PODIUM_RATE = 0.2


def lap_time_forecast(
    spark: SparkSession, source: Source, year: int = DEFAULT_SEASON
) -> DataFrame:
    """Predict the duration of each race lap that follows a timed lap, as of the lap's start.

    The baseline is the car's latest on-pace lap plus any pit stop it has just made. It is scaled by
    the median ratio among training examples with similar features: caution length, whether the lap
    starts in the pits, and whether the baseline was set on the opening lap or on older tyres.
    """
    train_df, test_df = _train_test_split(
        staged(_build_lap_time_examples(Silver.of(spark, source))), year
    )
    expected = col("expected_seconds")
    log_ratio = log("actual_seconds") - log(expected)
    features = (
        Feature(col("caution_laps"), 6),
        Feature(col("pit_exit"), 3),
        Feature(col("stale_pace"), 3),
    )
    label = exp(rint(log_ratio / _RATIO_STEP) * _RATIO_STEP)
    model = SituationModel.fit(train_df, features, label, median, prior_cases=0.5)
    predicted = expected * model.prediction if model else col("previous_seconds")
    return test_df.select(
        *LAP_KEY,
        "previous_seconds",
        "actual_seconds",
        predicted.alias("predicted_seconds"),
    )


def _build_lap_time_examples(silver: Silver) -> DataFrame:
    lap_number = col("lap_number")
    duration = col("lap_duration")
    best_duration = col("best")
    prev_lap = col("previous")
    pace_lap = col("pace")
    prev_pit_duration = zero_if_null(prev_lap["pit_duration"])
    is_green_flag = duration - prev_pit_duration <= _CAUTION_RATIO * best_duration
    history_df = with_running_aggregates(
        laps_and_stops(silver, "is_pit_out_lap"),
        CAR_KEY,
        ["lap_number"],
        {
            "best": running_inclusive(F.min, duration),
            "previous": running_exclusive(
                last, struct(lap_number, duration, "pit_duration")
            ),
            "last_stop_lap": _last_stop_lap(),
        },
        {
            "pace": running_exclusive(
                last,
                when(
                    duration <= _ON_PACE_RATIO * best_duration,
                    struct(lap_number, duration),
                ),
            ),
            "last_green_lap": running_exclusive(F.max, when(is_green_flag, lap_number)),
        },
        bound=silver.bound(CAR_KEY, LAPS, PIT_STOPS),
    )
    prev_lap_number = lap_number.cast("bigint") - 1
    follows_timed_lap = prev_lap["lap_duration"].isNotNull() & (
        prev_lap["lap_number"] == prev_lap_number
    )
    pit_exit = when(prev_lap["pit_duration"].isNotNull(), 2).when(
        col("is_pit_out_lap"), 1
    )
    pace_lap_number = pace_lap["lap_number"]
    stale_pace = when(pace_lap_number == 1, 2).when(
        col("last_stop_lap") >= pace_lap_number, 1
    )
    return (
        history_df.filter(duration.isNotNull() & follows_timed_lap)
        .select(
            *LAP_KEY,
            prev_lap["lap_duration"].alias("previous_seconds"),
            duration.alias("actual_seconds"),
            (pace_lap["lap_duration"] + prev_pit_duration).alias("expected_seconds"),
            (prev_lap_number - col("last_green_lap")).alias("caution_laps"),
            pit_exit.alias("pit_exit"),
            stale_pace.alias("stale_pace"),
        )
        .transform(silver.in_races, "year")
    )


def pit_stop_forecast(
    spark: SparkSession, source: Source, year: int = DEFAULT_SEASON
) -> DataFrame:
    """Predict the probability that a car pits at the end of each race lap, as of the lap's start.

    The estimate is the historical pit rate for the same tyre age, race type and number of stops.
    """
    silver = Silver.of(spark, source)
    history_df = with_running_aggregates(
        laps_and_stops(silver),
        CAR_KEY,
        ["lap_number"],
        {
            "last_stop_lap": _last_stop_lap(),
            "stops_made": running_exclusive(F.sum, col("pitted").cast("int")),
        },
        bound=silver.bound(CAR_KEY, LAPS, PIT_STOPS),
    )
    tyre_age = try_subtract("lap_number", zero_if_null("last_stop_lap"))
    laps_df = staged(
        history_df.filter("lap_duration IS NOT NULL")
        .select(*LAP_KEY, tyre_age.alias("laps_since_stop"), "pitted", "stops_made")
        .transform(silver.in_races, "session_name", "year")
    )
    train_df, test_df = _train_test_split(laps_df, year)
    features = (
        Feature(floor(col("laps_since_stop") / 2), 12),
        Feature(col("session_name") == "Sprint", 2),
        Feature(col("stops_made"), 3),
    )
    probability = _predict_probability("pitted", train_df, features, prior_cases=50)
    return test_df.select(
        *LAP_KEY, "laps_since_stop", "pitted", probability.alias("pit_probability")
    )


def podium_forecast(
    spark: SparkSession, source: Source, year: int = DEFAULT_SEASON
) -> DataFrame:
    """Predict each car's podium probability at the start of a race.

    The estimate is the historical podium rate from the same start position, among drivers with
    similar results in earlier races.
    """
    train_df, test_df = _train_test_split(
        _build_podium_examples(Silver.of(spark, source)), year
    )
    smoothed_podiums = (
        zero_if_null("earlier_podiums") + _NEWCOMER_RACES * _NEWCOMER_PODIUM_RATE
    )
    podium_rate = smoothed_podiums / (zero_if_null("earlier_races") + _NEWCOMER_RACES)
    cars_ahead = col("start_position").cast("bigint") - 1
    # Split start position into coarse and fine features, so the fine one weighs less than podium rate.
    features = (
        Feature(floor(cars_ahead / PODIUM_PLACES), 5),
        Feature(floor(6 * podium_rate), 5),
        Feature(pmod(cars_ahead, PODIUM_PLACES), PODIUM_PLACES),
    )
    probability = _predict_probability("on_podium", train_df, features, prior_cases=20)
    return test_df.select(
        *CAR_KEY, "start_position", "on_podium", probability.alias("podium_probability")
    )


def _build_podium_examples(silver: Silver) -> DataFrame:
    results_df = staged(
        silver.table(POSITIONS, "position")
        .groupBy(*CAR_KEY)
        .agg(
            min_by("position", "date").alias("start_position"),
            (max_by("position", "date") <= PODIUM_PLACES).alias("on_podium"),
        )
        .transform(silver.in_races, "year", "date_start")
    )
    # Aggregate races with the same start time first, so that neither leaks into the other.
    driver_start_key = ["driver_number", "date_start"]
    history_df = with_running_aggregates(
        results_df.filter("date_start IS NOT NULL")
        .groupBy(*driver_start_key)
        .agg(count("*").alias("races"), count_if("on_podium").alias("podiums")),
        ["driver_number"],
        ["date_start"],
        {
            "earlier_races": running_exclusive(F.sum, "races"),
            "earlier_podiums": running_exclusive(F.sum, "podiums"),
        },
        bound=silver.record_count(SESSIONS),
    )
    return results_df.join(history_df, driver_start_key, "left")


def _last_stop_lap() -> Running:
    return running_exclusive(F.max, when(col("pitted"), col("lap_number")))


def _train_test_split(examples_df: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (before `year`) and a test set (in `year`)."""
    return examples_df.filter(col("year") < year), examples_df.filter(
        col("year") == year
    )


def _predict_probability(
    label_column: str,
    train_df: DataFrame,
    features: tuple[Feature, ...],
    prior_cases: float,
) -> Column:
    model = SituationModel.fit(
        train_df, features, col(label_column).cast("int"), mean, prior_cases
    )
    return model.prediction if model else lit(_DEFAULT_PROBABILITY)
