"""Reports on lap pace and consistency."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    min_by,
    regr_slope,
    stddev_samp,
    struct,
    try_subtract,
    when,
)

from gridlake.entities import (
    CAR_KEY,
    SESSION_LAP_KEY,
    LAPS,
    PIT_STOPS,
    QUALIFYING,
    SECTOR_COLUMNS,
    SESSIONS,
    SPEED_COLUMNS,
)
from gridlake.functions.numbers import zero_if_null, positive, seconds_to_millis
from gridlake.operators.joins import KeyFilter, enriched
from gridlake.operators.latest import top_per_group
from gridlake.operators.ordered import (
    running_exclusive,
    with_rank,
    row_number,
    with_running_aggregates,
    running_inclusive,
)
from gridlake.operators.quantiles import group_quantiles
from gridlake.plans.marts import classification
from gridlake.sources.laps_and_stops import is_flying_lap, laps_and_stops
from gridlake.sources.silver import Silver, Source


def race_stints(spark: SparkSession, source: Source) -> DataFrame:
    """Split each car's race into stints at its pit stops, and compute each stint's pace and trend.

    The in-lap is the last lap of its stint. The trend is the least-squares slope over flying laps.
    """
    silver = Silver.of(spark, source)
    laps = with_running_aggregates(
        laps_and_stops(silver.narrowed_towards_races(), "is_pit_out_lap"),
        CAR_KEY,
        ["lap_number"],
        {"stops_made": running_exclusive(F.sum, col("pitted").cast("int"))},
        bound=silver.bound(CAR_KEY, LAPS, PIT_STOPS),
    )
    flying_lap_seconds = when(is_flying_lap(), col("lap_duration"))
    return (
        laps.filter("lap_duration IS NOT NULL")
        .groupBy(
            *CAR_KEY, (zero_if_null("stops_made") + 1).cast("int").alias("stint_number")
        )
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            count("*").alias("laps"),
            avg("lap_duration").alias("avg_lap_seconds"),
            regr_slope(flying_lap_seconds, "lap_number").alias("trend_seconds_per_lap"),
        )
        .transform(silver.in_races)
    )


def lap_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each car's flying lap median and spread, and its ratio to the race's best median."""
    silver = Silver.of(spark, source)
    car_stats = group_quantiles(
        laps_and_stops(silver.narrowed_towards_races(), "is_pit_out_lap").filter(
            is_flying_lap()
        ),
        CAR_KEY,
        "lap_duration",
        {"median_seconds": 0.5, "p90_seconds": 0.9},
        count("*").alias("laps"),
        stddev_samp("lap_duration").alias("stddev_seconds"),
        bound=silver.bound(CAR_KEY, LAPS),
    )
    return with_running_aggregates(
        silver.in_races(car_stats),
        ["session_key"],
        ["median_seconds", "driver_number"],
        {"best_seconds": running_inclusive(F.min, "median_seconds")},
        bound=silver.driver_bound(LAPS),
    ).select(
        *CAR_KEY,
        "laps",
        "median_seconds",
        "p90_seconds",
        "stddev_seconds",
        (col("median_seconds") / col("best_seconds")).alias("pace_ratio"),
    )


def slow_phases(spark: SparkSession, source: Source, factor: float = 1.2) -> DataFrame:
    """Find runs of consecutive race laps where the whole field was slow, e.g. under a safety car.

    A lap number is slow if its median across all cars exceeds `factor` times the race median.
    """
    silver = Silver.of(spark, source)
    laps = silver.narrowed_towards_races().table(
        LAPS, "lap_duration", together=SESSION_LAP_KEY
    )

    def compute_medians(output_column: str, *group_keys: str) -> DataFrame:
        return group_quantiles(
            laps,
            group_keys,
            "lap_duration",
            {output_column: 0.5},
            bound=silver.bound(group_keys, LAPS),
        )

    lap_median = col("field_seconds")
    race_median = col("race_median_seconds")
    slow_laps = with_running_aggregates(
        compute_medians("field_seconds", *SESSION_LAP_KEY)
        .join(compute_medians("race_median_seconds", "session_key"), "session_key")
        .filter(lap_median > float(factor) * race_median),
        ["session_key"],
        ["lap_number"],
        {"place": row_number()},
        bound=silver.bound(["session_key"], LAPS),
    )
    # Gaps and islands: lap number minus row number is constant across consecutive slow laps.
    return (
        slow_laps.groupBy(
            "session_key", (col("lap_number") - col("place")).alias("phase")
        )
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            count("*").alias("laps"),
            F.max(race_median).alias("race_median_seconds"),
            F.max(lap_median / race_median).alias("peak_ratio"),
        )
        .drop("phase")
        .transform(silver.in_races)
    )


def ideal_laps(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the sum of each car's best sector times with its fastest lap, for every session."""
    best_sectors = [F.min(positive(col(sector))) for sector in SECTOR_COLUMNS]
    ideal_lap_seconds = reduce(add, best_sectors)
    fastest_lap = F.min(struct("lap_duration", "lap_number"))
    return (
        Silver.of(spark, source)
        .table(LAPS, "lap_duration", *SECTOR_COLUMNS)
        .groupBy(*CAR_KEY)
        .agg(
            *(
                sector.alias(f"best_sector_{number}")
                for number, sector in enumerate(best_sectors, 1)
            ),
            ideal_lap_seconds.alias("ideal_lap_seconds"),
            fastest_lap["lap_duration"].alias("fastest_lap_seconds"),
            fastest_lap["lap_number"].alias("fastest_lap_number"),
            seconds_to_millis(fastest_lap["lap_duration"] - ideal_lap_seconds).alias(
                "time_left_ms"
            ),
        )
    )


def speed_trap_ranking(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return the fastest cars per race and speed trap. Ties share a rank and are all included."""
    silver = Silver.of(spark, source)

    def top_speed_agg(column: str) -> Column:
        speed = positive(col(column))
        sort_key = when(speed.isNotNull(), struct(-speed, "lap_number"))
        return struct(
            F.max(speed).alias("top_speed"),
            min_by("lap_number", sort_key).alias("lap_number"),
            count(speed).alias("readings"),
        ).alias(column.removesuffix("_speed"))

    top_speeds = (
        silver.narrowed_towards_races()
        .table(LAPS, *SPEED_COLUMNS)
        .groupBy(*CAR_KEY)
        .agg(*map(top_speed_agg, SPEED_COLUMNS))
        .unpivot(list(CAR_KEY), None, "trap", "best")
        .select("session_key", "trap", "driver_number", "best.*")
        .filter("readings > 0")
    )
    fastest_cars = top_per_group(
        top_speeds,
        ["session_key", "trap"],
        [desc("top_speed")],
        places,
        "speed_rank",
        with_ties=True,
    )
    return silver.in_races(fastest_cars)


def qualifying_vs_race(spark: SparkSession, source: Source) -> DataFrame:
    """Join each race result to the driver's best lap and rank in the meeting's last qualifying."""
    silver = Silver.of(spark, source)
    qualifying_sessions = (
        silver.table(SESSIONS, "meeting_key", "session_type")
        .filter((col("session_type") == QUALIFYING) & isnotnull("meeting_key"))
        .groupBy("meeting_key")
        .agg(F.max("session_key").alias("session_key"))
    )
    session_filter = KeyFilter(
        qualifying_sessions.select("session_key"), silver.record_count(SESSIONS)
    )
    best_laps = (
        silver.narrowed_towards(session_filter)
        .table(LAPS, "lap_duration")
        .groupBy(*CAR_KEY)
        .agg(F.min("lap_duration").alias("qualifying_seconds"))
    )
    qualifying_ranks = with_rank(
        best_laps,
        ["session_key"],
        "qualifying_seconds",
        "place",
        bound=silver.driver_bound(LAPS),
    )
    rename_map = {"session_key": "qualifying_session_key"}
    rank = col("place").cast("int")
    return (
        classification(silver, "meeting_key")
        .transform(
            enriched, qualifying_sessions.withColumnsRenamed(rename_map), "meeting_key"
        )
        .join(
            qualifying_ranks.withColumnsRenamed(rename_map),
            ["qualifying_session_key", "driver_number"],
            "left",
        )
        .select(
            *CAR_KEY,
            "final_position",
            "qualifying_session_key",
            "qualifying_seconds",
            rank.alias("qualifying_rank"),
            try_subtract(rank, "final_position").alias("places_gained"),
        )
    )
