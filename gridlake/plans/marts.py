"""Silver-to-gold transformations. These functions do not write or sort their output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, max_by

from gridlake.entities import (
    CAR_KEY,
    DRIVERS,
    LAPS,
    PIT_STOPS,
    POSITIONS,
    RACE,
    SESSIONS,
)
from gridlake.functions.numbers import zero_if_null, stable_round
from gridlake.operators.conform import version_order
from gridlake.operators.joins import enriched
from gridlake.operators.latest import latest_per_key
from gridlake.sources.silver import Silver

DRIVER_LABEL_COLUMNS = ("name_acronym", "full_name", "team_name")
DRIVER_DETAIL_COLUMNS = (
    *DRIVER_LABEL_COLUMNS,
    "team_colour",
    "country_code",
    "headshot_url",
)
RACE_DETAIL_COLUMNS = (
    "meeting_key",
    "circuit_short_name",
    "country_name",
    "date_start",
)
TEAM_CIRCUIT_KEY = ("team_name", "circuit_short_name")

# The top three finish on the podium, and the top ten score points.
PODIUM_PLACES = 3
POINTS_PLACES = 10

RESULT_COLUMNS = {
    "session_key": "bigint",
    "meeting_key": "bigint",
    "circuit_short_name": "string",
    "country_name": "string",
    "date_start": "timestamp",
    "driver_number": "bigint",
    "name_acronym": "string",
    "full_name": "string",
    "team_name": "string",
    "final_position": "int",
    "total_laps": "bigint",
    "fastest_lap_seconds": "double",
    "avg_lap_seconds": "double",
    "total_race_time_seconds": "double",
    "total_pit_stops": "bigint",
    "fastest_pit_seconds": "double",
    "avg_pit_seconds": "double",
}


def finish_count_aggs() -> list[Column]:
    """Return aggregate expressions that count wins, podiums and points finishes."""
    position = col("final_position")
    return [
        count_if(position == 1).alias("wins"),
        count_if(position <= PODIUM_PLACES).alias("podiums"),
        count_if(position <= POINTS_PLACES).alias("points_finishes"),
    ]


def average_finish_agg() -> Column:
    """Return the average final position, the tie-breaker for drivers or teams with equal wins."""
    return stable_round(avg("final_position"), 2).alias("avg_final_position")


def lap_figures() -> list[Column]:
    """Return aggregate expressions for unrounded lap metrics."""
    return [
        count("*").alias("total_laps"),
        F.min("lap_duration").alias("fastest_lap_seconds"),
        avg("lap_duration").alias("avg_lap_seconds"),
        F.sum("lap_duration").alias("total_race_time_seconds"),
    ]


def pit_stop_aggs() -> list[Column]:
    """Return aggregate expressions for unrounded pit stop metrics."""
    return [
        count("*").alias("total_pit_stops"),
        F.min("pit_duration").alias("fastest_pit_seconds"),
        avg("pit_duration").alias("avg_pit_seconds"),
        F.max("pit_duration").alias("slowest_pit_seconds"),
    ]


def _round_durations(rows: DataFrame) -> DataFrame:
    duration_columns = (name for name in rows.columns if name.endswith("_seconds"))
    return rows.withColumns({name: stable_round(name, 3) for name in duration_columns})


def newest_entries(entries: DataFrame, *details: str) -> DataFrame:
    """Return the latest of each driver's valid entries, which supplies their `details`."""
    latest_first = [desc("session_key"), *version_order(DRIVERS, details)]
    return latest_per_key(entries, ["driver_number"], latest_first)


def build_driver_dimension(silver: Silver, *details: str) -> DataFrame:
    """Return each driver's `details` (default: all) at their highest session key, even if null."""
    details = details or DRIVER_DETAIL_COLUMNS
    return newest_entries(silver.versions(DRIVERS), *details).select(
        "driver_number", *details
    )


def build_circuit_dimension(silver: Silver) -> DataFrame:
    """Return each circuit's names at its highest session key, with session counts and dates."""
    name_columns = "circuit_short_name", "country_name", "location"
    return (
        silver.table(
            SESSIONS, "session_type", "circuit_key", *name_columns, "date_start"
        )
        .filter("circuit_key IS NOT NULL")
        .groupBy("circuit_key")
        .agg(
            *(max_by(name, "session_key").alias(name) for name in name_columns),
            count("*").alias("sessions"),
            count_if(col("session_type") == RACE).alias("races"),
            F.min("date_start").alias("first_session_at"),
            F.max("date_start").alias("last_session_at"),
        )
    )


def get_final_positions(silver: Silver) -> DataFrame:
    """Return each car's last position per session, even if reported after the scheduled end."""
    latest_first = [desc("date"), *version_order(POSITIONS, ["position"])]
    latest_df = latest_per_key(silver.versions(POSITIONS), CAR_KEY, latest_first)
    return latest_df.select(*CAR_KEY, col("position").alias("final_position"))


def classification(silver: Silver, *race_columns: str) -> DataFrame:
    """Return the `final_position` of every car in every race, with the given race columns."""
    return silver.in_races(get_final_positions(silver), *race_columns)


def race_results(silver: Silver, drivers: DataFrame | None = None) -> DataFrame:
    """Return lap and pit metrics per race and classified car, with race and driver details.

    Names and teams come from the `drivers` dimension (built from silver by default), even for older
    races. A car without laps has null lap metrics; one without pit stops has a stop count of zero.
    """
    if drivers is None:
        drivers = build_driver_dimension(silver, *DRIVER_LABEL_COLUMNS)
    race_silver = silver.narrowed_towards_races(LAPS, PIT_STOPS)
    results = get_final_positions(race_silver)
    for entity, aggs in ((LAPS, lap_figures()), (PIT_STOPS, pit_stop_aggs())):
        metrics_df = (
            race_silver.table(entity, entity.measure, together=CAR_KEY)
            .groupBy(*CAR_KEY)
            .agg(*aggs)
        )
        results = results.join(metrics_df, list(CAR_KEY), "left")
    return (
        _round_durations(results)
        .withColumn("total_pit_stops", zero_if_null("total_pit_stops"))
        .transform(silver.in_races, *RACE_DETAIL_COLUMNS)
        .transform(enriched, drivers, "driver_number")
        .select(*RESULT_COLUMNS)
    )


def enrich_pit_stops(
    pit_stops: DataFrame, silver: Silver, drivers: DataFrame
) -> DataFrame:
    """Filter `pit_stops` to races, and add the circuit and the driver's team (null if unknown)."""
    teams = drivers.select("driver_number", "team_name")
    return enriched(
        silver.in_races(pit_stops, "circuit_short_name"), teams, "driver_number"
    )


def get_race_pit_stops(silver: Silver, drivers: DataFrame | None = None) -> DataFrame:
    """Return every race pit stop with its duration, circuit and team from the driver dimension."""
    if drivers is None:
        drivers = build_driver_dimension(silver, "team_name")
    return enrich_pit_stops(silver.table(PIT_STOPS, "pit_duration"), silver, drivers)


def build_pit_stop_analysis(
    silver: Silver, drivers: DataFrame | None = None
) -> DataFrame:
    """Aggregate race pit stop counts and times by team and circuit. Nulls form their own group."""
    metrics_df = (
        get_race_pit_stops(silver, drivers)
        .groupBy(*TEAM_CIRCUIT_KEY)
        .agg(*pit_stop_aggs())
    )
    return _round_durations(metrics_df)


def build_driver_performance(results: DataFrame) -> DataFrame:
    """Return each driver's totals and averages over `race_results`, including retirements."""
    return results.groupBy("driver_number", *DRIVER_LABEL_COLUMNS).agg(
        count("*").alias("races_completed"),
        *finish_count_aggs(),
        average_finish_agg(),
        stable_round(avg("fastest_lap_seconds"), 3).alias("avg_fastest_lap"),
        stable_round(avg("total_pit_stops"), 2).alias("avg_pit_stops_per_race"),
    )
