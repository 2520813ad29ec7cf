"""Reports on pit stop duration, strategy, cost and pit lane traffic."""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
    row_number,
    try_add,
    try_subtract,
    when,
)

from gridlake.analytics.running_order import (
    get_laps_with_end_time,
    with_position_at_lap_end,
)
from gridlake.entities import CAR_KEY, LAP_KEY, LAPS, PIT_STOPS
from gridlake.functions.numbers import zero_if_null, stable_round, seconds_to_millis
from gridlake.functions.times import add_seconds
from gridlake.operators.joins import KeyFilter
from gridlake.operators.latest import top_per_group
from gridlake.operators.ordered import (
    with_rank,
    with_running_aggregates,
    running_inclusive,
)
from gridlake.operators.quantiles import group_quantiles
from gridlake.operators.union import union_all
from gridlake.plans import marts
from gridlake.sources.silver import Silver, Source

# Offsets of the laps used to measure a stop's cost, relative to the lap that ends with the stop.
_LAP_BEFORE, _IN_LAP, _OUT_LAP = _AROUND_STOP = (-1, 0, 1)


def team_pit_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up race pit stop stats by team and circuit, by team and overall, ranking teams by mean.

    Every level is aggregated from individual stops, never as a mean of means.
    """
    silver = Silver.of(spark, source)
    level = (
        when(grouping("team_name") == 1, "all")
        .when(grouping("circuit_short_name") == 1, "team")
        .otherwise("team_circuit")
    )
    pit_stats = (
        marts.get_race_pit_stops(silver)
        .rollup(*marts.TEAM_CIRCUIT_KEY)
        .agg(level.alias("level"), *marts.pit_stop_aggs())
    )
    is_rankable = (col("level") == "team") & isnotnull("team_name")
    rounded_stats = pit_stats.withColumn("mean", stable_round("avg_pit_seconds", 6))
    ranked_stats = with_rank(
        rounded_stats.withColumn("competes", is_rankable),
        ["level", "competes", "circuit_short_name"],
        "mean",
        "place",
        bound=silver.record_count(PIT_STOPS),
    )
    return ranked_stats.select(
        "level",
        *pit_stats.drop("level").columns,
        when(is_rankable, col("place")).alias("team_rank"),
    )


def fastest_pit_stops(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the fastest race pit stops of each year, with driver, team and circuit."""
    silver = Silver.of(spark, source)
    stops = silver.in_races(
        silver.table(PIT_STOPS, "pit_duration"), "circuit_short_name", "year"
    )
    stops_with_year = stops.filter("year IS NOT NULL")
    fastest_stops = top_per_group(
        stops_with_year, ["year"], ["pit_duration", *LAP_KEY], places, "place"
    )
    driver_columns = "full_name", "team_name"
    return fastest_stops.join(
        marts.build_driver_dimension(silver, *driver_columns), "driver_number", "left"
    ).select(
        "year", "place", *LAP_KEY, "pit_duration", "circuit_short_name", *driver_columns
    )


def pit_strategy_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate results by circuit and stop count, flagging each circuit's most common count."""
    silver = Silver.of(spark, source)
    stop_counts = (
        silver.versions(PIT_STOPS).select(*LAP_KEY).distinct().groupBy(*CAR_KEY).count()
    )
    strategies = (
        marts.get_final_positions(silver)
        .join(stop_counts, list(CAR_KEY), "left")
        .transform(silver.in_races, "circuit_short_name")
        .groupBy("circuit_short_name", zero_if_null("count").alias("total_pit_stops"))
        .agg(
            count("*").alias("entries"),
            *marts.finish_count_aggs(),
            avg("final_position").alias("avg_final_position"),
        )
        .drop("points_finishes")
    )
    # Each circuit has one row per distinct stop count, so the window partitions stay small.
    circuit_window = Window.partitionBy("circuit_short_name")
    frequency_window = circuit_window.orderBy(desc("entries"), "total_pit_stops")
    return strategies.withColumns(
        {
            "share_of_entries": col("entries") / F.sum("entries").over(circuit_window),
            "is_most_common": row_number().over(frequency_window) == 1,
        }
    )


def pit_stop_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the time and positions lost for each race pit stop.

    Time lost is the in-lap plus the out-lap, minus twice the car's median lap time. Positions lost
    are measured from the end of the lap before the in-lap to the end of the out-lap.
    """
    silver = Silver.of(spark, source)
    stops = silver.table(PIT_STOPS, "pit_duration")
    medians = group_quantiles(
        silver.table(LAPS, "lap_duration"),
        CAR_KEY,
        "lap_duration",
        {"median_lap_seconds": 0.5},
        bound=silver.bound(CAR_KEY, LAPS),
    )

    def get_value_at_offset(lap_offset: int, column: str) -> Column:
        return F.max(when(col("step") == lap_offset, col(column)))

    stop_metrics = (
        union_all([stops, _get_laps_around_stops(silver)])
        .groupBy(*LAP_KEY)
        .agg(
            F.max("pit_duration").alias("pit_duration"),
            get_value_at_offset(_IN_LAP, "lap_duration").alias("in_lap_seconds"),
            get_value_at_offset(_OUT_LAP, "lap_duration").alias("out_lap_seconds"),
            get_value_at_offset(_LAP_BEFORE, "position").alias("position_before"),
            get_value_at_offset(_OUT_LAP, "position").alias("position_after"),
        )
        .filter("pit_duration IS NOT NULL")
    )
    in_out_lap_seconds = col("in_lap_seconds") + col("out_lap_seconds")
    return (
        stop_metrics.join(medians, list(CAR_KEY), "left")
        .transform(silver.in_races)
        .select(
            *LAP_KEY,
            "pit_duration",
            "in_lap_seconds",
            "out_lap_seconds",
            "median_lap_seconds",
            seconds_to_millis(in_out_lap_seconds - 2 * col("median_lap_seconds")).alias(
                "time_lost_ms"
            ),
            "position_before",
            "position_after",
            try_subtract("position_after", "position_before").alias("places_lost"),
        )
    )


def _get_laps_around_stops(silver: Silver) -> DataFrame:
    """Return the laps around each stop, keyed by its `lap_number`, with the offset in `step`."""
    lap_offset = explode(lit(list(_AROUND_STOP)))
    nearby_lap_keys = (
        silver.versions(PIT_STOPS)
        .withColumn("step", lap_offset)
        .select(*CAR_KEY, try_add("lap_number", "step").alias("lap_number"))
    )
    lap_filter = KeyFilter(
        nearby_lap_keys, len(_AROUND_STOP) * silver.record_count(PIT_STOPS)
    )
    laps = get_laps_with_end_time(silver.restricted_to(lap_filter)).drop("date_start")
    return (
        with_position_at_lap_end(silver, laps)
        .withColumn("step", lap_offset)
        .withColumn("lap_number", try_subtract("lap_number", "step"))
    )


class _PitLaneEvent(IntEnum):
    """Pit stop event types. The values define the sort order for events with the same timestamp."""

    EXIT = 0
    COUNT_AT_EXIT = 1
    ENTRY = 2
    EXIT_AT_ONCE = 3
    COUNT_AT_ENTRY = 4


def pit_lane_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """For each timestamped race pit stop, count overlapping stops and those in the lane at entry.

    Uses a sweep line instead of a self-join: running entry and exit counts are computed per race
    and read at the start and end of each stop. Stops that only share an endpoint do not overlap.
    """
    silver = Silver.of(spark, source)
    entered_at = col("entered_at")
    left_at = col("left_at")
    event = col("event")
    stops = (
        silver.table(PIT_STOPS, "pit_duration", "date")
        .filter("date IS NOT NULL")
        .select(
            *LAP_KEY,
            col("date").alias("entered_at"),
            add_seconds("date", col("pit_duration")).alias("left_at"),
        )
    )
    # If a stop's duration rounds to zero, its entry must still sort before its exit.
    has_duration = left_at > entered_at
    exit_event = when(has_duration, _PitLaneEvent.EXIT).otherwise(
        _PitLaneEvent.EXIT_AT_ONCE
    )
    other_events = (
        _PitLaneEvent.COUNT_AT_EXIT,
        _PitLaneEvent.ENTRY,
        _PitLaneEvent.COUNT_AT_ENTRY,
    )
    events = stops.withColumn(
        "event", explode(array(exit_event, *map(lit, other_events)))
    )
    timeline = with_running_aggregates(
        events.withColumn(
            "at", when(event < _PitLaneEvent.ENTRY, left_at).otherwise(entered_at)
        ),
        ["session_key"],
        ["at", "event", "driver_number", "lap_number"],
        {
            "entries": running_inclusive(
                F.sum, (event == _PitLaneEvent.ENTRY).cast("int")
            ),
            "exits": running_inclusive(F.sum, (event == exit_event).cast("int")),
        },
        bound=(1 + len(other_events)) * silver.bound(["session_key"], PIT_STOPS),
    )

    def get_running_count(column: str, event_type: _PitLaneEvent) -> Column:
        return F.max(when(event == event_type, col(column)))

    at_entry = _PitLaneEvent.COUNT_AT_ENTRY
    at_exit = _PitLaneEvent.COUNT_AT_EXIT
    prior_exit_count = when(
        has_duration, get_running_count("exits", at_entry)
    ).otherwise(get_running_count("exits", at_exit))
    in_lane_count = get_running_count("entries", at_entry) - get_running_count(
        "exits", at_entry
    )
    self_count = has_duration.cast("int")
    return (
        timeline.filter((event == at_entry) | (event == at_exit))
        .groupBy(*stops.columns)
        .agg(
            (
                get_running_count("entries", at_exit) - prior_exit_count - self_count
            ).alias("overlapping_stops"),
            (in_lane_count - self_count).alias("in_lane_at_entry"),
        )
        .transform(silver.in_races)
    )
