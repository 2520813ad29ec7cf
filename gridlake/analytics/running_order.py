"""Reports on the race running order: lap charts, gaps, leaders and overtakes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    try_subtract,
    when,
)

from gridlake.entities import CAR_KEY, SESSION_LAP_KEY, LAP_KEY, LAPS, POSITIONS
from gridlake.functions.times import millis_between, add_seconds
from gridlake.operators.joins import KeyFilter
from gridlake.operators.ordered import (
    as_of,
    running_exclusive,
    row_number,
    with_running_aggregates,
    running_inclusive,
)
from gridlake.operators.union import union_all
from gridlake.sources.silver import Silver, Source


def get_laps_with_end_time(
    silver: Silver, partition_keys: Sequence[str] = CAR_KEY
) -> DataFrame:
    """Return every lap with its `date_start`, `lap_duration` and `lap_end`."""
    laps = silver.table(LAPS, "lap_duration", "date_start", together=partition_keys)
    return laps.withColumn("lap_end", add_seconds("date_start", col("lap_duration")))


def with_position_at_lap_end(silver: Silver, laps: DataFrame) -> DataFrame:
    """Add the car's `position` and `position_since` as of each `lap_end`, or null if unknown."""
    positions = silver.table(POSITIONS, "position").withColumnRenamed(
        "date", "position_since"
    )
    max_group_size = silver.bound(CAR_KEY, LAPS, POSITIONS)
    return as_of(laps, positions, CAR_KEY, "lap_end", "position_since", max_group_size)


def _get_position_changes(silver: Silver) -> DataFrame:
    """Return race position records with the car's `previous` position. May include non-race rows."""
    return with_running_aggregates(
        silver.narrowed_towards_races().table(POSITIONS, "position"),
        CAR_KEY,
        ["date"],
        {"previous": running_exclusive(last, "position")},
        bound=silver.bound(CAR_KEY, POSITIONS),
    )


def lap_chart(spark: SparkSession, source: Source) -> DataFrame:
    """Return each car's position at the end of every race lap that has a start time."""
    silver = Silver.of(spark, source)
    race_silver = silver.narrowed_towards_races(LAPS, POSITIONS)
    laps = (
        get_laps_with_end_time(race_silver)
        .filter("date_start IS NOT NULL")
        .select(*LAP_KEY, "lap_end")
    )
    return silver.in_races(with_position_at_lap_end(race_silver, laps))


def gap_to_leader(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order cars completed each race lap, with gaps to the leader and the car ahead."""
    silver = Silver.of(spark, source)
    laps = get_laps_with_end_time(silver.narrowed_towards_races(), SESSION_LAP_KEY)
    crossings = with_running_aggregates(
        laps.filter("date_start IS NOT NULL").select(*LAP_KEY, "lap_end"),
        SESSION_LAP_KEY,
        ["lap_end", "driver_number"],
        {
            "crossing_order": row_number(),
            "leader_number": running_inclusive(first, "driver_number"),
            "leader_end": running_inclusive(first, "lap_end"),
            "ahead_end": running_exclusive(last, "lap_end"),
        },
        bound=silver.bound(SESSION_LAP_KEY, LAPS),
    )
    return silver.in_races(crossings).select(
        *LAP_KEY,
        "lap_end",
        col("crossing_order").cast("int"),
        "leader_number",
        millis_between("leader_end", "lap_end").alias("gap_to_leader_ms"),
        millis_between("ahead_end", "lap_end").alias("gap_ahead_ms"),
    )


def places_gained(spark: SparkSession, source: Source) -> DataFrame:
    """Return each car's start, final, best and worst race positions, and places gained and lost."""
    silver = Silver.of(spark, source)
    start_position = min_by("position", "date")
    final_position = max_by("position", "date")
    gain = col("previous").cast("bigint") - col("position")
    return (
        _get_position_changes(silver)
        .groupBy(*CAR_KEY)
        .agg(
            start_position.alias("start_position"),
            final_position.alias("final_position"),
            F.min("position").alias("best_position"),
            F.max("position").alias("worst_position"),
            try_subtract(start_position, final_position).alias("net_gain"),
            F.sum(greatest(gain, lit(0))).alias("places_won"),
            F.sum(greatest(-gain, lit(0))).alias("places_lost"),
            count_if(gain != 0).alias("changes"),
        )
        .transform(silver.in_races)
    )


def lead_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each interval in which a car led a race, with its duration and count of laps started.

    Only a later record for the same car closes an interval, so intervals may overlap and the last
    one may be open-ended.
    """
    silver = Silver.of(spark, source)
    leader_keys = silver.records(POSITIONS).filter("position = 1").select(*CAR_KEY)
    leader_silver = silver.narrowed_towards(
        KeyFilter(leader_keys, silver.record_count(POSITIONS))
    )
    lap_starts = leader_silver.table(LAPS, "date_start").withColumnRenamed(
        "date_start", "date"
    )
    position = col("position")
    previous_position = col("held")
    date = col("date")
    # Position records have a null lap number, so they sort before lap starts at the same timestamp.
    timeline = with_running_aggregates(
        union_all(
            [
                leader_silver.table(POSITIONS, "position"),
                lap_starts.filter(date.isNotNull()),
            ]
        ),
        CAR_KEY,
        ["date", "lap_number"],
        {"held": running_exclusive(last, position)},
        {
            "lead_from": running_inclusive(
                last, when((position == 1) & ~previous_position.eqNullSafe(1), date)
            )
        },
        bound=leader_silver.bound(CAR_KEY, POSITIONS, LAPS),
    )
    ended_at = F.max(when(position != 1, date))
    return (
        timeline.filter((position == 1) | (previous_position == 1))
        .groupBy(*CAR_KEY, "lead_from")
        .agg(
            ended_at.alias("lead_to"),
            millis_between("lead_from", ended_at).alias("lead_ms"),
            count("lap_number").alias("laps_begun"),
        )
        .transform(silver.in_races)
    )


def position_swaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find overtakes, where two cars in a race swapped positions at the same timestamp."""
    silver = Silver.of(spark, source)
    changes = _get_position_changes(silver).select(
        "session_key", "date", "driver_number", "previous", "position"
    )
    event_key = "session_key", "swapped_at"
    gains = changes.filter("position < previous").toDF(
        *event_key, "passing_driver", "from_position", "to_position"
    )
    reversed_losses = changes.filter("position > previous").toDF(
        *event_key, "passed_driver", "to_position", "from_position"
    )
    return (
        gains.join(reversed_losses, [*event_key, "from_position", "to_position"])
        .transform(silver.in_races)
        .select(
            *event_key,
            "passing_driver",
            "passed_driver",
            "from_position",
            "to_position",
        )
    )
