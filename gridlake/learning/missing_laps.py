"""Impute durations for laps missing from silver, so that total race times are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnull,
    last,
    least,
    lit,
    sequence,
    struct,
    try_add,
    when,
)

from gridlake.entities import (
    CAR_KEY,
    SESSION_LAP_KEY,
    LAP_KEY,
    LAPS,
    PIT_STOPS,
    SECTOR_COLUMNS,
)
from gridlake.functions.numbers import zero_if_null, positive, stable_round
from gridlake.functions.times import MICROS_PER_SECOND, micros_between
from gridlake.operators.conform import has_key, is_valid, version_order
from gridlake.operators.joins import enriched
from gridlake.operators.latest import latest_per_key
from gridlake.operators.ordered import running_exclusive, with_running_aggregates
from gridlake.operators.partitioning import get_shuffle_partitions
from gridlake.operators.quantiles import group_quantiles
from gridlake.operators.union import union_all
from gridlake.sources.silver import Silver, Source
from gridlake.storage.scratch import staged

# Long gaps are split into chunks of this many laps and distributed across tasks.
_LAP_CHUNK_SIZE = 1_000


def untimed_lap_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate every race lap that is untimed or absent, up to each car's highest reported lap.

    `method` names the first available imputation method:

    - 'clock': the time from this lap's start, or the previous lap's end, to the next lap's start;
    - 'sectors': the sum of the three sector times of the untimed record;
    - 'field': that lap's median across cars, scaled by the car's pace, plus any pit stop just made;
    - 'own_pace': the car's mean lap time, or the race mean if the car has no timed laps.

    In a race without any timed lap the estimate may be null. Each row also includes the car's
    `timed_race_seconds` and its `complete_race_seconds` with all estimates added.
    """
    pace_ratio = coalesce(col("best") / col("usual_best"), lit(1))
    methods = {
        "clock": col("clock_seconds"),
        "sectors": col("sector_seconds"),
        "field": col("field_seconds") * pace_ratio + zero_if_null("pit_duration"),
        "own_pace": coalesce(col("timed_seconds") / col("timed_laps"), "race_mean"),
    }
    method = coalesce(
        *(when(value.isNotNull(), name) for name, value in methods.items())
    )
    estimates_df = staged(
        _build_missing_lap_features(Silver.of(spark, source)).select(
            *LAP_KEY,
            "was_reported",
            stable_round(coalesce(*methods.values()), 3).alias("estimated_seconds"),
            method.alias("method"),
            stable_round(zero_if_null("timed_seconds"), 3).alias("timed_race_seconds"),
        )
    )
    total_seconds = F.max("timed_race_seconds") + F.sum("estimated_seconds")
    car_totals_df = estimates_df.groupBy(*CAR_KEY).agg(
        stable_round(total_seconds, 3).alias("complete_race_seconds")
    )
    return estimates_df.join(car_totals_df, list(CAR_KEY))


def _build_missing_lap_features(silver: Silver) -> DataFrame:
    """Join each untimed or absent race lap to per-car, per-lap and per-race timing statistics."""
    laps_df = staged(_get_reported_laps(silver))
    timed_df = laps_df.filter("lap_duration IS NOT NULL")
    bound = silver.bound(SESSION_LAP_KEY, LAPS)
    lap_medians_df = group_quantiles(
        timed_df, SESSION_LAP_KEY, "lap_duration", {"field_seconds": 0.5}, bound=bound
    )
    prev_lap_stops_df = silver.table(PIT_STOPS, "pit_duration").withColumn(
        "lap_number", try_add("lap_number", lit(1))
    )
    car_stats_df = staged(
        timed_df.groupBy(*CAR_KEY).agg(
            F.min(when(col("lap_number") > 1, col("lap_duration"))).alias("best"),
            count("*").alias("timed_laps"),
            F.sum("lap_duration").alias("timed_seconds"),
        )
    )
    session_stats_df = car_stats_df.groupBy("session_key").agg(
        avg("best").alias("usual_best"),
        (F.sum("timed_seconds") / F.sum("timed_laps")).alias("race_mean"),
    )
    return (
        _find_missing_laps(laps_df)
        .join(prev_lap_stops_df, list(LAP_KEY), "left")
        .join(car_stats_df, list(CAR_KEY), "left")
        .transform(silver.in_races)
        .transform(enriched, lap_medians_df, *SESSION_LAP_KEY)
        .transform(enriched, session_stats_df, "session_key")
    )


def _get_reported_laps(silver: Silver) -> DataFrame:
    """Return one row per lap reported by the source, timed or not.

    For a lap that follows a gap of untimed or absent laps, `hole_from` is the gap's first lap (no
    earlier than the previous reported lap) and `hole_seconds` is its duration from the timestamps.
    """
    lap_number = col("lap_number")
    prev_lap = col("previous")
    records_df = silver.gathered(
        silver.records(LAPS).filter(has_key(LAPS) & (lap_number >= 1)), LAPS
    )
    laps_df = latest_per_key(
        records_df, LAP_KEY, [is_valid(LAPS).desc(), *version_order(LAPS)]
    ).select(
        *LAP_KEY,
        positive(col("lap_duration")).alias("lap_duration"),
        sum(positive(col(sector)) for sector in SECTOR_COLUMNS).alias("sector_seconds"),
        "date_start",
    )
    with_prev_lap_df = with_running_aggregates(
        laps_df,
        CAR_KEY,
        ["lap_number"],
        {
            "previous": running_exclusive(
                last, struct("lap_number", "lap_duration", "date_start")
            )
        },
        bound=silver.bound(CAR_KEY, LAPS),
    )
    is_prev_timed = prev_lap["lap_duration"].isNotNull()
    gap_start = coalesce(prev_lap["lap_number"] + is_prev_timed.cast("int"), lit(1))
    has_gap = lap_number > gap_start
    elapsed_seconds = (
        micros_between(prev_lap["date_start"], "date_start") / MICROS_PER_SECOND
    )
    return with_prev_lap_df.select(
        *LAP_KEY,
        "lap_duration",
        when(isnull("lap_duration"), col("sector_seconds")).alias("sector_seconds"),
        when(has_gap, gap_start).alias("hole_from"),
        when(has_gap, elapsed_seconds - zero_if_null(prev_lap["lap_duration"])).alias(
            "hole_seconds"
        ),
    )


def _find_missing_laps(laps_df: DataFrame) -> DataFrame:
    """Return one row per untimed or absent lap, with estimates from timestamps and sector times."""
    gap_start = col("hole_from")
    gap_end = col("lap_number") - 1
    chunks_df = laps_df.filter(gap_start.isNotNull()).select(
        *CAR_KEY,
        when(gap_start == gap_end, positive(col("hole_seconds"))).alias(
            "clock_seconds"
        ),
        explode(sequence(gap_start, gap_end, lit(_LAP_CHUNK_SIZE))).alias("start"),
        gap_end.alias("last"),
    )
    chunk_start = col("start")
    chunk_end = chunk_start + least(col("last") - chunk_start, lit(_LAP_CHUNK_SIZE - 1))
    gap_laps_df = chunks_df.repartition(
        get_shuffle_partitions(laps_df), *CAR_KEY, "start"
    ).select(
        *CAR_KEY,
        "clock_seconds",
        explode(sequence(chunk_start, chunk_end)).alias("lap_number"),
    )
    untimed_df = laps_df.filter("lap_duration IS NULL").select(
        *LAP_KEY, "sector_seconds", lit(True).alias("reported")
    )
    return (
        union_all([untimed_df, gap_laps_df])
        .groupBy(*LAP_KEY)
        .agg(
            (count("reported") > 0).alias("was_reported"),
            F.max("clock_seconds").alias("clock_seconds"),
            F.max("sector_seconds").alias("sector_seconds"),
        )
    )
