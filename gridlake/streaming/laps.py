"""Streaming tables derived from lap records."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from gridlake.entities import CAR_KEY, LAP_KEY, LAPS
from gridlake.functions.times import (
    MICROS_PER_SECOND,
    floor_timestamp,
    micros_between,
    add_seconds,
)
from gridlake.operators.conform import is_valid, version_order
from gridlake.operators.latest import latest_per_key
from gridlake.plans.incremental import SilverTable
from gridlake.plans.marts import lap_figures
from gridlake.sources.landing import Landing
from gridlake.sources.records import parse_and_validate_records, is_loadable, set_aside
from gridlake.storage.scratch import cached
from gridlake.streaming.live import LiveTable

WINDOW_SECONDS = 300
MAX_GAP_SECONDS = 300


class LiveLaps(LiveTable):
    """Silver laps table, streamed from the JSON files in a landing folder.

    Versions are ordered by the timestamp in the file name, not by arrival time. Corrupt files and
    rejected records are written to `quarantine`, in a per-batch folder that a replay overwrites.
    """

    schema = f"{LAPS.schema()}, ingested_at timestamp"
    key = LAP_KEY

    def arrivals(self) -> DataFrame:
        return Landing(self.spark, self.source).stream(self._reader(), LAPS)

    def start(self, **trigger: object) -> StreamingQuery:
        """Ingest empty and hidden files, which the streaming source skips, then start the query."""
        landing = Landing(self.spark, self.source)
        skipped_files = landing.passed_over(LAPS.name).filter(is_loadable())
        if not skipped_files.isEmpty():
            self._absorb_once(skipped_files, batch_id=-1)
        return super().start(**trigger)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_and_validate_records(batch, LAPS)) as records:
            quarantine_path = f"{self.folder}/quarantine/batch={batch_id}"
            set_aside(records).write.mode("overwrite").parquet(quarantine_path)
            self.table.fold(
                records.filter(is_valid(LAPS)),
                lambda versions: latest_per_key(versions, LAP_KEY, version_order(LAPS)),
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("ingested_at")


class LiveLapStats(LiveTable):
    """Lap statistics per car and race.

    A correction can make the fastest lap slower, so running aggregates are not enough. The latest
    version of each lap is kept as state, and the cars in each batch are re-aggregated.
    """

    schema = (
        "session_key bigint, driver_number bigint, total_laps bigint, fastest_lap_seconds double,"
        " avg_lap_seconds double, total_race_time_seconds double, last_lap_number int,"
        " last_lap_seconds double"
    )

    def arrivals(self) -> DataFrame:
        return self._valid_records(LAPS).select(self._laps.table.columns)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._laps.absorb(batch)
        self._recompute(batch.select(*CAR_KEY), self._figures, self._laps.table)

    def result(self) -> DataFrame:
        return self._in_races(self.table.read())

    @cached_property
    def _laps(self) -> SilverTable:
        return self._versions(LAPS, "lap_duration")

    @staticmethod
    def _figures(laps: DataFrame) -> DataFrame:
        return laps.groupBy(*CAR_KEY).agg(
            *lap_figures(),
            F.max("lap_number").alias("last_lap_number"),
            max_by("lap_duration", "lap_number").alias("last_lap_seconds"),
        )


class LiveTrackActivity(LiveTable):
    """Lap count, driver count, fastest lap and top speed per session and five-minute window.

    Windows are based on lap start time and include every valid version of a lap. Distinct counts
    are not additive, so the state holds one row per lap and window, and the windows affected by a
    batch are re-aggregated.
    """

    schema = (
        "session_key bigint, window_start timestamp, window_end timestamp, laps bigint,"
        " drivers bigint, fastest_reported_seconds double, top_speed double"
    )
    key = ("session_key", "window_start")

    def arrivals(self) -> DataFrame:
        return self._valid_records(LAPS).select(
            *LAP_KEY,
            floor_timestamp("date_start", WINDOW_SECONDS).alias("window_start"),
            col("lap_duration").alias("fastest_reported_seconds"),
            col("st_speed").alias("top_speed"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        windowed_laps = batch.filter("window_start IS NOT NULL")
        state_key = *self.key, "driver_number", "lap_number"
        state = self._state("sightings", batch.schema.toDDL(), state_key)
        state.fold(
            windowed_laps, lambda df: df.groupBy(*state_key).agg(*self._extremes())
        )
        self._recompute(windowed_laps.select(*self.key), self._activity, state)

    @staticmethod
    def _extremes() -> list[Column]:
        return [
            F.min("fastest_reported_seconds").alias("fastest_reported_seconds"),
            F.max("top_speed").alias("top_speed"),
        ]

    def _activity(self, windowed_laps: DataFrame) -> DataFrame:
        return windowed_laps.groupBy(*self.key).agg(
            add_seconds("window_start", lit(WINDOW_SECONDS)).alias("window_end"),
            count("*").alias("laps"),
            count_distinct("driver_number").alias("drivers"),
            *self._extremes(),
        )


class LiveTrackRuns(LiveTable):
    """Track runs per car: lap starts, timed or not, sessionised with a five-minute maximum gap.

    A late-arriving lap may extend a run or merge two, so the distinct start times are kept as
    state and all runs are recomputed for the cars in each batch.
    """

    schema = (
        "session_key bigint, driver_number bigint, run_start timestamp, last_lap_start timestamp,"
        " lap_starts bigint"
    )

    def arrivals(self) -> DataFrame:
        return self._records(LAPS).select(*CAR_KEY, "date_start")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        valid_starts = batch.dropna()
        state = self._state("starts", batch.schema.toDDL(), batch.columns)
        state.fold(valid_starts, lambda df: df.distinct())
        self._recompute(valid_starts.select(*CAR_KEY), self._runs, state)

    @staticmethod
    def _runs(lap_starts: DataFrame) -> DataFrame:
        """Sessionise lap starts into runs.

        Starts are pre-aggregated into time buckets as wide as the maximum gap. A bucket cannot
        span two runs, so only each car's buckets need to be sorted.
        """
        time_bucket = floor_timestamp("date_start", MAX_GAP_SECONDS).alias("period")
        car_window = Window.partitionBy(*CAR_KEY).orderBy("period")
        gap_micros = micros_between(lag("last").over(car_window), "first")
        return (
            lap_starts.groupBy(*CAR_KEY, time_bucket)
            .agg(
                F.min("date_start").alias("first"),
                F.max("date_start").alias("last"),
                count("*").alias("starts"),
            )
            .withColumn("opens_run", gap_micros > MAX_GAP_SECONDS * MICROS_PER_SECOND)
            .withColumn("run", count_if("opens_run").over(car_window))
            .groupBy(*CAR_KEY, "run")
            .agg(
                F.min("first").alias("run_start"),
                F.max("last").alias("last_lap_start"),
                F.sum("starts").alias("lap_starts"),
            )
        )


def stream_silver_laps(
    spark: SparkSession, landing: str, folder: str | None = None
) -> DataFrame:
    """Process new lap files in the landing folder and return the silver laps."""
    return LiveLaps(spark, landing, folder).catch_up()


def stream_race_lap_stats(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process new lap records and return lap statistics per car and race."""
    return LiveLapStats(spark, source, folder).catch_up()


def stream_lap_windows(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process new lap records and return track activity per five-minute window."""
    return LiveTrackActivity(spark, source, folder).catch_up()


def stream_track_runs(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process new lap records and return each car's runs, including those still in progress."""
    return LiveTrackRuns(spark, source, folder).catch_up()
