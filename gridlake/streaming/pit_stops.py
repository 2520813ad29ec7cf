"""Streaming tables derived from pit stop records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, try_subtract

from gridlake.entities import CAR_KEY, LAP_KEY, PIT_STOPS
from gridlake.operators.conform import version_order
from gridlake.operators.joins import enriched, null_safe_join
from gridlake.operators.latest import latest_per_key
from gridlake.plans import marts
from gridlake.sources.laps_and_stops import (
    current_laps_and_stops,
    lap_and_stop_versions,
)
from gridlake.sources.silver import Silver
from gridlake.storage.scratch import staged
from gridlake.streaming.live import LiveTable


class LiveTeamPitStats(LiveTable):
    """Race pit stop statistics per team and circuit.

    The latest version of each stop is stored by team and circuit, and the groups affected by a
    batch are re-aggregated. The calendar and the driver dimension are assumed to be static for the
    lifetime of the table.
    """

    schema = (
        "team_name string, circuit_short_name string, total_pit_stops bigint,"
        " fastest_pit_seconds double, avg_pit_seconds double, slowest_pit_seconds double"
    )
    key = marts.TEAM_CIRCUIT_KEY

    def arrivals(self) -> DataFrame:
        silver = Silver.of(self.spark, self.source)
        races = staged(silver.races("circuit_short_name"))
        teams = staged(marts.build_driver_dimension(silver, "team_name"))
        tiebreak_columns = PIT_STOPS.deciding_columns(["pit_duration"])
        stops = self._valid_records(PIT_STOPS).select(
            *LAP_KEY, "ingested_at", *tiebreak_columns
        )
        return enriched(
            null_safe_join(stops, races, "inner", ["session_key"]),
            teams,
            "driver_number",
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        state = self._state("stops", batch.schema.toDDL(), [*self.key, *LAP_KEY])
        order = version_order(PIT_STOPS, ["pit_duration"])
        state.fold(batch, lambda versions: latest_per_key(versions, LAP_KEY, order))
        self._recompute(batch.select(*self.key), self._figures, state)

    def _figures(self, stops: DataFrame) -> DataFrame:
        return stops.groupBy(*self.key).agg(*marts.pit_stop_aggs())


class LiveOutLaps(LiveTable):
    """Pit stops left-joined to their out-laps, with null lap columns until the lap arrives.

    Either side may arrive first, with any delay, and be corrected later. Both feeds share one
    query and checkpoint, and the join is recomputed for the cars in each batch.
    """

    schema = (
        "session_key bigint, driver_number bigint, lap_number int, pit_duration double,"
        " matched boolean, out_lap_seconds double, flagged_out boolean"
    )

    def arrivals(self) -> DataFrame:
        return lap_and_stop_versions(self._valid_records, "is_pit_out_lap")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        state = self._state("records", batch.schema.toDDL(), [*LAP_KEY, "is_stop"])
        state.fold(
            batch, lambda versions: current_laps_and_stops(versions, "is_pit_out_lap")
        )
        self._recompute(batch.select(*CAR_KEY), self._matches, state)

    @staticmethod
    def _matches(records: DataFrame) -> DataFrame:
        stops = records.filter("pit_duration IS NOT NULL").select(
            *LAP_KEY, "pit_duration"
        )
        out_laps = records.filter("lap_duration IS NOT NULL").select(
            *CAR_KEY,
            try_subtract("lap_number", lit(1)).alias("lap_number"),
            col("lap_duration").alias("out_lap_seconds"),
            col("is_pit_out_lap").alias("flagged_out"),
        )
        joined = stops.join(out_laps, list(LAP_KEY), "left")
        return joined.withColumn("matched", isnotnull("out_lap_seconds"))


def stream_team_pit_stats(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process new pit stop records and return statistics per team and circuit."""
    return LiveTeamPitStats(spark, source, folder).catch_up()


def stream_pit_out_laps(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process new pit stop and lap records and return every stop with its out-lap."""
    return LiveOutLaps(spark, source, folder).catch_up()
