"""Streaming race classification derived from position records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from gridlake.entities import CAR_KEY, POSITIONS
from gridlake.streaming.live import LiveTable


class LiveClassification(LiveTable):
    """Latest position per car and race, with its event time and the time the car was first seen.

    The result table is the only state. A record with an earlier event time never overwrites the
    stored position, however late it arrives.
    """

    schema = (
        "session_key bigint, driver_number bigint, final_position int, position_at timestamp,"
        " first_seen_at timestamp, ingested_at timestamp"
    )

    def arrivals(self) -> DataFrame:
        return self._valid_records(POSITIONS).select(
            *CAR_KEY,
            col("position").alias("final_position"),
            col("date").alias("position_at"),
            col("date").alias("first_seen_at"),
            "ingested_at",
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.table.fold(batch, self._latest)

    def result(self) -> DataFrame:
        return self._in_races(self.table.read()).drop("ingested_at")

    @staticmethod
    def _latest(positions: DataFrame) -> DataFrame:
        position_tiebreaker = -col("final_position").cast("bigint")
        sort_key = struct(
            "position_at", "ingested_at", position_tiebreaker, "final_position"
        )
        return (
            positions.groupBy(*CAR_KEY)
            .agg(
                F.max(sort_key).alias("latest"),
                F.min("first_seen_at").alias("first_seen_at"),
            )
            .select("*", "latest.*")
        )


def stream_final_positions(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Process new position records and return the classification of every race."""
    return LiveClassification(spark, source, folder).catch_up()
