"""Base class for streaming tables, handling sources, checkpointing and restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from gridlake.entities import CAR_KEY, Entity
from gridlake.operators.conform import typed, filter_valid_records
from gridlake.plans.incremental import SilverTable
from gridlake.sources.feeds import stream_feed
from gridlake.sources.silver import Silver
from gridlake.storage.layered import LayeredTable, Revision
from gridlake.storage.scratch import cached, passing_stages, new_scratch_path


class LiveTable(ABC):
    """A materialised table that is updated incrementally as files arrive in `source`.

    Batch processing is idempotent and order-independent. Together with the stream's checkpoint,
    which replays an interrupted batch, this lets a job stop at any point and resume without
    losing or duplicating rows.

    Args:
        source: the feed folder or landing folder to read from.
        folder: shared storage for the result, its state and the checkpoint. Use the same folder to
            resume. Defaults to a scratch folder.
        files_per_batch: the maximum number of files read from each source per micro-batch.
    """

    schema: str
    key: Sequence[str] = CAR_KEY

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.source = source
        self.folder = folder or new_scratch_path(spark, "live")
        self.table = self._state("table", self.schema, self.key)
        self._files_per_batch = files_per_batch

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the streaming DataFrame of input rows."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the state and result tables."""

    def result(self) -> DataFrame:
        """Return the result as of the last processed batch."""
        return self.table.read()

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the streaming query, with a one-minute trigger interval by default."""
        return (
            self.arrivals()
            .writeStream.foreachBatch(self._absorb_once)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _absorb_once(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch, caching it if reused to avoid rescans, then clean up scratch data."""
        is_used_once = self.table.is_new()
        with passing_stages(self.spark), (
            nullcontext() if is_used_once else cached(batch)
        ):
            self.absorb(batch, batch_id)

    def _reader(self) -> DataStreamReader:
        """Return a stream reader that includes old files.

        By default, Spark skips files more than a week older than the newest one.
        """
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", self._files_per_batch)

    def _records(self, entity: Entity) -> DataFrame:
        return typed(stream_feed(self._reader(), self.source, entity), entity)

    def _valid_records(self, entity: Entity) -> DataFrame:
        return filter_valid_records(self._records(entity), entity)

    def _state(self, name: str, schema: str, key: Sequence[str]) -> LayeredTable:
        return LayeredTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _versions(self, entity: Entity, *columns: str) -> SilverTable:
        return SilverTable(self.spark, f"{self.folder}/{entity.name}", entity, *columns)

    def _in_races(self, df: DataFrame) -> DataFrame:
        """Filter to race sessions.

        Applied at read time so that a session later identified as a race loses no rows.
        """
        return Silver.of(self.spark, self.source).in_races(df)

    def _recompute(
        self, affected_keys: DataFrame, transform: Revision, state: LayeredTable
    ) -> None:
        """Recompute the result rows for `affected_keys` from the matching rows in `state`."""
        if self.table.is_new():
            self.table.overwrite(transform(state.read()))
            return
        with cached(affected_keys.distinct()) as distinct_keys:
            self.table.replace(distinct_keys, transform(state.lookup(distinct_keys)))
