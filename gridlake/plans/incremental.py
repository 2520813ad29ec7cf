"""Incremental updates of stored tables from a batch of newly ingested records.

After any sequence of batches, in any order, a table matches a full rebuild from all of them. Merges
are idempotent, so a failed merge can be retried. The DataFrame that a merge returns compares the
table with its previous state, and is valid until the next merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from gridlake.entities import (
    CAR_KEY,
    DRIVERS,
    LAPS,
    PIT_STOPS,
    POSITIONS,
    SESSIONS,
    Entity,
)
from gridlake.operators.conform import typed, filter_valid_records, version_order
from gridlake.operators.joins import KeyFilter, enriched
from gridlake.operators.latest import latest_per_key
from gridlake.operators.partitioning import get_max_group_rows, get_repartition_args
from gridlake.operators.union import union_all
from gridlake.plans import marts
from gridlake.sources.feeds import Feeds, open_feeds
from gridlake.sources.silver import Silver, Source
from gridlake.storage.scratch import passing_stages, staged
from gridlake.storage.layered import LayeredTable, Revision


class SilverTable:
    """The current version of each of an entity's records, stored in `folder`.

    Each row keeps its ingestion time for comparison with later batches. If `columns` are given,
    only the columns needed to resolve their current values are stored.
    """

    def __init__(self, spark: SparkSession, folder: str, entity: Entity, *columns: str):
        required_columns = (*entity.key, *entity.deciding_columns(columns))
        schema = entity.schema(
            [name for name in entity.columns if name in required_columns]
        )
        self.table = LayeredTable(
            spark, folder, f"{schema}, ingested_at timestamp", entity.key
        )
        self._entity = entity
        self._order = version_order(entity, columns)

    def read(self, key_filter: Revision | None = None) -> DataFrame:
        """Return the silver rows, optionally restricted by `key_filter`."""
        return self.table.read(key_filter).drop("ingested_at")

    def absorb(self, records: DataFrame) -> None:
        """Upsert typed, valid records, replacing a stored version only if it is superseded."""
        key = self._entity.key
        self.table.fold(records, lambda df: latest_per_key(df, key, self._order))

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a raw batch's late records and corrections; return all rows with their `action`.

        The merge and change detection cover only the stored rows of the batch's sessions.
        """
        valid_df = filter_valid_records(typed(batch, self._entity), self._entity)
        if self.table.is_new():
            self.table.fold(valid_df, self._winners(batch))
            return self.read().withColumn("action", lit("inserted"))
        batch_sessions = KeyFilter(valid_df.select("session_key"))
        before_df = self.read(batch_sessions.keep)
        unaffected_df = self.read(batch_sessions.drop).withColumn(
            "action", lit("unchanged")
        )
        self.table.fold(valid_df, self._winners(batch), batch_sessions.keep)
        changes_df = _detect_changes(
            self.read(batch_sessions.keep), before_df, self._entity.key
        )
        return changes_df.drop("previous").unionByName(unaffected_df)

    def _winners(self, batch: DataFrame) -> Revision:
        """Return a function that deduplicates by key in the shuffle that sorts rows for storage.

        If the data is skewed on a car, duplicates are instead reduced before a separate shuffle.
        """
        entity = self._entity
        silver = Silver.of(batch.sparkSession, lambda _: batch)
        is_skewed = silver.bound(
            entity.key[: len(CAR_KEY)], entity
        ) > get_max_group_rows(batch)
        repartition_args = get_repartition_args(batch, silver.record_count(entity))

        def deduplicate(df: DataFrame) -> DataFrame:
            input_df = (
                df
                if is_skewed
                else df.repartitionByRange(*repartition_args, *entity.key)
            )
            return latest_per_key(input_df, entity.key, self._order)

        return deduplicate


class DriverTable:
    """The driver dimension, stored in `folder`.

    Each row keeps its source session, so that re-ingesting an old session cannot overwrite newer
    details.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{DRIVERS.schema()}, ingested_at timestamp"
        self.table = LayeredTable(spark, folder, schema, ["driver_number"])

    def read(self) -> DataFrame:
        """Return each driver's details and their `source_session_key`."""
        source_key = col("session_key").alias("source_session_key")
        return self.table.read().select(
            "driver_number", *marts.DRIVER_DETAIL_COLUMNS, source_key
        )

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge raw entry lists; return all drivers with their previous team and the `action`."""
        before_df = self.read().drop("source_session_key")
        self.table.fold(
            filter_valid_records(typed(batch, DRIVERS), DRIVERS), marts.newest_entries
        )
        after_df = self.read()
        return _detect_changes(after_df, before_df, ["driver_number"]).select(
            *after_df.columns,
            col("previous.team_name").alias("previous_team_name"),
            "action",
        )


class ResultsTable:
    """The race results, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in marts.RESULT_COLUMNS.items()
        )
        self.table = LayeredTable(spark, folder, schema, CAR_KEY)
        self._spark = spark

    def read(self) -> DataFrame:
        """Return the stored race results."""
        return self.table.read()

    def rebuild(self, history: Source) -> None:
        """Overwrite the table with results computed from the full history."""
        self.table.overwrite(marts.race_results(Silver.of(self._spark, history)))

    def refresh(self, history: Source, batch: str | Feeds) -> DataFrame:
        """Apply a batch, and return all results with `is_new` set on the inserted rows.

        `history` holds all records so far, including the batch. Lap, pit and position metrics are
        recomputed only for sessions that have such records in the batch or have become races, and
        only those sessions are scanned. Other calendar and entry changes just update the attributes
        of stored results, or delete those of a former race. Only changed rows are written.
        """
        before_df = self.read()
        if self.table.is_new():
            self.rebuild(history)
        else:
            with passing_stages(self._spark):
                self._apply(
                    Silver.of(self._spark, history), open_feeds(self._spark, batch)
                )
        existing_keys = before_df.select(*CAR_KEY, lit(True).alias("was_stored"))
        results = self.read().join(existing_keys, list(CAR_KEY), "left")
        return results.select(
            *marts.RESULT_COLUMNS, isnull("was_stored").alias("is_new")
        )

    def _apply(self, silver: Silver, batch: Feeds) -> None:
        calendar_updates = KeyFilter(batch(SESSIONS).select("session_key"))
        outdated = self._outdated_sessions(silver, batch, calendar_updates)
        affected = KeyFilter(outdated.keys.union(calendar_updates.keys))
        driver_results = self.table.lookup(batch(DRIVERS).select("driver_number"))
        stored_df = staged(
            self.table.lookup(affected.keys).unionByName(affected.drop(driver_results))
        )

        drivers = staged(
            marts.build_driver_dimension(silver, *marts.DRIVER_LABEL_COLUMNS)
        )
        metrics_df = outdated.drop(stored_df).drop(
            *marts.RACE_DETAIL_COLUMNS, *marts.DRIVER_LABEL_COLUMNS
        )
        updated_df = enriched(
            silver.in_races(metrics_df, *marts.RACE_DETAIL_COLUMNS),
            drivers,
            "driver_number",
        )
        if not outdated.keys.isEmpty():
            updated_df = updated_df.unionByName(
                marts.race_results(silver.of_sessions(outdated), drivers)
            )
        updated_df = staged(updated_df.select(stored_df.columns))
        self.table.replace(
            stored_df.join(updated_df, list(CAR_KEY), "left_anti"),
            updated_df.subtract(stored_df),
        )

    def _outdated_sessions(
        self, silver: Silver, batch: Feeds, calendar_updates: KeyFilter
    ) -> KeyFilter:
        """Find sessions with new timing records, and races with positions but no stored results."""
        races = silver.of_sessions(calendar_updates).races()
        missing_races = KeyFilter(
            races.join(
                self.table.lookup(calendar_updates.keys), "session_key", "left_anti"
            )
        )
        new_race_positions = silver.of_sessions(missing_races).versions(POSITIONS)
        timing_dfs = map(batch, (LAPS, PIT_STOPS, POSITIONS))
        return KeyFilter(
            union_all(
                df.select("session_key") for df in (new_race_positions, *timing_dfs)
            )
        )


def _detect_changes(
    after_df: DataFrame, before_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each key's `previous` values from `before_df`, and the type of change as `action`."""
    values = struct(*(name for name in before_df.columns if name not in key))
    previous = col("previous")
    action = (
        when(previous.isNull(), "inserted")
        .when(previous.eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    joined_df = after_df.join(
        before_df.select(*key, values.alias("previous")), list(key), "left"
    )
    return joined_df.select(*after_df.columns, previous, action.alias("action"))
