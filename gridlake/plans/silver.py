"""Jobs that publish the five silver tables, from the feeds or from a season's landed files.

Records are cast, then validated, and only then deduplicated by key. An invalid version from a later
ingest therefore never supersedes a valid one.

Jobs publish to a scratch database if no target is given.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from gridlake.entities import (
    DRIVERS,
    ENTITIES,
    LAPS,
    PIT_STOPS,
    POSITIONS,
    SESSIONS,
    Entity,
)
from gridlake.functions.numbers import zero_if_null
from gridlake.operators.conform import is_valid, version_order
from gridlake.operators.latest import latest_per_key
from gridlake.operators.union import union_all
from gridlake.session import map_concurrently, run_concurrently
from gridlake.settings import DEFAULT_SEASON, require_settings
from gridlake.sources.landing import Landing
from gridlake.sources.records import BROKEN_FILE, parse_and_validate_records, set_aside
from gridlake.sources.silver import Silver, Source
from gridlake.storage.database import Database, PublishResult, Target
from gridlake.storage.literals import create_local_dataframe
from gridlake.storage.scratch import cached

LOAD_QUARANTINE_TABLE = "load_quarantine"


class LoadCounts(NamedTuple):
    """File and record counts from loading one entity."""

    entity: str
    files: int
    broken_files: int
    records_read: int
    rejected: int
    superseded: int
    rows_written: int
    control_total: float


_LOAD_COUNTS_SCHEMA = (
    "entity string, files bigint, broken_files bigint, records_read bigint, rejected bigint,"
    " superseded bigint, rows_written bigint, control_total double"
)


def silver_sessions(
    spark: SparkSession, source: Source, into: Target = None
) -> DataFrame:
    """Publish the calendar, with one current row per session."""
    return _publish_and_read(spark, source, SESSIONS, into)


def silver_drivers(
    spark: SparkSession, source: Source, into: Target = None
) -> DataFrame:
    """Publish the entry lists, with one current row per session and driver."""
    return _publish_and_read(spark, source, DRIVERS, into)


def silver_laps(spark: SparkSession, source: Source, into: Target = None) -> DataFrame:
    """Publish the laps that have a positive duration, with one current row per lap."""
    return _publish_and_read(spark, source, LAPS, into)


def silver_pit_stops(
    spark: SparkSession, source: Source, into: Target = None
) -> DataFrame:
    """Publish the pit stops shorter than two minutes, with one current row per stop."""
    return _publish_and_read(spark, source, PIT_STOPS, into)


def silver_positions(
    spark: SparkSession, source: Source, into: Target = None
) -> DataFrame:
    """Publish the positions, with one current row per session, driver and timestamp."""
    return _publish_and_read(spark, source, POSITIONS, into)


def _publish_and_read(
    spark: SparkSession, source: Source, entity: Entity, into: Target
) -> DataFrame:
    database = Database.of(spark, into, "silver")
    return database.publish_and_read(
        entity.name, Silver.of(spark, source).table(entity)
    )


def publish_silver(source: Source, into: Database) -> list[PublishResult]:
    """Publish all five silver tables from the feeds, across all seasons."""
    silver = Silver.of(into.spark, source)
    return map_concurrently(
        into.spark,
        lambda entity: into.publish(entity.name, silver.table(entity)),
        ENTITIES,
    )


def bronze_to_silver(
    spark: SparkSession, landing: str, season: int = DEFAULT_SEASON, into: Target = None
) -> DataFrame:
    """Publish the five silver tables from one season's landed files and return the load counts.

    Per entity, `records_read` equals `rejected` plus `superseded` plus `rows_written`.
    `control_total` sums the written durations or positions, for reconciliation between runs.
    """
    database = Database.of(spark, into, "silver")
    counts = load_season(Landing(spark, landing), season, database)
    return create_local_dataframe(spark, counts, _LOAD_COUNTS_SCHEMA)


def load_season(landing: Landing, season: int, into: Database) -> list[LoadCounts]:
    """Overwrite the silver tables with one season's landed records.

    Corrupt files and rejected records go to the `load_quarantine` table without failing the load.
    An entity without files gets an empty table. Parsing JSON is expensive, so the counts, tables
    and quarantine share one cached pass over the files. The table writes populate the cache and
    the other jobs wait for them, since a concurrent job would reparse files not yet cached.
    """
    require_settings(season=season)
    with ExitStack() as stack:
        parsed_dfs = [
            stack.enter_context(cached(df))
            for df in _validate_season_records(landing, season)
        ]
        publish_tasks = [
            partial(_publish_current, *pair, into) for pair in zip(parsed_dfs, ENTITIES)
        ]
        publish_results = run_concurrently(into.spark, *publish_tasks)
        rejected_df = union_all(map(set_aside, parsed_dfs)).hint("rebalance")
        publish_quarantine = partial(into.publish, LOAD_QUARANTINE_TABLE, rejected_df)
        counts, _ = run_concurrently(
            into.spark,
            partial(_collect_load_counts, parsed_dfs, publish_results),
            publish_quarantine,
        )
    return counts


def season_load_rejects(
    spark: SparkSession, landing: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return the corrupt files and invalid records a season load would quarantine, with reasons.

    Nothing is written, so new files can be validated before the silver tables are overwritten.
    """
    return union_all(
        map(set_aside, _validate_season_records(Landing(spark, landing), season))
    ).drop("record")


def _validate_season_records(landing: Landing, season: int) -> list[DataFrame]:
    def validate_entity(entity: Entity) -> DataFrame:
        return parse_and_validate_records(landing.json_files(entity, season), entity)

    return map_concurrently(landing.spark, validate_entity, ENTITIES)


def _publish_current(
    records: DataFrame, entity: Entity, into: Database
) -> PublishResult:
    latest_df = latest_per_key(
        records.filter(is_valid(entity)), entity.key, version_order(entity)
    )
    control_column = col(entity.measure) if entity.measure else None
    return into.publish(entity.name, latest_df.select(*entity.columns), control_column)


def _aggregate_load_counts(records: DataFrame, entity: Entity) -> DataFrame:
    return records.agg(
        lit(entity.name).alias("entity"),
        count_if(zero_if_null("record_index") == 0).alias("files"),
        count_if(col("reason") == BROKEN_FILE).alias("broken"),
        count("record_index").alias("read"),
        count_if(col("reason") != BROKEN_FILE).alias("rejected"),
    )


def _collect_load_counts(
    inspected: list[DataFrame], tables: list[PublishResult]
) -> list[LoadCounts]:
    counts_df = union_all(map(_aggregate_load_counts, inspected, ENTITIES))
    counts_by_entity = {entity: counts for entity, *counts in counts_df.collect()}

    def build_load_counts(result: PublishResult) -> LoadCounts:
        files, broken_files, records_read, rejected = counts_by_entity[result.table]
        return LoadCounts(
            entity=result.table,
            files=files,
            broken_files=broken_files,
            records_read=records_read,
            rejected=rejected,
            superseded=records_read - rejected - result.row_count,
            rows_written=result.row_count,
            control_total=float(result.control_total),
        )

    return [build_load_counts(result) for result in tables]
