"""Ingest a season's calendar and the feeds of its finished races into the landing zone.

Landed files are immutable: every run appends files named after its UTC start time, and the silver
layer later selects the latest version of each record.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from gridlake.entities import ENTITIES, RACE_FEEDS, SESSIONS, Entity
from gridlake.functions.paths import build_partition_path, round_label
from gridlake.functions.times import as_utc
from gridlake.operators.joins import join_raw
from gridlake.operators.partitioning import get_parallelism
from gridlake.operators.union import union_all
from gridlake.session import map_concurrently, run_concurrently
from gridlake.settings import DEFAULT_AS_OF, DEFAULT_SEASON, require_settings
from gridlake.sources.feeds import Feeds, open_feeds, get_season_calendar
from gridlake.sources.landing import Landing
from gridlake.sources.records import typed_records
from gridlake.sources.silver import Silver, Source
from gridlake.storage.files import StoragePath
from gridlake.storage.json_folders import append_version
from gridlake.storage.literals import create_local_dataframe
from gridlake.storage.scratch import passing_stages, create_scratch_folder, staged

log = logging.getLogger(__name__)

# Requests a feed from the source by feed name and session key. Raises on failure.
RequestFn = Callable[[str, int], None]

_SPARK_ERRORS = PySparkException, Py4JJavaError
_RESPONSE_SCHEMA = (
    "session_key bigint, round string, entity string, status string, error string"
)


def finished_races(
    spark: SparkSession,
    source: Source,
    season: int = DEFAULT_SEASON,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the season's races that ended before `as_of`, with their round partition labels.

    A race with a missing or unparseable end time is treated as unfinished.
    """
    races = Silver.of(spark, source).races(
        "meeting_key", "circuit_short_name", "year", "date_end"
    )
    return races.where(
        (col("year") == season) & (col("date_end") < as_utc(as_of))
    ).select(
        "session_key",
        round_label("meeting_key").alias("round_label"),
        coalesce("circuit_short_name", lit("unknown")).alias("circuit"),
        "date_end",
    )


class SeasonIngest:
    """A single run that ingests a season's feeds from `source` into the existing `landing` folder.

    Races count as finished if they ended before `as_of`, which defaults to the run's start time.
    Failures are logged and isolated per race, no matter how many races fail. The run aborts only
    if the landing folder is not writable.

    If the source requires a request per feed, `request` is called on the executors in this order:
    drivers, laps, pit stops, positions. If it raises, that feed is marked as failed and the race's
    remaining feeds are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Feeds,
        landing: str,
        season: int = DEFAULT_SEASON,
        as_of: datetime | None = None,
        request: RequestFn | None = None,
    ):
        require_settings(source=source, landing=landing, season=season)
        self._landing = Landing(spark, landing)
        if self._landing.is_packed:
            raise ValueError(
                f"files added beside a packed landing table are never read: {landing}"
            )
        self.started_at = datetime.now(timezone.utc)
        self._spark = spark
        self._season = season
        self._request = request
        self._feeds = open_feeds(spark, source)
        self._races = finished_races(
            spark, self._feeds, season, as_of or self.started_at
        )

    def run(self) -> DataFrame:
        """Ingest the calendar and all feeds of finished races, and return counts per folder."""
        return (
            self._land_all()
            .where("status = 'landed'")
            .groupBy(self._folder_column(), "entity")
            .agg(
                F.sum("offered").alias("records"),
                count("session_key").alias("sessions"),
            )
        )

    def run_by_race(self) -> DataFrame:
        """Like `run`, but return one row per race and feed, including the `error` for failures.

        `status` is 'failed', 'skipped', 'empty' (no source records) or 'landed'.
        """
        record_count = when(col("status") == "landed", col("offered")).otherwise(0)
        feeds = self._land_all().where(col("entity") != SESSIONS.name)
        return feeds.withColumn("records", record_count).select(
            "session_key", "entity", self._folder_column(), "status", "records", "error"
        )

    def resume(self) -> DataFrame:
        """Ingest only the race feeds with no landed records yet, and report on every race feed.

        `status` is 'present', 'landed', 'missing' (no source records), 'failed' or 'skipped'.
        Existing feeds are detected from the landed records, since two races may share a folder.
        """

        def count_landed_records(entity: Entity) -> DataFrame:
            counts, uncounted = self._landing.session_counts(entity, self._season)
            return counts.unionByName(
                _per_session(typed_records(uncounted, entity, ["session_key"]))
            )

        source_count = col("offered")
        present_status = when(col("records_before") > 0, "present")
        status = coalesce(present_status, "status", when(source_count == 0, "missing"))
        plan = self._with_record_counts(
            self._offers(self._wanted()), count_landed_records, "records_before"
        )
        plan = staged(plan.withColumn("status", status))
        record_counts = (
            plan.where("status IS NULL").groupBy("entity").sum("offered").collect()
        )
        return self._land_feeds(plan, dict(record_counts)).select(
            "session_key",
            "entity",
            self._folder_column(),
            "status",
            "records_before",
            when(col("status") == "landed", source_count)
            .otherwise(0)
            .alias("records_added"),
        )

    def _land_all(self) -> DataFrame:
        """Write the calendar and all race feeds, and return their statuses and record counts.

        Writing does not need the counts, so they are added to the report rather than the plan.
        """
        land_feeds = partial(self._land_feeds, staged(self._wanted()), record_counts={})
        calendar, feeds = run_concurrently(self._spark, self._land_calendar, land_feeds)
        is_empty = (col("status") == "landed") & (col("offered") == 0)
        status = when(is_empty, "empty").otherwise(col("status"))
        return union_all([self._offers(feeds).withColumn("status", status), calendar])

    def _wanted(self) -> DataFrame:
        """Return a row per finished race and feed, with `status` and `error` on request failure."""
        races = self._races.select("session_key", col("round_label").alias("round"))
        if self._request:
            plan = staged(_send_requests(races, self._request))
            for failure in plan.where("status = 'failed'").toLocalIterator():
                _log_failure(failure.entity, failure.session_key, failure.error)
        else:
            feed_names = lit([feed.name for feed in RACE_FEEDS])
            null_str = lit(None).cast("string")
            plan = races.withColumns(
                dict(entity=explode(feed_names), status=null_str, error=null_str)
            )
        return plan

    def _offers(self, race_feeds: DataFrame) -> DataFrame:
        """Add an `offered` column with the source record count for each race and feed."""

        def count_source_records(entity: Entity) -> DataFrame:
            return _per_session(self._feeds(entity))

        return self._with_record_counts(race_feeds, count_source_records, "offered")

    def _with_record_counts(
        self, race_feeds: DataFrame, counts: Callable[[Entity], DataFrame], name: str
    ) -> DataFrame:
        def get_entity_counts(entity: Entity) -> DataFrame:
            return counts(entity).withColumn("entity", lit(entity.name))

        join_keys = ["session_key", "entity"]
        partial_counts = union_all(
            map_concurrently(self._spark, get_entity_counts, RACE_FEEDS)
        )
        totals = partial_counts.groupBy(join_keys).agg(F.sum("count").alias(name))
        return race_feeds.join(totals, join_keys, "left").fillna(0, name)

    def _land_calendar(self) -> DataFrame:
        calendar = get_season_calendar(self._feeds, self._season)
        if calendar.isEmpty():
            log.warning("the source has no sessions of %d", self._season)
        else:
            append_version(calendar, self._folder(SESSIONS), [], None, self.started_at)
        counts = calendar.groupBy("session_key").agg(count("*").alias("offered"))
        return counts.withColumns(
            {"entity": lit(SESSIONS.name), "status": lit("landed")}
        )

    def _land_feeds(self, plan: DataFrame, record_counts: dict[str, int]) -> DataFrame:
        """Write the pending race feeds (null `status`) and return `plan` with updated statuses.

        `record_counts` maps feed names to their pending record counts, where known.
        """
        pending = plan.where("status IS NULL")
        key = col("session_key")
        max_races_expr = greatest(
            *(count_if(col("entity") == feed.name) for feed in RACE_FEEDS)
        )
        max_races, min_key, max_key = pending.agg(
            max_races_expr, F.min(key), F.max(key)
        ).first()

        def land_entity(entity: Entity) -> DataFrame:
            races = pending.where(col("entity") == entity.name)
            rounds = races.select("session_key", "round")
            # Unlike the join, a range filter is pushed down so the scan can skip row groups.
            feed = self._feeds(entity).where(key.between(min_key, max_key))
            records = join_raw(feed, rounds, ["session_key"], "inner", max_races)
            return self._land_feed(
                entity, races, records, record_counts.get(entity.name)
            )

        results = map_concurrently(self._spark, land_entity, RACE_FEEDS)
        return union_all([plan.where("status IS NOT NULL"), *results])

    def _land_feed(
        self,
        entity: Entity,
        pending: DataFrame,
        records: DataFrame,
        record_count: int | None,
    ) -> DataFrame:
        """Write one feed for all its pending races, and return their rows with the final `status`.

        A race with no records cannot fail and is marked as landed.
        """
        landed = pending.withColumn("status", lit("landed"))
        if not record_count and records.isEmpty():
            log.info("no %s to land for %d", entity.name, self._season)
            return landed

        def write(df: DataFrame) -> None:
            append_version(
                df, self._folder(entity), ["round"], record_count, self.started_at
            )

        with suppress(*_SPARK_ERRORS):
            write(records)
            return landed

        failures = []
        with passing_stages(self._spark):
            # Unreadable session keys cannot be attributed to a single race, so they abort the run.
            races = staged(records.select("session_key").distinct())
            # Stage sorted records so each retry scans only its own races. If staging fails on a
            # read error, retries fall back to reading the source feed.
            with suppress(*_SPARK_ERRORS):
                records = staged(records.orderBy("session_key"))
            for session_key, error in _write_isolating_failures(write, records, races):
                self._check_writable(entity)
                _log_failure(entity.name, session_key, error)
                failures.append((session_key, error))
        errors = create_local_dataframe(
            self._spark, failures, "session_key bigint, error string"
        )
        status = when(isnull("error"), "landed").otherwise("failed")
        return (
            pending.drop("error")
            .join(errors, "session_key", "left")
            .withColumn("status", status)
        )

    def _check_writable(self, entity: Entity) -> None:
        """Attempt a test write and raise if the entity's landing folder is not writable."""
        with StoragePath(self._spark, self._folder(entity)).passing_folder(
            ".trial"
        ) as temp_dir:
            self._spark.range(1, numPartitions=1).write.mode("append").csv(
                temp_dir.location
            )

    def _folder(self, entity: Entity) -> str:
        return f"{self._landing.location}/{entity.name}/year={self._season:d}"

    def _folder_column(self) -> Column:
        return build_partition_path(
            "entity", year=lit(self._season), round="round"
        ).alias("folder")


def _per_session(records: DataFrame) -> DataFrame:
    return records.groupBy("session_key").count()


def _send_requests(races: DataFrame, request: RequestFn) -> DataFrame:
    """Request each race's feeds in order, skipping its remaining feeds after a failure."""
    feed_names = [entity.name for entity in RACE_FEEDS]

    def request_feeds(session_key: int) -> Iterator[tuple[str, str | None, str | None]]:
        for index, name in enumerate(feed_names):
            try:
                request(name, session_key)
            except Exception as error:
                yield name, "failed", f"{type(error).__name__}: {error}"
                yield from ((feed, "skipped", None) for feed in feed_names[index + 1 :])
                return
            yield name, None, None

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.itertuples(index=False)
            yield pd.DataFrame(
                (*race, *result)
                for race in rows
                for result in request_feeds(race.session_key)
            )

    return races.repartition(get_parallelism(races), "session_key").mapInPandas(
        process_batches, _RESPONSE_SCHEMA
    )


def _write_isolating_failures(
    write: Callable[[DataFrame], None], records: DataFrame, races: DataFrame
) -> Iterator[tuple[int, str]]:
    """Write the records of `races`, bisecting the session key range to isolate failures.

    Yields `(session_key, error)` for each race that cannot be written.
    """
    min_key, max_key = races.agg(F.min("session_key"), F.max("session_key")).first()
    try:
        write(records.where(col("session_key").between(min_key, max_key)))
        return
    except _SPARK_ERRORS as error:
        if min_key == max_key:
            yield min_key, f"{error!s:.500}"
            return
    in_lower_half = col("session_key") <= (min_key + max_key) // 2
    for predicate in (in_lower_half, ~in_lower_half):
        yield from _write_isolating_failures(write, records, races.where(predicate))


def _log_failure(feed: str, session_key: int, error: str) -> None:
    log.error("could not land the %s of session %d: %s", feed, session_key, error)


def season_ingest(
    spark: SparkSession,
    source: str | Feeds,
    landing: str | None = None,
    season: int = DEFAULT_SEASON,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest a season and return the record and session counts per folder.

    `landing` must already exist. Omit it for a trial run that writes to a scratch folder.
    """
    if landing is None:
        landing = create_scratch_folder(spark, "landing")
    return SeasonIngest(spark, source, landing, season, as_of).run()
