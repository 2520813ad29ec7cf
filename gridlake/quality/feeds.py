"""Audits of the raw feeds: rejected, duplicate, corrected and mispartitioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from gridlake.entities import (
    CAR_KEY,
    ENTITIES,
    LAP_KEY,
    LAPS,
    RACE_FEEDS,
    SECTOR_COLUMNS,
    SESSIONS,
    SPEED_COLUMNS,
    Entity,
)
from gridlake.functions.json_text import record_to_json
from gridlake.functions.numbers import zero_if_null
from gridlake.functions.times import MICROS_PER_HOUR, micros_between, to_utc_date
from gridlake.operators.conform import (
    has_key,
    is_valid,
    rejection_reason,
    tiebreak_order,
    typed,
    version_order,
)
from gridlake.operators.latest import latest_per_key
from gridlake.operators.ordered import running_exclusive, with_running_aggregates
from gridlake.operators.union import union_all
from gridlake.sources.feeds import Feeds, open_feeds
from gridlake.sources.silver import Silver
from gridlake.storage.database import Database, Target

QUARANTINE_TABLE = "silver_quarantine"

# HLL sketches with 2^14 registers estimate distinct counts with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def silver_quarantine(
    spark: SparkSession, source: str | Feeds, into: Target = None
) -> DataFrame:
    """Publish every raw row that fails silver validation, with the first rule it violates.

    The published table also stores the full row as JSON in `record`. Valid rows superseded by a
    newer version are not quarantined.
    """
    feeds = open_feeds(spark, source)
    rejected_df = union_all(
        _get_rejected_records(feeds(entity), entity) for entity in ENTITIES
    ).select(
        "entity", *LAP_KEY, "date_text", "measure", "ingested_at", "reason", "record"
    )
    database = Database.of(spark, into, "quarantine")
    return database.publish_and_read(QUARANTINE_TABLE, rejected_df).drop("record")


def _get_rejected_records(feed_df: DataFrame, entity: Entity) -> DataFrame:
    date_cols = [name for name in ("date", "date_start") if name in entity.columns]
    measure_cols = [entity.measure] if entity.measure else []
    typed_df = typed(feed_df.withColumn("raw", struct("*")), entity)
    return typed_df.filter(~is_valid(entity)).select(
        lit(entity.name).alias("entity"),
        *(name for name in LAP_KEY if name in entity.columns),
        *(col("raw")[name].cast("string").alias("date_text") for name in date_cols),
        *(col(name).cast("double").alias("measure") for name in measure_cols),
        "ingested_at",
        rejection_reason(entity).alias("reason"),
        record_to_json("raw").alias("record"),
    )


def ingest_audit(spark: SparkSession, source: str | Feeds) -> DataFrame:
    """Count total, rejected, current and superseded rows per entity, season and UTC ingest day."""
    silver = Silver.of(spark, source)
    total_count = F.sum("records")
    rejected_count = F.sum("rejected")
    current_count = zero_if_null(F.sum("current_rows"))
    return (
        union_all(_count_record_outcomes(silver, entity) for entity in ENTITIES)
        .groupBy("entity", "season", to_utc_date("ingested_at").alias("ingest_day"))
        .agg(
            total_count.alias("records"),
            rejected_count.alias("rejected"),
            current_count.alias("current_rows"),
            (total_count - rejected_count - current_count).alias("superseded"),
            count_distinct("session_key").alias("sessions"),
        )
    )


def _count_record_outcomes(silver: Silver, entity: Entity) -> DataFrame:
    """Count total and rejected records per ingest and session, and current ones in another row."""
    group_cols = "season", "ingested_at", "session_key"
    ingested_counts_df = (
        silver.records(entity)
        .groupBy(*group_cols)
        .agg(count("*").alias("records"), count_if(~is_valid(entity)).alias("rejected"))
    )
    versions_df = silver.gathered(silver.versions(entity), entity)
    current_counts_df = (
        latest_per_key(versions_df, entity.key, [*version_order(entity), "season"])
        .groupBy(*group_cols)
        .agg(count("*").alias("current_rows"))
    )
    return union_all([ingested_counts_df, current_counts_df]).withColumn(
        "entity", lit(entity.name)
    )


def race_feed_delays(spark: SparkSession, source: str | Feeds) -> DataFrame:
    """Return the ingest count and the delay from race end to first ingest, per race and feed.

    A feed that was never ingested has zero `ingests`. `hours_to_first` is null in that case or when
    the race has no valid end time, and negative if the feed was ingested before the race ended.
    """
    silver = Silver.of(spark, source)
    records_df = union_all(
        silver.records(entity).withColumn("entity", lit(entity.name))
        for entity in RACE_FEEDS
    )
    ingest_stats_df = (
        records_df.select("session_key", "entity", "ingested_at")
        .distinct()
        .groupBy("session_key", "entity")
        .agg(
            count("*").alias("ingests"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    delay_hours = micros_between("date_end", "first_ingested_at") / MICROS_PER_HOUR
    return (
        silver.races("date_end")
        .withColumn("entity", explode(lit([entity.name for entity in RACE_FEEDS])))
        .join(ingest_stats_df, ["session_key", "entity"], "left")
        .withColumns(
            {"ingests": zero_if_null("ingests"), "hours_to_first": delay_hours}
        )
    )


def session_year_mismatches(spark: SparkSession, source: str | Feeds) -> DataFrame:
    """Find session records whose season differs from their year, and flag unresolved mismatches."""
    silver = Silver.of(spark, source)
    season = col("season")
    mismatched_df = (
        silver.versions(SESSIONS)
        .filter(~season.eqNullSafe(col("year")))
        .groupBy("session_key", "season", "year")
        .agg(
            count("*").alias("records"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    current_df = silver.table(SESSIONS, "year").withColumnRenamed(
        "year", "current_year"
    )
    still_differs = ~season.eqNullSafe(col("current_year"))
    return mismatched_df.join(current_df, "session_key").withColumn(
        "still_differs", still_differs
    )


def lap_corrections(spark: SparkSession, source: str | Feeds) -> DataFrame:
    """Return lap time, sector time and speed changes between consecutive valid ingests of a lap."""
    silver = Silver.of(spark, source)
    fields = ["lap_duration", *SECTOR_COLUMNS, *SPEED_COLUMNS]
    laps_df = silver.gathered(silver.versions(LAPS), LAPS)
    versions_df = latest_per_key(
        laps_df, [*LAP_KEY, "ingested_at"], tiebreak_order(LAPS, fields)
    )
    with_previous_df = with_running_aggregates(
        versions_df.select(*LAP_KEY, "ingested_at", array(*fields).alias("new_value")),
        LAP_KEY,
        ["ingested_at"],
        {
            "previous_ingested_at": running_exclusive(last, "ingested_at"),
            "old_value": running_exclusive(last, "new_value"),
        },
        bound=silver.bound(CAR_KEY, LAPS),
    )
    version_key = *LAP_KEY, "ingested_at"
    unpivoted = inline(arrays_zip(lit(fields), "old_value", "new_value"))
    return (
        with_previous_df.filter("old_value != new_value")
        .select(
            *version_key,
            "previous_ingested_at",
            unpivoted.alias("field", "old_value", "new_value"),
        )
        .filter("NOT old_value <=> new_value")
        .select(*version_key, "field", "previous_ingested_at", "old_value", "new_value")
    )


def approx_feed_cardinality(spark: SparkSession, source: str | Feeds) -> DataFrame:
    """Return each race feed's exact row count and approximate distinct sessions, drivers and keys.

    Far more rows than keys indicates heavy duplication from reruns. Returns one row per season plus
    a total row with a null season, merged from the per-season sketches without a second scan.
    """
    silver = Silver.of(spark, source)
    ids_df = union_all(
        silver.records(entity).select(
            lit(entity.name).alias("entity"),
            "season",
            col("session_key").alias("sessions"),
            col("driver_number").alias("drivers"),
            when(has_key(entity), xxhash64(*entity.key)).alias("keys"),
        )
        for entity in RACE_FEEDS
    )
    sketch_cols = "sessions", "drivers", "keys"
    sketches_df = ids_df.groupBy("entity", "season").agg(
        count("*").alias("records"),
        *(hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in sketch_cols),
    )
    estimates = {name: hll_sketch_estimate(hll_union_agg(name)) for name in sketch_cols}
    return (
        sketches_df.withColumn("season", explode(array("season", lit(None))))
        .groupBy("entity", "season")
        .agg(
            F.sum("records").alias("records"),
            *(estimate.alias(f"approx_{name}") for name, estimate in estimates.items()),
        )
    )
