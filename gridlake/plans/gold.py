"""Jobs that publish the gold tables.

Tables are written unsorted because storage does not preserve row order; the returned DataFrames are
sorted for display. Jobs publish to a scratch database if no target is given.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from gridlake.entities import CAR_KEY
from gridlake.plans import marts
from gridlake.plans.silver import publish_silver
from gridlake.session import run_concurrently
from gridlake.sources.silver import Silver, Source
from gridlake.storage.database import Database, PublishResult, Target
from gridlake.storage.literals import create_local_dataframe

DIM_DRIVERS = "dim_drivers"
DIM_CIRCUITS = "dim_circuits"
RACE_RESULTS = "fct_race_results"
PIT_STOP_ANALYSIS = "fct_pit_stop_analysis"
DRIVER_PERFORMANCE = "agg_driver_performance"


class AuditSpec(NamedTuple):
    """A table's `key` columns and the SQL expression summed to compute its `control` total."""

    key: tuple[str, ...]
    control: str


GOLD_TABLES = {
    DIM_DRIVERS: AuditSpec(("driver_number",), "int(team_name IS NOT NULL)"),
    RACE_RESULTS: AuditSpec(CAR_KEY, "total_laps"),
    PIT_STOP_ANALYSIS: AuditSpec(marts.TEAM_CIRCUIT_KEY, "total_pit_stops"),
    DRIVER_PERFORMANCE: AuditSpec(("driver_number",), "podiums"),
}


def dim_drivers(spark: SparkSession, source: Source, into: Target = None) -> DataFrame:
    """Publish each driver's details from their latest session and return them sorted by number."""
    drivers = marts.build_driver_dimension(Silver.of(spark, source))
    return _publish_and_read(DIM_DRIVERS, drivers, into).orderBy("driver_number")


def dim_circuits(spark: SparkSession, source: Source, into: Target = None) -> DataFrame:
    """Publish each circuit's latest name, session and race counts, and their dates."""
    return _publish_and_read(
        DIM_CIRCUITS, marts.build_circuit_dimension(Silver.of(spark, source)), into
    )


def fct_race_results(
    spark: SparkSession, source: Source, into: Target = None
) -> DataFrame:
    """Publish results per driver and race and return them sorted by race date and position."""
    results = marts.race_results(Silver.of(spark, source))
    return _publish_and_read(RACE_RESULTS, results, into).orderBy(
        "date_start", "final_position"
    )


def fct_pit_stop_analysis(
    spark: SparkSession, source: Source, into: Target = None
) -> DataFrame:
    """Publish pit stop counts and durations per team and circuit and return them fastest first."""
    analysis = marts.build_pit_stop_analysis(Silver.of(spark, source))
    return _publish_and_read(PIT_STOP_ANALYSIS, analysis, into).orderBy(
        "avg_pit_seconds"
    )


def agg_driver_performance(
    spark: SparkSession, source: Source, into: Target = None
) -> DataFrame:
    """Publish each driver's wins, podiums and averages and return them by descending wins."""
    performance = marts.build_driver_performance(
        marts.race_results(Silver.of(spark, source))
    )
    published = _publish_and_read(DRIVER_PERFORMANCE, performance, into)
    return published.orderBy(desc("wins"), "avg_final_position")


def _publish_and_read(table: str, df: DataFrame, into: Target) -> DataFrame:
    return Database.of(df.sparkSession, into, "gold").publish_and_read(table, df)


def publish_gold(
    source: Source, into: Database, results: DataFrame | None = None
) -> list[PublishResult]:
    """Rebuild the four gold tables from silver, reusing precomputed race `results` if provided.

    Downstream models read the newly written tables instead of recomputing them.
    """

    def publish(table: str, df: DataFrame) -> PublishResult:
        return into.publish(table, df, expr(GOLD_TABLES[table].control))

    silver = Silver.of(into.spark, source)
    dimension = publish(DIM_DRIVERS, marts.build_driver_dimension(silver))
    drivers = into.table(DIM_DRIVERS)
    facts = run_concurrently(
        into.spark,
        lambda: publish(RACE_RESULTS, results or marts.race_results(silver, drivers)),
        lambda: publish(
            PIT_STOP_ANALYSIS, marts.build_pit_stop_analysis(silver, drivers)
        ),
    )
    performance = marts.build_driver_performance(into.table(RACE_RESULTS))
    return [dimension, *facts, publish(DRIVER_PERFORMANCE, performance)]


def silver_to_gold(
    spark: SparkSession, source: Source, into: Target = None
) -> DataFrame:
    """Publish the four gold tables and report each table's row count and control total.

    `source` is the silver database; feeds are first published to a scratch silver database. The
    control totals count drivers with a team, laps, pit stops and podiums.
    """
    silver_database = source
    if not isinstance(source, Database):
        silver_database = Database.scratch(spark, "silver")
        publish_silver(source, silver_database)
    publish_results = publish_gold(silver_database, Database.of(spark, into, "gold"))
    report = [
        (result.table, result.row_count, int(result.control_total))
        for result in publish_results
    ]
    return create_local_dataframe(
        spark, report, "table_name string, row_count bigint, control_total bigint"
    )
