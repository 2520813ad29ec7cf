"""Export of race results, standings and circuits as partitioned JSON for downstream systems."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gridlake.analytics.standings import compute_driver_standings
from gridlake.entities import SESSIONS
from gridlake.functions.paths import build_partition_path, round_label
from gridlake.operators.union import union_all
from gridlake.plans import marts
from gridlake.session import map_concurrently, run_concurrently
from gridlake.sources.silver import Silver, Source
from gridlake.storage.json_folders import overwrite_folder
from gridlake.storage.scratch import new_scratch_path, staged


def race_results_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export three datasets under `target` and return the number of records per folder.

    Race results go to `race_results/year=Y/round=RR`, standings to `driver_standings/year=Y`, and
    each circuit to `circuits/year=Y` for every year in which it has a session. Sessions without a
    year are not exported. A rerun fully overwrites each dataset, so no stale partitions remain.
    """
    target = target or new_scratch_path(spark, "export")
    silver = Silver.of(spark, source)
    sessions = silver.table(SESSIONS, "circuit_key", "year")
    circuit_years = sessions.select("circuit_key", "year").distinct()
    results, circuits = map_concurrently(
        spark,
        lambda rows: staged(rows.filter("year IS NOT NULL")),
        [
            silver.in_races(marts.race_results(silver), "year"),
            marts.build_circuit_dimension(silver).join(circuit_years, "circuit_key"),
        ],
    )
    results_with_round = results.withColumn("round", round_label("meeting_key"))
    exported = run_concurrently(
        spark,
        partial(
            _export_dataset, results_with_round, target, "race_results", "year", "round"
        ),
        partial(_export_dataset, circuits, target, "circuits", "year"),
        partial(_export_standings, results, target, "driver_standings"),
    )
    return (
        union_all(exported)
        .groupBy("entity", "year", "round")
        .agg(count("*").alias("records"))
        .withColumn(
            "folder", build_partition_path("entity", year="year", round="round")
        )
        .select("folder", "entity", "year", "records")
    )


def _export_dataset(rows: DataFrame, target: str, name: str, *levels: str) -> DataFrame:
    """Write a dataset and return each record's `entity` and partition columns (`levels`)."""
    overwrite_folder(rows, f"{target}/{name}", levels, rows.count())
    return rows.select(lit(name).alias("entity"), *levels)


def _export_standings(results: DataFrame, target: str, name: str) -> DataFrame:
    """Write each year's standings separately, as a partitioned write drops `year` from records."""
    counts_by_year = dict(results.groupBy("year").count().collect())
    standings = staged(
        compute_driver_standings(results, max(counts_by_year.values(), default=0))
    )

    def write_year(year: int) -> None:
        rows = standings.filter(col("year") == year)
        overwrite_folder(rows, f"{target}/{name}/year={year}", [], counts_by_year[year])

    overwrite_folder(standings.limit(0), f"{target}/{name}", ["year"], 0)
    map_concurrently(results.sparkSession, write_year, counts_by_year)
    return standings.select(lit(name).alias("entity"), "year")
