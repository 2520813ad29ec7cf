"""Ad hoc SQL queries against the published gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans import gold
from gridlake.sources.silver import Source
from gridlake.storage.database import Database, Target

DEFAULT_CIRCUIT = "Quenmoor"

# Rank the few distinct win counts; rank() over all drivers would sort them in a single task.
LEADERBOARD_SQL = """
    WITH levels AS (
        SELECT wins, 1 + sum(count(*)) OVER (ORDER BY wins DESC) - count(*) AS wins_rank
        FROM IDENTIFIER(:performance)
        GROUP BY wins
    )
    SELECT drivers.*, levels.wins_rank
    FROM IDENTIFIER(:performance) AS drivers
    JOIN levels ON levels.wins = drivers.wins
    ORDER BY drivers.wins DESC
"""

CIRCUIT_RESULTS_SQL = (
    "SELECT * FROM IDENTIFIER(:results) WHERE circuit_short_name = :circuit"
)


def query_leaderboard(database: Database) -> DataFrame:
    """Return the published driver performance rows by descending wins. Ties share `wins_rank`."""
    table = database.resolve(gold.DRIVER_PERFORMANCE)
    return database.spark.sql(LEADERBOARD_SQL, {"performance": table})


def query_circuit_results(database: Database, circuit: str) -> DataFrame:
    """Return the published race results whose circuit name exactly matches `circuit`."""
    table = database.resolve(gold.RACE_RESULTS)
    return database.spark.sql(
        CIRCUIT_RESULTS_SQL, {"results": table, "circuit": circuit}
    )


def gold_sql_leaderboard(
    spark: SparkSession, source: Source, into: Target = None
) -> DataFrame:
    """Publish the driver performance table, then query the leaderboard."""
    database = Database.of(spark, into, "gold")
    gold.agg_driver_performance(spark, source, database)
    return query_leaderboard(database)


def gold_sql_circuit_results(
    spark: SparkSession,
    source: Source,
    circuit: str = DEFAULT_CIRCUIT,
    into: Target = None,
) -> DataFrame:
    """Publish the race results table, then query one circuit's results."""
    database = Database.of(spark, into, "gold")
    gold.fct_race_results(spark, source, database)
    return query_circuit_results(database, circuit)
