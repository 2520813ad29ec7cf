"""End-to-end pipelines for one season, from the source or from landed files to gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridlake.entities import ENTITIES
from gridlake.operators.union import union_all
from gridlake.plans.bronze import convert_to_parquet
from gridlake.plans.gold import (
    DRIVER_PERFORMANCE,
    GOLD_TABLES,
    RACE_RESULTS,
    AuditSpec,
    publish_gold,
)
from gridlake.plans.ingest import SeasonIngest
from gridlake.plans.marts import race_results
from gridlake.plans.silver import load_season
from gridlake.settings import DEFAULT_AS_OF, DEFAULT_SEASON, require_settings
from gridlake.sources.feeds import Feeds
from gridlake.sources.landing import Landing
from gridlake.sources.parquet_bronze import open_parquet_bronze
from gridlake.sources.silver import Silver
from gridlake.storage.database import Database, Target
from gridlake.storage.scratch import create_scratch_folder, new_scratch_path

# Audit specs for the five silver and four gold tables, keyed by the table name used in reports.
TABLES = {
    **{
        f"silver_{entity.name}": AuditSpec(entity.key, entity.measure or "0")
        for entity in ENTITIES
    },
    **GOLD_TABLES,
}


def rebuild_season(
    landing: Landing, season: int, silver: Database, gold: Database
) -> dict[str, int]:
    """Overwrite the five silver and four gold tables, and return each table's row count.

    Every table depends only on the landed files and is fully overwritten, so a failed run can be
    retried. Gold is not modified until all of silver is written: a failed load leaves the previous
    gold tables readable and consistent with each other.
    """
    require_settings(
        landing=landing, season=season, silver_database=silver, gold_database=gold
    )
    load_counts = load_season(landing, season, silver)
    row_counts = {
        f"{silver.name}.{counts.entity}": counts.rows_written for counts in load_counts
    }
    for result in publish_gold(silver, gold):
        row_counts[f"{gold.name}.{result.table}"] = result.row_count
    return row_counts


def season_end_to_end(
    spark: SparkSession,
    landing: str,
    season: int = DEFAULT_SEASON,
    silver: Target = None,
    gold: Target = None,
) -> DataFrame:
    """Rebuild a season, by default into scratch databases; return its driver performance table."""
    silver = Database.of(spark, silver, "silver")
    gold = Database.of(spark, gold, "gold")
    rebuild_season(Landing(spark, landing), season, silver, gold)
    return gold.table(DRIVER_PERFORMANCE)


def season_source_to_gold(
    spark: SparkSession,
    source: str | Feeds,
    landing: str | None = None,
    season: int = DEFAULT_SEASON,
    as_of: datetime = DEFAULT_AS_OF,
    silver: Target = None,
    gold: Target = None,
) -> DataFrame:
    """Ingest a season, rebuild it from the landed files alone, and return its race results.

    Each table's row count is logged. A rerun appends files and produces the same tables. The
    landing folder must exist. If it or the databases are omitted, scratch locations are used.
    """
    require_settings(as_of=as_of)
    silver = Database.of(spark, silver, "silver")
    gold = Database.of(spark, gold, "gold")
    if landing is None:
        landing = create_scratch_folder(spark, "landing")
    SeasonIngest(spark, source, landing, season, as_of).run()
    rebuild_season(Landing(spark, landing), season, silver, gold)
    return gold.table(RACE_RESULTS)


def compute_table_totals(silver: Database, gold: Database) -> DataFrame:
    """Return the current `row_count` and `control_total` of each of the nine tables."""

    def compute_totals(name: str) -> DataFrame:
        df = (gold if name in GOLD_TABLES else silver).table(
            name.removeprefix("silver_")
        )
        control_expr = (
            f"double(coalesce(sum({TABLES[name].control}), 0)) AS control_total"
        )
        return df.selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", control_expr
        )

    return union_all(map(compute_totals, TABLES))


def season_results_via_parquet(
    spark: SparkSession,
    landing: str,
    season: int = DEFAULT_SEASON,
    target: str | None = None,
) -> DataFrame:
    """Convert a season's landed files to Parquet and compute the race results from the output.

    The results match a rebuild from the JSON files, which do not need to be parsed again.
    """
    target = target or new_scratch_path(spark, "bronze")
    convert_to_parquet(spark, landing, target, season)
    return race_results(Silver.of(spark, open_parquet_bronze(spark, target, season)))
