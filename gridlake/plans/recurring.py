"""Recurring incremental load that merges files landed since the last run into all nine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, isnull, lit

from gridlake.entities import ENTITIES, Entity
from gridlake.functions.numbers import zero_if_null
from gridlake.operators.conform import is_valid
from gridlake.operators.union import union_all
from gridlake.plans.gold import DRIVER_PERFORMANCE, GOLD_TABLES, publish_gold
from gridlake.plans.incremental import ResultsTable, SilverTable
from gridlake.plans.season import TABLES
from gridlake.session import map_concurrently
from gridlake.settings import require_settings
from gridlake.sources.landing import Landing
from gridlake.sources.records import parse_and_validate_records, set_aside
from gridlake.sources.silver import Silver
from gridlake.storage.database import Database
from gridlake.storage.layered import LayeredTable
from gridlake.storage.literals import create_local_dataframe
from gridlake.storage.scratch import passing_stages, staged

_QUARANTINE_SCHEMA = (
    "entity string, path string, record_index int, ingested_at timestamp, reason string,"
    " record string"
)


class RecurringLoad:
    """Keeps one season's silver tables in `folder`, and its `gold` database, up to date.

    Every step is idempotent, and files are marked as processed only at the end of a run.
    A failed run therefore loses no data: the next one reprocesses the same files.

    Attributes:
        quarantine: the corrupt files and rejected records of all runs.
    """

    def __init__(self, landing: Landing, season: int, folder: str, gold: Database):
        require_settings(
            landing=landing, season=season, folder=folder, gold_database=gold
        )
        spark = self._spark = landing.spark
        self._landing = landing
        self._season = season
        self._gold = gold
        self._silver = {
            entity: SilverTable(spark, f"{folder}/{entity.name}", entity)
            for entity in ENTITIES
        }
        self._results = ResultsTable(spark, f"{folder}/results")
        self._read_files = LayeredTable(
            spark, f"{folder}/read_files", "path string", ["path"]
        )
        self.quarantine = LayeredTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ["path"]
        )

    def silver(self) -> Silver:
        """Return the stored silver tables as a source for any report."""
        return Silver(lambda entity: self._silver[entity].table.read(), settled=True)

    def run(self) -> DataFrame:
        """Load the unprocessed files, and report on each of the nine tables.

        The report counts the `new_files`, the rows before and after, and the keys `inserted` and
        `deleted`. It scans whole tables, but is evaluated lazily, and is valid until the next run.
        """
        tables_before = self._tables()
        with passing_stages(self._spark):
            new_records = dict(
                zip(
                    ENTITIES, map_concurrently(self._spark, self._new_records, ENTITIES)
                )
            )
            files = union_all(
                df.select("entity", "path") for df in new_records.values()
            ).distinct()
            counts = dict(files.groupBy("entity").count().collect())
            if counts or self._read_files.is_new():
                self._merge(new_records)
                self._read_files.upsert(files)
        new_file_counts = {
            f"silver_{entity.name}": counts.get(entity.name, 0) for entity in ENTITIES
        }
        return self._report(new_file_counts, tables_before, self._tables())

    def _new_records(self, entity: Entity) -> DataFrame:
        files = self._landing.json_files(
            entity, self._season, without=self._read_files.read()
        )
        return staged(parse_and_validate_records(files, entity))

    def _merge(self, new_records: dict[Entity, DataFrame]) -> None:
        def get_valid_records(entity: Entity) -> DataFrame:
            return new_records[entity].filter(is_valid(entity))

        self.quarantine.upsert(union_all(map(set_aside, new_records.values())))
        map_concurrently(
            self._spark,
            lambda entity: self._silver[entity].absorb(get_valid_records(entity)),
            ENTITIES,
        )
        silver = self.silver()
        self._results.refresh(silver, get_valid_records)
        publish_gold(silver, self._gold, self._results.read())

    def _tables(self) -> dict[str, DataFrame]:
        tables = {
            f"silver_{entity.name}": table.read()
            for entity, table in self._silver.items()
        }
        if self._gold.has(DRIVER_PERFORMANCE):
            tables.update({name: self._gold.table(name) for name in GOLD_TABLES})
        return tables

    def _report(
        self,
        new_file_counts: dict[str, int],
        tables_before: dict[str, DataFrame],
        tables_after: dict[str, DataFrame],
    ) -> DataFrame:
        def compare_keys(name: str) -> DataFrame:
            key, control_expr = TABLES[name]
            after_df = tables_after[name].selectExpr(
                *key, "1 AS stays", f"double({control_expr}) AS control"
            )
            before_df = tables_before.get(name, tables_after[name].limit(0)).selectExpr(
                *key, "1 AS was"
            )
            aggs = (
                F.sum(column).alias(column) for column in ("was", "stays", "control")
            )
            comparison_df = union_all([after_df, before_df]).groupBy(*key).agg(*aggs)
            return comparison_df.drop(*key).withColumn("table_name", lit(name))

        rows = [(name, new_file_counts.get(name)) for name in TABLES]
        file_counts_df = create_local_dataframe(
            self._spark, rows, "table_name string, new_files bigint"
        )
        return (
            union_all([file_counts_df, *map(compare_keys, TABLES)])
            .groupBy("table_name")
            .agg(
                F.max("new_files").alias("new_files"),
                count("was").alias("rows_before"),
                count_if(isnull("was") & isnotnull("stays")).alias("inserted"),
                count_if(isnull("stays") & isnotnull("was")).alias("deleted"),
                count("stays").alias("rows_after"),
                zero_if_null(F.sum("control")).alias("control_total"),
            )
        )
