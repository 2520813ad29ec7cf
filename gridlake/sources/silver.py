"""Common read interface to the silver tables, whether cleaned on the fly or already published."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridlake.entities import CAR_KEY, ENTITIES, RACE, SESSIONS, Entity
from gridlake.operators.conform import typed, filter_valid_records, version_order
from gridlake.operators.hot_groups import gathered, get_max_group_size
from gridlake.operators.joins import KeyFilter, null_safe_join
from gridlake.operators.latest import latest_per_key
from gridlake.operators.partitioning import get_max_group_rows
from gridlake.operators.pruning import build_pruning_predicate
from gridlake.session import map_concurrently
from gridlake.sources.feeds import Feeds, open_feeds
from gridlake.storage.database import Database
from gridlake.storage.scratch import staged


class Silver:
    """Typed, valid records with one current row per key.

    Row counts and group sizes are cached, so reports that share an instance compute them only once.

    Args:
        read_records: returns an entity's typed records with their `ingested_at`.
        settled: whether the records are already validated and deduplicated by key.
    """

    def __init__(
        self, read_records: Callable[[Entity], DataFrame], settled: bool = False
    ):
        self.records = cache(read_records)
        self._settled = settled
        self._all_records = self.records
        self._sizes: dict[tuple[Entity, tuple[str, ...]], int] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Silver:
        """Open a folder of feeds, feeds that are already open, or a published silver database."""
        if isinstance(source, Silver):
            return source
        if isinstance(source, Database):
            return cls._of_tables(lambda entity: source.table(entity.name))
        feeds = open_feeds(spark, source)
        return cls(lambda entity: typed(feeds(entity), entity))

    @classmethod
    def _of_tables(cls, read_table: Callable[[Entity], DataFrame]) -> Silver:
        null_ingested_at = {"ingested_at": lit(None).cast("timestamp")}
        return cls(
            lambda entity: read_table(entity).withColumns(null_ingested_at),
            settled=True,
        )

    def cleaned_once(self) -> Silver:
        """Materialize the current rows in scratch space for repeated reads or writes.

        Like published tables, the result has no superseded versions and no ingest timestamps.
        """
        spark = self.records(SESSIONS).sparkSession
        tables = map_concurrently(
            spark, lambda entity: staged(self.table(entity)), ENTITIES
        )
        return self._of_tables(lambda entity: tables[ENTITIES.index(entity)])

    def of_part(self, subset: Feeds) -> Silver:
        """Return a view of a `subset` of these feeds, planned with the full feeds' statistics."""
        filtered = copy(self)
        filtered.records = cache(lambda entity: typed(subset(entity), entity))
        return filtered

    def versions(self, entity: Entity) -> DataFrame:
        """Return all valid records, including superseded versions.

        Queries unaffected by old versions, such as which keys exist or what came last, use these to
        avoid the deduplication shuffle.
        """
        df = self.records(entity)
        return df if self._settled else filter_valid_records(df, entity)

    def table(
        self, entity: Entity, *columns: str, together: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current row for each key, with the key and `columns` (default: all columns).

        Deduplication partitions rows by `together`, a subset of the key, so that windows,
        aggregations and joins on those columns need no second shuffle. Laps and positions are
        partitioned by car by default.
        """
        df = self.versions(entity)
        if not self._settled:
            df = self.gathered(df, entity, together)
            df = latest_per_key(df, entity.key, version_order(entity, columns))
        selected_cols = (*entity.key, *(columns or entity.columns))
        return df.selectExpr(
            *(name for name in entity.columns if name in selected_cols)
        )

    def races(self, *columns: str) -> DataFrame:
        """Return the key and `columns` of every race session."""
        sessions_df = self.table(SESSIONS, "session_type", *columns)
        return sessions_df.filter(col("session_type") == RACE).drop("session_type")

    def in_races(self, df: DataFrame, *columns: str) -> DataFrame:
        """Filter `df` to race sessions and add each race's `columns`."""
        return null_safe_join(df, self.races(*columns), "inner", ["session_key"])

    def restricted_to(self, key_filter: KeyFilter) -> Silver:
        """Return a view filtered to the given sessions, cars or laps before deduplication."""
        filtered = copy(self)
        filtered.records = cache(lambda entity: key_filter.keep(self.records(entity)))
        return filtered

    def narrowed_towards(self, key_filter: KeyFilter) -> Silver:
        """Apply `key_filter` if that needs no shuffle; otherwise return the tables unfiltered."""
        return self.restricted_to(key_filter) if key_filter.is_short else self

    def narrowed_towards_races(self, *entities: Entity) -> Silver:
        """Prefilter to a superset of the race rows, for queries that end with `in_races`.

        `entities` whose row counts are needed later are counted concurrently with the sessions.
        This is skipped when `settled` is true, since there is no deduplication to plan.
        """
        entities_to_count = (SESSIONS,) if self._settled else (SESSIONS, *entities)
        race_versions_df = self.records(SESSIONS).filter(col("session_type") == RACE)
        upper_bound, *_ = map_concurrently(
            race_versions_df.sparkSession, self.record_count, entities_to_count
        )
        return self.narrowed_towards(
            KeyFilter(race_versions_df.select("session_key"), upper_bound)
        )

    def of_sessions(self, session_filter: KeyFilter) -> Silver:
        """Filter like `restricted_to`, also pruning other sessions from scans and statistics."""
        predicate = build_pruning_predicate(session_filter.keys, "session_key")
        pruned = Silver(
            lambda entity: self.records(entity).filter(predicate), self._settled
        )
        return pruned.restricted_to(session_filter)

    def gathered(
        self, df: DataFrame, entity: Entity, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Co-locate rows by `group_cols` (default: car for dense entities) unless skewed."""
        group_cols = group_cols or (CAR_KEY if entity.dense else ())
        if not group_cols:
            return df
        return gathered(
            df, group_cols, self.bound(group_cols, entity), self.record_count(entity)
        )

    def record_count(self, entity: Entity) -> int:
        """Return the row count before cleaning, which Parquet footers provide without a scan."""
        if (entity, ()) not in self._sizes:
            self._sizes[entity, ()] = self._all_records(entity).count()
        return self._sizes[entity, ()]

    def bound(self, group_cols: Sequence[str], *entities: Entity) -> int:
        """Return an upper bound on the rows per `group_cols` group, summed across `entities`."""
        return sum(self._bound(entity, tuple(group_cols)) for entity in entities)

    def driver_bound(self, entity: Entity) -> int:
        """Return an upper bound on the entity's driver count, for groups of one row per driver."""
        df = self._all_records(entity)
        if (upper_bound := self.record_count(entity)) <= get_max_group_rows(df):
            return upper_bound
        return df.select("driver_number").distinct().count()

    def _bound(self, entity: Entity, group_cols: tuple[str, ...]) -> int:
        if (entity, group_cols) not in self._sizes:
            df = self._all_records(entity)
            upper_bound = self.record_count(entity)
            # Bounds are summed in pairs, so skip the scan only for counts within half the limit.
            if upper_bound > get_max_group_rows(df) // 2:
                upper_bound = get_max_group_size(
                    df.dropna(subset=group_cols), group_cols
                )
            self._sizes[entity, group_cols] = upper_bound
        return self._sizes[entity, group_cols]


Source = str | Feeds | Database | Silver
