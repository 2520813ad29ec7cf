"""Publish DataFrames as catalog tables."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from gridlake.entities import CAR_KEY
from gridlake.settings import require_settings
from gridlake.storage.commits import CommitLog
from gridlake.storage.files import StoragePath
from gridlake.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Metrics collected during a single table write."""

    table: str
    row_count: int
    control_total: float


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are overwritten atomically.

    Writes alternate between two slot folders per table, registered as `TABLE__0` and `TABLE__1`.
    The table name is a view, which a single statement switches to the new slot once it is fully
    written. Readers therefore always see a complete old or new version, even after a failure. A
    running query stays valid through the next overwrite, but not the one after.

    Attributes:
        name: the database name in the catalog.
        warehouse: the root folder for `NAME.db/TABLE`. If omitted, the catalog chooses the
            location. If set, later sessions can find the tables without a persistent catalog.
        format: any table format available on the cluster.
        buckets: if set, tables containing the car key are bucketed by it into this many buckets,
            so joins and aggregations by car avoid a shuffle. Later sessions benefit only with a
            persistent catalog, and the format must support bucketing.
    """

    spark: SparkSession
    name: str
    warehouse: str | None = None
    format: str = "parquet"
    buckets: int = 0

    def __post_init__(self) -> None:
        require_settings(database=self.name)
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(f"not a valid database name: {self.name!r}")

    @classmethod
    def of(cls, spark: SparkSession, target: Target, prefix: str) -> Database:
        """Resolve a Database or database name. For None, use a scratch database with `prefix`."""
        if target is None:
            return cls.scratch(spark, prefix)
        return cls(spark, target) if isinstance(target, str) else target

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Database:
        """Return a uniquely named database in scratch space, so a trial run overwrites nothing."""
        return cls(
            spark, f"{prefix}_{uuid4().hex[:12]}", new_scratch_path(spark, "warehouse")
        )

    def publish(
        self, table: str, df: DataFrame, control_col: Column | None = None
    ) -> PublishResult:
        """Overwrite the data and schema of `table`, creating the database if needed.

        The row count and the sum of `control_col` are observed during the write. The row count is
        also logged.
        """
        self._create()
        is_bucketed = self.buckets and set(CAR_KEY) <= set(df.columns)
        if is_bucketed:
            df = df.repartition(self.buckets, *CAR_KEY)
        observation = Observation()
        observed_df = df.observe(
            observation,
            count("*").alias("row_count"),
            F.sum(lit(0) if control_col is None else control_col).alias(
                "control_total"
            ),
        )
        writer = observed_df.write.format(self.format).mode("overwrite")
        if is_bucketed:
            writer = writer.bucketBy(self.buckets, *CAR_KEY)
        folder = self._table_folder(table)
        commit_log = CommitLog(folder)
        current_slot = commit_log.last()
        if current_slot is not None:
            # Repair the view in case a previous run committed but failed before switching it.
            self._show(table, current_slot)
        next_slot = 1 if current_slot == 0 else 0
        writer = writer.options(
            path=f"{folder.location}/{next_slot}", overwriteSchema="true"
        )
        writer.saveAsTable(f"{self.name}.{table}__{next_slot}")
        commit_log.add(next_slot)
        self._show(table, next_slot)
        metrics = observation.get
        log.info("published %s.%s: %d rows", self.name, table, metrics["row_count"])
        return PublishResult(table, metrics["row_count"], metrics["control_total"] or 0)

    def publish_and_read(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite `table` and read it back."""
        self.publish(table, df)
        return self.spark.table(f"{self.name}.{table}")

    def has(self, table: str) -> bool:
        """Return whether `table` has been published."""
        if not self.warehouse:
            return self.spark.catalog.tableExists(f"{self.name}.{table}")
        return CommitLog(self._table_folder(table)).last() is not None

    def table(self, table: str) -> DataFrame:
        """Read a published table."""
        return self.spark.table(self.resolve(table))

    def resolve(self, table: str) -> str:
        """Return the qualified table name, registering a table from an earlier session if needed."""
        qualified_name = f"{self.name}.{table}"
        if self.warehouse and not self.spark.catalog.tableExists(qualified_name):
            if (slot := CommitLog(self._table_folder(table)).last()) is None:
                raise FileNotFoundError(
                    f"{qualified_name} has not been published to {self.warehouse}"
                )
            self._create()
            self._show(table, slot)
        return qualified_name

    def register_tables(self) -> None:
        """Register all tables that earlier sessions published to the warehouse in the catalog."""
        if self.warehouse:
            for table in filter(
                self.has, StoragePath(self.spark, self._folder).folder_names()
            ):
                self.resolve(table)

    def _show(self, table: str, slot: int) -> None:
        """Create or alter the table's view to point at the given slot."""
        catalog = self.spark.catalog
        view = f"{self.name}.{table}"
        if not catalog.tableExists(f"{view}__{slot}"):
            path = f"{self._table_folder(table).location}/{slot}"
            catalog.createTable(f"{view}__{slot}", path, self.format)
        ddl_command = "ALTER" if catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{ddl_command} VIEW {view} AS SELECT * FROM {view}__{slot}")

    def _table_folder(self, table: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._folder}/{table}")

    @cached_property
    def _folder(self) -> str:
        """The absolute database path. The catalog would resolve a relative one in its own warehouse."""
        if not self.warehouse:
            return unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        return StoragePath(self.spark, f"{self.warehouse}/{self.name}.db").absolute()

    def _create(self) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS {self.name}"
        if self.warehouse:
            self.spark.sql(f"{statement} LOCATION :folder", {"folder": self._folder})
        else:
            self.spark.sql(statement)


Target = Database | str | None
