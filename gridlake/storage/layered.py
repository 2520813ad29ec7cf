"""A merge-on-read Parquet table that writes changed rows incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridlake.operators.joins import null_safe_join
from gridlake.operators.pruning import build_pruning_predicate
from gridlake.operators.union import union_all
from gridlake.storage.commits import CommitLog
from gridlake.storage.files import NO_SUCCESS_MARKER_OPTIONS, StoragePath
from gridlake.storage.literals import create_local_dataframe

Revision = Callable[[DataFrame], DataFrame]


class Layer(NamedTuple):
    """Metadata for one layer: its `slot=N` folder number and row count."""

    slot: int
    rows: int


class LayeredTable:
    """A table supporting upserts by `key`, for clusters without a transactional table format.

    Each change is written as a new layer that supersedes older rows with the same keys, and becomes
    visible once recorded in the commit log. A layer is compacted with all newer layers once they
    hold at least as many rows in total, keeping the layer count and write amplification logarithmic.
    Layers are sorted by key so that lookups can skip row groups. Slot folders are reused.

    Only one writer at a time is supported. A DataFrame read from the table stays valid through the
    next write, but not the one after.

    Args:
        schema: the table schema, as a DDL string.
        key: the upsert key columns, compared with null-safe equality. Rows sharing a key are
            replaced together. Each key is expected to have few rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self._spark = spark
        self._folder = folder
        self._commits = CommitLog(StoragePath(spark, folder))
        self._no_rows = create_local_dataframe(spark, [], f"{schema}, _deleted boolean")
        self.key = list(key)
        self.columns = self._no_rows.columns[:-1]

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self.layers()

    def layers(self) -> list[Layer]:
        """Return the active layers, oldest first."""
        return [Layer(*layer) for layer in self._commits.last() or []]

    def read(self, key_filter: Revision | None = None) -> DataFrame:
        """Read the current rows, applying the optional `key_filter` before any shuffle."""
        return self._live(self._merged(self.layers(), key_filter))

    def lookup(
        self, keys_df: DataFrame, key_filter: Revision | None = None
    ) -> DataFrame:
        """Return the rows matching `keys_df`, whose columns must be all or part of the key."""
        layers = self.layers()
        df = self._stacked(layers, key_filter)
        for key_col in self.key[:2]:
            if key_col in keys_df.columns:
                df = df.filter(build_pruning_predicate(keys_df, key_col))
        return self._live(
            self._uppermost(null_safe_join(df, keys_df.distinct(), "left_semi"), layers)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._commits.add([self._written(df.select(self.columns), self.layers())])

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing existing rows with the same keys."""
        self._add(df.select(self.columns))

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the keys in `keys_df` and upsert `df` in a single commit."""
        tombstones_df = keys_df.select(*self.key, lit(True).alias("_deleted"))
        self._add(union_all([df.select(self.columns), tombstones_df]))

    def fold(
        self, df: DataFrame, merge_fn: Revision, key_filter: Revision | None = None
    ) -> None:
        """Union `df` with the existing rows for its keys, apply `merge_fn` and upsert the result.

        If given, `key_filter` restricts which existing rows are looked up.
        """
        updates_df = df.select(self.columns)
        if not self.is_new():
            updates_df = self.lookup(
                updates_df.select(self.key), key_filter
            ).unionByName(updates_df)
        self.upsert(merge_fn(updates_df))

    def _add(self, df: DataFrame) -> None:
        layers = self.layers()
        layers.append(self._written(df, layers))
        if len(layers) > 1 and not layers[-1].rows:
            return
        for index, layer in enumerate(layers[:-1]):
            if (
                sum(newer_layer.rows for newer_layer in layers[index + 1 :])
                >= layer.rows
            ):
                merged_df = self._merged(layers[index:])
                layers[index:] = [
                    self._written(merged_df if index else self._live(merged_df), layers)
                ]
                break
        self._commits.add(layers)

    def _written(self, df: DataFrame, active_layers: Sequence[Layer]) -> Layer:
        slot = next(
            slot
            for slot in count()
            if all(slot != layer.slot for layer in active_layers)
        )
        observation = Observation()
        sorted_df = df.orderBy(self.key).observe(
            observation, F.count("*").alias("rows")
        )
        sorted_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(
            self._path(slot)
        )
        return Layer(slot, observation.get["rows"])

    def _path(self, slot: int) -> str:
        return f"{self._folder}/rows/slot={slot}"

    def _stacked(
        self, layers: Sequence[Layer], key_filter: Revision | None
    ) -> DataFrame:
        """Union the layers, tagging each row with its layer index as `_height`."""
        reader = self._spark.read.schema(self._no_rows.schema)
        layer_dfs = [reader.parquet(self._path(layer.slot)) for layer in layers] or [
            self._no_rows
        ]
        union_df = union_all(
            df.withColumn("_height", lit(i)) for i, df in enumerate(layer_dfs)
        )
        return key_filter(union_df) if key_filter else union_df

    def _uppermost(self, union_df: DataFrame, layers: Sequence[Layer]) -> DataFrame:
        if len(layers) < 2:
            return union_df.drop("_height")
        latest_layer = F.max("_height").over(Window.partitionBy(*self.key))
        return (
            union_df.withColumn("_top", latest_layer)
            .filter("_height = _top")
            .drop("_height", "_top")
        )

    def _merged(
        self, layers: Sequence[Layer], key_filter: Revision | None = None
    ) -> DataFrame:
        """Merge the layers, keeping the latest rows for each key.

        The base layer is larger than all others combined, so it is anti-joined rather than sorted.
        """
        base_df = self._stacked(layers[:1], key_filter).drop("_height")
        if len(layers) < 2:
            return base_df
        updates_df = self._stacked(layers[1:], key_filter)
        unchanged_df = null_safe_join(base_df, updates_df.select(self.key), "left_anti")
        return unchanged_df.unionByName(self._uppermost(updates_df, layers[1:]))

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("_deleted IS NULL").select(self.columns)
