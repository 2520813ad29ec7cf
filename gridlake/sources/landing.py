"""The landing area, read in place as rows of `path` and `content`.

It is either a folder tree `ENTITY/year=YYYY[/round=RR]/STAMP.json` or, since millions of small
files are slow to list, the same files packed into a Parquet table with those two columns. Both
layouts share one interface. A tree is listed and read on the executors, because Spark's file source
skips some files and collects the listing of all the others on the driver.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from gridlake.entities import Entity
from gridlake.functions.paths import is_json_lines_file
from gridlake.operators.joins import KeyFilter
from gridlake.operators.partitioning import get_parallelism
from gridlake.operators.pruning import build_pruning_predicate
from gridlake.settings import require_settings
from gridlake.sources.feeds import stream_table
from gridlake.storage.files import StoragePath
from gridlake.storage.json_folders import count_records_by_key
from gridlake.storage.literals import create_local_dataframe
from gridlake.storage.scratch import staged
from gridlake.storage.trees import FileTree, UnsupportedFileSystemError

log = logging.getLogger(__name__)

FILE_SCHEMA = "path string, content string"
PACKED_TABLE = "bronze_files.parquet"
JSON_SUFFIX = ".json"

_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}

# Spark's file source ignores or decompresses files matching this pattern, and skips empty files.
_IGNORED_PATH_PATTERN = (
    r"(?i)(^|/)[._]|\._COPYING_(/|$)|\.(bz2|deflate|gz|gzip|lz4|snappy|zstd?)$"
)


class Landing:
    """Reads the landing area in `folder` from its packed table if present, else its folder tree."""

    def __init__(self, spark: SparkSession, folder: str):
        require_settings(landing=folder)
        self.spark = spark
        self._root = StoragePath(spark, folder)
        if not self._root.exists():
            raise FileNotFoundError(f"the landing folder does not exist: {folder}")
        self.location = self._root.location
        self._table = self._root / PACKED_TABLE
        self.is_packed = self._table.exists()

    def files(self, prefix: str = "", without: DataFrame | None = None) -> DataFrame:
        """Read all files under `prefix`, loadable or not. A missing subfolder yields no rows.

        Files whose `path` is listed in `without` are excluded before their content is read.
        """
        if self.is_packed:
            packed_df = self.spark.read.schema(FILE_SCHEMA).parquet(
                self._table.location
            )
            files_df = (
                packed_df.filter(col("path").startswith(prefix))
                if prefix
                else packed_df
            )
            return _exclude_files(files_df, without)
        folder = self._root / prefix
        if not folder.exists():
            return create_local_dataframe(self.spark, [], FILE_SCHEMA)
        if not self._tree:
            scanned_df = self._as_files(
                self.spark.read.text(folder.location, **_WHOLE_FILE_OPTIONS)
            )
            return _exclude_files(scanned_df, without)
        if without is None:
            return _jsonl_to_arrays(self._tree.read(self._tree.snapshot(prefix)))
        paths_df = self._tree.listed(prefix).join(without, "path", "left_anti")
        return _jsonl_to_arrays(
            self._tree.read(paths_df.repartition(get_parallelism(paths_df), "path"))
        )

    def passed_over(self, prefix: str) -> DataFrame:
        """Read the files in a tree that Spark's batch and streaming sources skip or decompress."""
        if self.is_packed or not self._tree:
            return create_local_dataframe(self.spark, [], FILE_SCHEMA)
        is_skipped = col("path").rlike(_IGNORED_PATH_PATTERN) | (col("size") == 0)
        return _jsonl_to_arrays(
            self._tree.read(self._tree.listed(prefix).filter(is_skipped))
        )

    def json_files(
        self,
        entity: Entity,
        season: int | None = None,
        without: DataFrame | None = None,
    ) -> DataFrame:
        """Read an entity's JSON files for one or all seasons, without listing other folders."""
        files_df = self.files(_build_path_prefix(entity, season), without)
        return files_df.filter(col("path").endswith(JSON_SUFFIX))

    def session_counts(
        self, entity: Entity, season: int
    ) -> tuple[DataFrame, DataFrame]:
        """Count the records in `json_files` at read time, where possible.

        Returns a `count` per counted file and `session_key`, and the remaining uncounted files.
        """
        prefix = _build_path_prefix(entity, season)
        if self.is_packed or not (self._root / prefix).exists() or not self._tree:
            empty_df = create_local_dataframe(
                self.spark, [], "session_key bigint, count bigint"
            )
            return empty_df, self.json_files(entity, season)
        files_df = self._tree.snapshot(prefix).filter(col("path").endswith(JSON_SUFFIX))
        counts_df = staged(count_records_by_key(self._tree, files_df, "session_key"))
        uncounted_df = counts_df.filter("count IS NULL").repartition(
            get_parallelism(counts_df), "path"
        )
        return counts_df.filter("count IS NOT NULL").drop("path"), _jsonl_to_arrays(
            self._tree.read(uncounted_df)
        )

    def stream(self, reader: DataStreamReader, entity: Entity) -> DataFrame:
        """Stream an entity's JSON files for all seasons, except those returned by `passed_over`."""
        if self.is_packed:
            files_df = stream_table(reader.schema(FILE_SCHEMA), self._table.location)
        else:
            # Use a glob so that the folder need not exist until the first file arrives.
            folder_glob = f"{self.location}/{{{entity.name}}}"
            files_df = self._as_files(reader.text(folder_glob, **_WHOLE_FILE_OPTIONS))
        path = col("path")
        return files_df.filter(
            path.startswith(f"{entity.name}/") & path.endswith(JSON_SUFFIX)
        )

    @cached_property
    def _tree(self) -> FileTree | None:
        try:
            return FileTree(self.spark, self.location)
        except UnsupportedFileSystemError as error:
            log.warning(
                "empty files and names beginning with '.' or '_' are not seen: %s",
                error,
            )
            return None

    def _as_files(self, text_df: DataFrame) -> DataFrame:
        """Convert a `wholetext` scan to rows of relative `path` and `content`."""
        root_pattern = f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{self._root.depth()}}}/"
        relative_path = regexp_replace("_metadata.file_path", root_pattern, "")
        # Escape plus signs: they are literal in a URI, but `url_decode` turns them into spaces.
        path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
        files_df = text_df.select(path.alias("path"), col("value").alias("content"))
        return _jsonl_to_arrays(
            files_df.filter(~col("path").rlike(_IGNORED_PATH_PATTERN))
        )


def _build_path_prefix(entity: Entity, season: int | None) -> str:
    return f"{entity.name}/" if season is None else f"{entity.name}/year={season:d}/"


def _jsonl_to_arrays(files_df: DataFrame) -> DataFrame:
    """Convert the ingest job's JSON Lines files to JSON arrays, matching all other files."""
    content = col("content")
    # Trimming indexes every character of a file, so slice off the usual trailing newline as a byte.
    sliced = substring(content.cast("binary"), 1, octet_length(content) - 1).cast(
        "string"
    )
    trimmed = when(content.endswith("}\n"), sliced).otherwise(btrim(content, lit("\n")))
    joined_lines = replace(trimmed, lit("\n"), lit(","))
    is_jsonl = is_json_lines_file("path") & content.startswith("{")
    json_array = when(is_jsonl, concat(lit("["), joined_lines, lit("]"))).otherwise(
        content
    )
    return files_df.withColumn("content", json_array)


def _exclude_files(files_df: DataFrame, without: DataFrame | None) -> DataFrame:
    if without is None:
        return files_df
    path_filter = KeyFilter(files_df.select("path").join(without, "path", "left_anti"))
    return path_filter.keep(
        files_df.filter(build_pruning_predicate(path_filter.keys, "path"))
    )
