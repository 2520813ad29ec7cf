"""List, read and write whole files by exact name on the executors.

Spark's built-in sources skip files that are empty or whose name begins with '.' or '_', and its
writers generate their own file names. PyArrow file systems have neither limitation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from math import ceil, inf
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridlake.operators.partitioning import get_parallelism
from gridlake.storage.files import StoragePath
from gridlake.storage.literals import create_local_dataframe
from gridlake.storage.scratch import staged

# Staging locations for uncommitted files, used by Spark's writers and by this module.
_STAGING_DIR = "_temporary/0"
_UNCOMMITTED_PATH_PATTERN = r"(^|/)(_temporary/\d+|\.spark-staging-[^/]*)/"

# Folders at this depth (the round folders of a landing area) are listed in parallel across tasks.
_DISTRIBUTED_LISTING_DEPTH = 3
_ENTRIES_PER_BATCH = 10_000

# Target bytes per read task and per output batch. Each file adds a fixed open cost in bytes.
_TASK_BYTES = 128 << 20
_BATCH_BYTES = 2 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


class UnsupportedFileSystemError(OSError):
    """Raised when PyArrow has no file system for a location that Spark can read."""


class FileTree:
    """Distributed access to the files under `folder`, identified by relative `path`.

    Functions that run in tasks are nested so that workers do not need this package installed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        uri = self._folder.uri().replace("s3a://", "s3://", 1)
        try:
            self.store, self.root = FileSystem.from_uri(uri)
        except (pa.ArrowException, OSError) as error:
            raise UnsupportedFileSystemError(
                f"PyArrow cannot open {folder}: {error}"
            ) from error

    @classmethod
    def if_reachable(cls, spark: SparkSession, folder: str) -> FileTree | None:
        """Return a FileTree for `folder`, or None if PyArrow cannot open its file system."""
        try:
            return cls(spark, folder)
        except UnsupportedFileSystemError:
            return None

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Yield a new staging folder in `store` that is hidden from readers and deleted on exit."""
        with self._folder.passing_folder(".spark-staging") as folder:
            yield f"{self.root}/{folder.location.rpartition('/')[2]}"

    def listed(self, prefix: str = "") -> DataFrame:
        """Recursively list the `path` and `size` of committed files in the subfolder `prefix`."""
        fs, root = self.store, self.root
        schema = pa.schema({"path": pa.string(), "size": pa.int64()})

        def walk(path: str, max_depth: float) -> Iterator[dict]:
            """Yield files recursively. Folders at `max_depth` are yielded with a null size."""
            selector = FileSelector(f"{root}/{path}".rstrip("/"), allow_not_found=True)
            for entry in fs.get_file_info(selector):
                relative_path = entry.path[len(root) + 1 :]
                if (
                    entry.type == FileType.Directory
                    and relative_path.count("/") + 1 < max_depth
                ):
                    yield from walk(relative_path, max_depth)
                else:
                    yield {"path": relative_path, "size": entry.size}

        def expand_folders(entries_df: DataFrame, max_depth: float) -> DataFrame:
            def expand_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield batch.drop_null()
                    folders = batch["path"].filter(batch["size"].is_null()).to_pylist()
                    entries = (
                        entry for path in folders for entry in walk(path, max_depth)
                    )
                    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                        yield pa.RecordBatch.from_pylist(chunk, schema)

            return entries_df.mapInArrow(expand_partition, entries_df.schema)

        root_df = create_local_dataframe(
            self._spark, [(prefix.strip("/"), None)], "path string, size bigint"
        )
        partitioned_df = expand_folders(
            root_df, _DISTRIBUTED_LISTING_DEPTH
        ).repartition(get_parallelism(root_df), "path")
        return expand_folders(partitioned_df, inf).filter(
            ~col("path").rlike(_UNCOMMITTED_PATH_PATTERN)
        )

    def snapshot(self, prefix: str = "") -> DataFrame:
        """Materialize the current file listing and repartition it based on total file size."""
        observation = Observation()
        total_bytes = F.sum(col("size") + _FILE_OPEN_COST_BYTES).alias("bytes")
        files_df = staged(self.listed(prefix).observe(observation, total_bytes))
        num_tasks = ceil((observation.get["bytes"] or 0) / _TASK_BYTES)
        return files_df.repartition(max(num_tasks, get_parallelism(files_df)), "path")

    def read(self, files_df: DataFrame) -> DataFrame:
        """Return the `path` and `content` of each file in `files_df`, read in small batches."""
        fs, root = self.store, self.root

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                with fs.open_input_file(f"{root}/{path}") as file:
                    buffer.append({"path": path, "content": file.read()})
                    buffered_bytes += file.size() + _FILE_OPEN_COST_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

        contents_df = files_df.select("path").mapInArrow(
            read_files, "path string, content binary"
        )
        return contents_df.withColumn("content", col("content").cast("string"))

    def write(self, files_df: DataFrame) -> int:
        """Write each `content` to its `path`, skipping unchanged files. Return the number written.

        Each file is written atomically, so an interrupted copy can be resumed by rerunning it. A
        path that would escape the root folder fails the job.
        """
        fs, root = self.store, self.root

        def has_same_content(target_path: str, content: bytes) -> bool:
            if fs.get_file_info(target_path).size != len(content):
                return False
            with fs.open_input_file(target_path) as file:
                return file.read() == content

        def copy_if_changed(path: str, content: bytes) -> bool:
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"not a path inside the folder: {path!r}")
            target_path = f"{root}/{path}"
            staging_path = f"{root}/{_STAGING_DIR}/{uuid4().hex}"
            if has_same_content(target_path, content):
                return False
            for file_path in (staging_path, target_path):
                fs.create_dir(file_path.rpartition("/")[0])
            with fs.open_output_stream(staging_path, compression=None) as stream:
                stream.write(content)
            fs.move(staging_path, target_path)
            return True

        def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                copied_count = sum(
                    copy_if_changed(path.as_py(), content.as_py() or b"")
                    for path, content in zip(*batch)
                )
                yield pa.record_batch({"copied": [copied_count]})

        contents_df = files_df.select("path", col("content").cast("binary"))
        return (
            contents_df.mapInArrow(copy_files, "copied bigint")
            .agg(F.sum("copied"))
            .first()[0]
            or 0
        )
