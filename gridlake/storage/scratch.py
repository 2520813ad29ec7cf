"""Scratch storage for intermediate results that must survive executor loss.

Results are stored under the shared folder set by `spark.checkpoint.dir`, in a subfolder that is
deleted when the application exits, or earlier with `passing_stages`. The setting is optional only
in local mode.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridlake.settings import MissingSettingError
from gridlake.storage.files import NO_SUCCESS_MARKER_OPTIONS, StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_staging_folder: ContextVar[StoragePath | None] = ContextVar(
    "passing_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder that all executors can read and write."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise MissingSettingError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is cleaned up when the application exits."""
    return f"{_get_session_folder(spark, get_shared_folder(spark)).location}/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Like `new_scratch_path`, but also create the folder."""
    return (
        _get_session_folder(spark, get_shared_folder(spark)).new_folder(prefix).location
    )


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> StoragePath:
    return StoragePath(spark, parent).temporary_folder("gridlake")


def staged(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet and read them back, truncating their lineage.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the optimizer accurate
    size statistics. Spark broadcasts the result only if it is under the broadcast threshold.
    """
    return _stage_as_parquet(_get_staging_folder(rows.sparkSession), rows)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a staging scope that deletes all data `staged` within it on exit.

    Yields a function that stages rows in the enclosing scope, for results needed after exit.
    """
    parent_folder = _get_staging_folder(spark)
    with parent_folder.passing_folder("passing") as folder:
        token = _active_staging_folder.set(folder)
        try:
            yield partial(_stage_as_parquet, parent_folder)
        finally:
            _active_staging_folder.reset(token)


def _get_staging_folder(spark: SparkSession) -> StoragePath:
    return _active_staging_folder.get() or _get_session_folder(
        spark, get_shared_folder(spark)
    )


def _stage_as_parquet(folder: StoragePath, rows: DataFrame) -> DataFrame:
    path = f"{folder.location}/stage-{uuid4().hex}"
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
