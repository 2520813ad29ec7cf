"""Raw source feeds: one unmodified Parquet table `raw_ENTITY.parquet` per entity.

Each row includes the `season` it was fetched for and its `ingested_at`. Feeds are append-only, so a
record may appear many times, with identical or different values.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from gridlake.entities import SESSIONS, Entity

Feeds = Callable[[Entity], DataFrame]


def feed_schema(entity: Entity) -> str:
    """Return the DDL schema of an entity's feed table."""
    columns = {**entity.feed_columns, "season": "int", "ingested_at": "timestamp"}
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def feed_path(folder: str, entity: Entity) -> str:
    """Return the path of the file or folder that holds an entity's feed."""
    return f"{folder}/raw_{entity.name}.parquet"


def open_feeds(spark: SparkSession, source: str | Feeds) -> Feeds:
    """Return a reader for the feeds in a folder, or `source` itself if it is already a reader."""
    if callable(source):
        return source

    @cache
    def read_feed(entity: Entity) -> DataFrame:
        return spark.read.schema(feed_schema(entity)).parquet(feed_path(source, entity))

    return read_feed


def get_season_calendar(feeds: Feeds, season: int) -> DataFrame:
    """Return the raw session records whose `year` column equals `season`."""
    return feeds(SESSIONS).filter(col("year") == season)


def filter_feeds_by_session(feeds: Feeds, *session_keys: int) -> Feeds:
    """Filter the feeds to the given sessions. Predicate pushdown skips unrelated row groups."""
    return lambda entity: feeds(entity).filter(col("session_key").isin(*session_keys))


def stream_feed(reader: DataStreamReader, folder: str, entity: Entity) -> DataFrame:
    """Stream an entity's feed as files are added to it."""
    return stream_table(reader.schema(feed_schema(entity)), feed_path(folder, entity))


def stream_table(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream a Parquet table. The path is passed as a glob, so it can be a file or a folder."""
    parent, separator, name = path.rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
