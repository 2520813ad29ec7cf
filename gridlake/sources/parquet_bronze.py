"""Reader for landing records converted to Parquet, stored in `ENTITY/season=YYYY[/round=RR]`."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gridlake.entities import Entity
from gridlake.functions.paths import extract_partition_number
from gridlake.sources.feeds import Feeds
from gridlake.storage.files import StoragePath
from gridlake.storage.literals import create_local_dataframe

_METADATA_SCHEMA = (
    "unfit_values map<string, string>, ingested_at timestamp, source_path string"
)


def open_parquet_bronze(
    spark: SparkSession, folder: str, season: int | None = None
) -> Feeds:
    """Open the bronze Parquet records for one or all seasons as feeds for any job or report.

    Other seasons' partitions are not listed, and an entity without a folder yields no rows.
    """

    @cache
    def read_feed(entity: Entity) -> DataFrame:
        path = f"{folder}/{entity.name}" + (
            "" if season is None else f"/season={season:d}"
        )
        schema = f"{entity.schema()}, {_METADATA_SCHEMA}"
        if StoragePath(spark, path).exists():
            df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
        else:
            df = create_local_dataframe(spark, [], schema)
        return df.withColumn(
            "season", extract_partition_number("source_path", "year", "int")
        )

    return read_feed
