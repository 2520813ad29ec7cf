"""Parse landing files into records."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)

from gridlake.entities import ENTITIES, Entity
from gridlake.functions import paths
from gridlake.functions.json_text import (
    parse_object_array,
    record_to_json,
    build_string_schema,
    text_objects,
)
from gridlake.functions.times import floor_timestamp
from gridlake.operators.conform import rejection_reason, typed
from gridlake.operators.partitioning import ensure_parallelism
from gridlake.sources.landing import JSON_SUFFIX

BROKEN_FILE = "broken_file"


def add_path_metadata(files_df: DataFrame) -> DataFrame:
    """Add `entity`, `season`, `round_number` and `ingested_at`, extracted from each file's path."""
    return files_df.withColumns(_path_columns())


@cache
def _path_columns() -> dict[str, Column]:
    return {
        "entity": paths.extract_entity("path"),
        "season": paths.extract_partition_number("path", "year", "int"),
        "round_number": paths.extract_partition_number("path", "round", "bigint"),
        "ingested_at": paths.ingest_time("path"),
    }


def is_loadable() -> Column:
    """Return a predicate matching the files the loaders read: JSON files of a known entity."""
    entity_names = [entity.name for entity in ENTITIES]
    return col("path").endswith(JSON_SUFFIX) & paths.extract_entity("path").isin(
        entity_names
    )


def repartition_for_parsing(files_df: DataFrame) -> DataFrame:
    """Ensure enough partitions, as one highly compressed JSON split can take minutes to parse."""
    return ensure_parallelism(files_df, col("path"))


def explode_records(files_df: DataFrame, record_array: Column) -> DataFrame:
    """Explode each file's parsed `record_array` into rows of `record_index` and `record`.

    The files' other columns are preserved. A file without records yields one row with a null index,
    where `broken` distinguishes a malformed file from an empty array.
    """
    return (
        repartition_for_parsing(files_df)
        .withColumn("records", record_array)
        .withColumn("broken", isnull("records"))
        .select("*", posexplode_outer("records").alias("record_index", "record"))
        .drop("content", "records")
    )


def parse_text_records(files_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse the records of well-formed files, with `fields` as strings in the `record` struct."""
    records_df = explode_records(files_df, text_objects("content", *fields))
    return records_df.filter("record_index IS NOT NULL").drop("broken")


def typed_records(
    files_df: DataFrame, entity: Entity, fields: Iterable[str] = ()
) -> DataFrame:
    """Parse like `parse_text_records`, adding path metadata and typed `fields` (default: all)."""
    records_df = _parse_typed_elements(files_df, entity, list(fields or entity.columns))
    return records_df.filter("record_index IS NOT NULL").drop("broken")


def parse_and_validate_records(files_df: DataFrame, entity: Entity) -> DataFrame:
    """Return typed records with their validation result, plus one row per file without records.

    `reason` is null for valid records and empty files. Rejected records retain their raw values as
    JSON in `record`.
    """
    reason = when(col("broken"), BROKEN_FILE).when(
        isnotnull("record_index"), rejection_reason(entity)
    )
    return (
        _parse_typed_elements(files_df, entity, list(entity.columns))
        .withColumn("reason", reason)
        .withColumn("record", when(isnotnull("reason"), record_to_json("record")))
        .drop("season", "round_number", "broken")
    )


def _parse_typed_elements(
    files_df: DataFrame, entity: Entity, fields: list[str]
) -> DataFrame:
    """Parse files into typed records, using per-record ingest timestamps for JSON Lines files.

    The ingest job writes all versions of a record to one file, so each has its own timestamp,
    truncated to the second like those in file names. That job formats numbers exactly as the parser
    does, so its files skip the check for other number formats, which is the most expensive step.
    """
    field_names = *fields, "ingested_at"
    parsed_array = parse_object_array(col("content"), build_string_schema(field_names))
    jsonl_records = when(paths.is_json_lines_file("path"), parsed_array)
    record_ingested_at = floor_timestamp(
        col("record.ingested_at").try_cast("timestamp"), 1
    )
    jsonl_ingested_at = when(paths.is_json_lines_file("path"), record_ingested_at)
    return (
        explode_records(
            add_path_metadata(files_df),
            jsonl_records.otherwise(text_objects("content", *field_names)),
        )
        .withColumn("ingested_at", coalesce(jsonl_ingested_at, "ingested_at"))
        .select("*", *(f"record.{name}" for name in fields))
        .transform(typed, entity)
    )


def set_aside(inspected: DataFrame) -> DataFrame:
    """Return the files and records rejected by `parse_and_validate_records`, with their lineage."""
    rejected_df = inspected.filter("reason IS NOT NULL")
    return rejected_df.select(
        "entity", "path", "record_index", "ingested_at", "reason", "record"
    )
