"""Path helpers for the landing area layout: `ENTITY/year=YYYY[/round=RR]/TIMESTAMP.json`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    contains,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from gridlake.functions.times import as_utc

# File names start with the UTC ingestion timestamp, such as 20250408T031502.
TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"
_TIMESTAMP_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z"

# Follows the timestamp in the name of a file that holds JSON Lines rather than a single array.
JSON_LINES_MARKER = ".lines"


def format_timestamp(timestamp: datetime) -> str:
    """Format an ingestion timestamp as a file name prefix in UTC."""
    return as_utc(timestamp).strftime(TIMESTAMP_FORMAT)


def round_label(meeting_key: Column | str) -> Column:
    """Format a meeting key as a partition value: padded to at least two digits, '00' if null."""
    return format_string("%02d", coalesce(meeting_key, lit(0)))


def build_partition_path(entity: Column | str, **partitions: Column | str) -> Column:
    """Build the partition path `ENTITY/key=value/...`, skipping keys whose value is null."""
    segments = (concat(lit(f"{key}="), value) for key, value in partitions.items())
    return concat_ws("/", entity, *segments)


def extract_entity(path: Column | str) -> Column:
    """Extract the entity name from the first segment of a path."""
    return substring_index(path, "/", 1)


def extract_parent_folder(path: Column | str) -> Column:
    """Return the path without its last segment."""
    return regexp_replace(path, "/[^/]*$", "")


def is_json_lines_file(path: Column | str) -> Column:
    """Check whether a path refers to a JSON Lines file written by the ingest job."""
    return contains(path, lit(f"{JSON_LINES_MARKER}-"))


def extract_partition_value(
    path: Column | str, key: str, pattern: str = "[^/]*"
) -> Column:
    """Extract the raw value of the `key=value` partition in a path, or null if there is none."""
    return nullif(regexp_extract(path, f"(?:^|/){key}=({pattern})/", 1), lit(""))


def extract_partition_number(path: Column | str, key: str, data_type: str) -> Column:
    """Extract the integer value of the `key=value` partition in a path, or null if there is none."""
    return extract_partition_value(path, key, "-?[0-9]+").try_cast(data_type)


def ingest_time(path: Column | str) -> Column:
    """Parse the ingestion timestamp before the first dot of a file name, or null if invalid."""
    name = substring_index(substring_index(path, "/", -1), ".", 1)
    iso_timestamp = regexp_replace(name, _TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return when(name.rlike(_TIMESTAMP_PATTERN), iso_timestamp.try_cast("timestamp"))
