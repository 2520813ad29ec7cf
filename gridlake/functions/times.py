"""Timestamp parsing and arithmetic."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    current_timezone,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    substring,
    timestamp_micros,
    transform,
    try_add,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
)

# ISO 8601 timestamps: full (with seconds and an offset) or partial (trailing parts omitted).
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(\.\d+)?{_OFFSET_PATTERN}\z"
)
_PARTIAL_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}([T ]\d\d:\d\d(:\d\d(\.\d+)?)?{_OFFSET_PATTERN}?)?\z"
)

# Rewrite the basic format, such as 20250406T134156, and decimal commas to match the patterns above.
_ISO_REPLACEMENTS = {
    r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)": "$1-$2-$3T$4:$5:$6",
    r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)": "$1-$2-$3T$4:$5",
    r"^(.{19}),": "$1.",
}

_UTC_OFFSET = "+00:00"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, or null if invalid. A missing offset means UTC.

    A plain cast accepts far more than ISO 8601 (a bare time of day means today), so the format is
    validated first. The source's usual format takes a fast path with no regular expression or time
    zone lookup, which together cost several times as much as the cast itself.
    """
    raw_bytes = text.cast("binary")
    length = octet_length(text)
    use_fast_path = (
        current_timezone().isin("UTC", "Etc/UTC")
        & text.endswith(_UTC_OFFSET)
        & length.isin(
            len("2025-04-06T13:41:56+00:00"), len("2025-04-06T13:41:56.727000+00:00")
        )
        & (substring(raw_bytes, 5, 1) == b"-")
        & (substring(raw_bytes, 11, 1) == b"T")
        & (substring(raw_bytes, 17, 1) == b":")
        & (substring(raw_bytes, 20, 1) != b",")
    )
    without_offset = substring(raw_bytes, 1, length - len(_UTC_OFFSET)).cast("string")
    # A lambda keeps the rare fallback out of the generated scan loop. Inlining it makes the JVM
    # recompile that loop repeatedly, and the first few million rows run several times slower.
    fallback = transform(
        transform(array(text), _to_extended_iso), _normalize_iso_timestamp
    )[0]
    return when(use_fast_path, without_offset).otherwise(fallback).try_cast("timestamp")


def _to_extended_iso(text: Column) -> Column:
    extended = text
    for pattern, replacement in _ISO_REPLACEMENTS.items():
        extended = regexp_replace(extended, pattern, replacement)
    return when(text.rlike(r"^(\d{8}T|.{19},)"), extended).otherwise(text)


def _normalize_iso_timestamp(text: Column) -> Column:
    """Normalize an ISO 8601 string to include seconds and an offset, or return null if invalid."""
    with_time = regexp_replace(text, "^(.{10})$", "$1T00:00")
    with_seconds = regexp_replace(with_time, "^(.{16})(?!:)", "$1:00")
    with_offset = regexp_replace(with_seconds, "^(.{19}[.0-9]*)$", "$1Z")
    return when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_PARTIAL_TIMESTAMP_PATTERN), with_offset
    )


def as_utc(timestamp: datetime) -> datetime:
    """Convert a Python datetime to UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def floor_timestamp(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `interval_seconds` since the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, interval_seconds * MICROS_PER_SECOND))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    """Add `seconds`, rounded to the nearest millisecond, to a timestamp."""
    micros = try_multiply(floor(seconds * 1000 + 0.5), lit(1000))
    return timestamp_micros(try_add(unix_micros(timestamp), micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from `start` to `end`, rounded down."""
    return floor(micros_between(start, end) / 1000)
