"""Small test datasets. All names, times and malformed files are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta
from math import inf, isfinite, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from gridlake.entities import ENTITIES, SECTOR_COLUMNS, SPEED_COLUMNS, Entity

START = datetime(2025, 4, 6, 13)
APRIL, JUNE, AUGUST = (datetime(2025, month, 8, 3) for month in (4, 6, 8))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
}


def race_time(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after the start of the sample race."""
    return START + timedelta(seconds=seconds)


def race_time_iso(seconds: float) -> str:
    """Return `race_time(seconds)` in the source's ISO 8601 format."""
    return f"{race_time(seconds).isoformat()}+00:00"


def session(key, **fields) -> dict:
    defaults = {
        "meeting_key": 7,
        "session_type": "Race",
        "circuit_key": 1,
        "year": 2025,
    }
    return {
        "session_key": key,
        **defaults,
        "date_start": race_time_iso(0),
        "date_end": race_time_iso(7200),
        **fields,
    }


def make_driver_record(key, number, **fields) -> dict:
    return {"session_key": key, "driver_number": number, **fields}


def make_lap(key, number, lap_number, seconds, **fields) -> dict:
    return make_driver_record(
        key, number, lap_number=lap_number, lap_duration=seconds, **fields
    )


def stop(key, number, lap_number, seconds, **fields) -> dict:
    return make_driver_record(
        key, number, lap_number=lap_number, pit_duration=seconds, **fields
    )


def make_position(key, number, position, date=race_time_iso(0), **fields) -> dict:
    return make_driver_record(key, number, position=position, date=date, **fields)


def make_feed_table(entity: Entity, rows: list[dict]) -> pa.Table:
    """Build an Arrow feed table, defaulting to the 2025 season and an April ingestion time."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in entity.feed_columns.items()
    ]
    metadata_fields = [
        ("season", pa.int32()),
        ("ingested_at", pa.timestamp("us", "UTC")),
    ]
    records = [{"season": 2025, "ingested_at": APRIL, **row} for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields + metadata_fields))


def write_feeds(folder: Path, **rows: list[dict]) -> str:
    """Append a Parquet file to each of the five feeds in `folder`, with `rows` keyed by entity."""
    for entity in ENTITIES:
        table_dir = folder / f"raw_{entity.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_feed_table(entity, rows.get(entity.name, [])), file_path)
    return str(folder)


def write_tree(folder: Path, files: dict[str, str | list]) -> str:
    """Write landing files to `folder` from raw text or lists of records."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(_as_text(content), encoding="utf-8")
    return str(folder)


def write_packed(folder: Path, files: dict[str, str | list]) -> str:
    """Write the same input as `write_tree` to a single Parquet table of paths and contents."""
    folder.mkdir(parents=True, exist_ok=True)
    columns = {
        "path": list(files),
        "content": [_as_text(content) for content in files.values()],
    }
    table = pa.table(
        columns, schema=pa.schema({"path": pa.string(), "content": pa.string()})
    )
    pq.write_table(table, folder / "bronze_files.parquet")
    return str(folder)


def _as_text(content: str | list) -> str:
    if isinstance(content, str):
        return content
    return json.dumps(content, ensure_ascii=False, indent=2)


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality feeds with frequent ties, duplicates, nulls and invalid values."""
    rng = Random(seed)

    def pick(typical, *edge_cases):
        return rng.choice(edge_cases if edge_cases and rng.random() < 0.15 else typical)

    def generate_timestamp(seconds):
        utc = race_time(seconds).isoformat()
        local = race_time(seconds + 3 * 3600).isoformat()
        variants = [f"{utc}+00:00", f"{utc}Z", utc, f"{local}+03:00"]
        return pick(variants, None, "", "TBC", "2025-02-30T13:00:00+00:00")

    def generate_session(key, start_offset):
        return session(
            key,
            meeting_key=pick([1, 2, 1254], None),
            session_name=pick(["Race", "Sprint"], None),
            session_type=pick(
                ["Qualifying" if key % 5 == 0 else "Race"], "race", "Race ", None
            ),
            circuit_key=pick([1, 2], None),
            circuit_short_name=pick(["Quenmoor", "Ölbach"], None, "quenmoor"),
            country_name=pick(["Norland", 'Sud, "Free"'], None),
            year=pick([2024 if key % 3 == 0 else 2025], None, 2023),
            date_start=generate_timestamp(start_offset),
            date_end=generate_timestamp(start_offset + 7200),
        )

    def generate_driver(key, number):
        team = pick(["Aurum", "Ébène"], None, "TBA", "AURUM", "Aurum ", "")
        name = pick([f"Zoë {number}"], None, f"ZOË {number}")
        return make_driver_record(
            key,
            number,
            team_name=team,
            full_name=name,
            name_acronym=pick(["ZOE"], None),
        )

    def generate_lap(key, number, lap_number, start_offset):
        typical_durations = (
            [130.0, 131.5] if lap_number in (4, 5) else [89.5, 90.0, 90.125, 92.75]
        )
        return make_lap(
            key,
            number,
            pick([lap_number], None, 0, 12),
            pick(typical_durations, None, nan, inf, 0.0, -1.0),
            **{
                name: pick([29.5, 30.0, 30.25], None, nan, 0.0)
                for name in SECTOR_COLUMNS
            },
            **{
                name: pick([280, 300, 310 + key % 9], None, 0) for name in SPEED_COLUMNS
            },
            is_pit_out_lap=pick([False], True, None),
            date_start=generate_timestamp(
                start_offset + 150 * lap_number + pick([0, 0.25], 300.001)
            ),
        )

    def generate_pit_stop(key, number, lap_number, start_offset):
        seconds = pick([20.0, 22.5, 40.0], None, nan, 0.0, 119.999, 120.0, 0.0001)
        entry_time = generate_timestamp(start_offset + pick([400, 420, 422.5, 440]))
        return stop(key, number, pick([lap_number], None), seconds, date=entry_time)

    def generate_position(key, number, start_offset):
        timestamp = generate_timestamp(
            start_offset + pick([0, 240, 300, 390, 600, 900])
        )
        return make_position(key, number, pick([1, 2, 3, 4], None, 11, 0), timestamp)

    feeds = defaultdict(list)

    def add_records(feed, record_factory, *args):
        for _ in range(rng.choice([1, 1, 2, 3])):
            row = {"meeting_key": pick([1], 2, None), **record_factory(*args)}
            row.update(
                season=pick([2025], 2024), ingested_at=pick([APRIL, JUNE, AUGUST])
            )
            if rng.random() < 0.03:
                row[rng.choice(["session_key", "driver_number"])] = None
            feeds[feed].extend([row] * pick([1], 2))

    for key in (*range(1, 13), 2**40):
        start_offset = key % 7 * 35 * 86_400
        if key != 12:
            add_records("sessions", generate_session, key, start_offset)
        for number in rng.sample([*range(1, 9), 2**35], 7):
            if rng.random() < 0.9 and number != 8:
                add_records("drivers", generate_driver, key, number)
            for lap_number in rng.sample(range(1, 10), pick([8, 9], 0, 1)):
                add_records("laps", generate_lap, key, number, lap_number, start_offset)
            for lap_number in rng.sample(range(1, 10), pick([0, 1, 2])):
                add_records(
                    "pit_stops",
                    generate_pit_stop,
                    key,
                    number,
                    lap_number,
                    start_offset,
                )
            for _ in range(pick([3, 6], 0)):
                add_records("positions", generate_position, key, number, start_offset)
    return {name: rng.sample(rows, len(rows)) for name, rows in feeds.items()}


def generate_edge_case_files(
    feeds: dict[str, list[dict]], seed: int
) -> dict[str, str | list]:
    """Convert feeds to landing files, adding mistyped values and malformed or unrelated files."""
    rng = Random(seed)

    def fuzz_value(value):
        if isinstance(value, float) and not isfinite(value):
            return str(value)
        if isinstance(value, str | None) or rng.random() < 0.9:
            return value
        if isinstance(value, bool):
            return rng.choice([json.dumps(value), "yes"])
        return rng.choice(
            [str(value), float(value), str(float(value)), "P1", "22,4", [value]]
        )

    files = defaultdict(list)
    for entity in ENTITIES:
        for row in feeds[entity.name]:
            round_partition = (
                ""
                if entity.name == "sessions"
                else f"/round={row['meeting_key'] or 0:02d}"
            )
            folder = f"{entity.name}/year={row['season']}{round_partition}"
            record = {
                name: fuzz_value(row[name]) for name in entity.columns if name in row
            }
            if row["ingested_at"] > APRIL:
                record["segments"] = rng.choice([[1, 2], {"a": None}, None])
            files[f"{folder}/{row['ingested_at']:%Y%m%dT%H%M%S}.json"].append(record)
    return {
        **files,
        "laps/year=2025/round=01/20250901T000000.json": '[{"session_key": 1}, {"sess',
        "laps/year=2025/round=01/20250902T000000.json": "<html>Bad gateway</html>",
        "laps/year=2025/round=01/20250903T000000.json": '{"detail": "not found"}',
        "laps/year=2025/round=09/20250904T000000.json": "[]",
        "laps/year=2025/round=01/20250905T000000.json.tmp": [make_lap(1, 1, 1, 1.0)],
        "laps/year=2025/round=01/data.json": [
            make_lap(1, 1, 1, 2.0),
            make_lap(1, 1, 30, 91.0),
        ],
        "weather/year=2025/20250906T000000.json": [{"rain": True}],
        "notes.txt": "kept by hand",
    }
