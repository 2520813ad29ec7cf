"""Schemas, keys and validation rules for the five timing entities.

Readers, cleaning, quarantine and audits all use these declarations, so each rule is defined
once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# Identifies one driver in one session: the grain at which laps, stops and positions are analysed.
CAR_KEY = ("session_key", "driver_number")
LAP_KEY = (*CAR_KEY, "lap_number")

# Groups all cars on the same lap of a session.
SESSION_LAP_KEY = ("session_key", "lap_number")

# Sprints also have the type 'Race'. Matching is exact: 'race' and 'Race ' are different types.
RACE = "Race"
QUALIFYING = "Qualifying"

# A stop of two minutes or more means the car is in the garage or the race was suspended.
PIT_STOP_LIMIT_SECONDS = 120


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of a record type and its silver table.

    Attributes:
        name: the name of the landing folder and the silver table.
        columns: the silver columns in table order, with their SQL types.
        key: the non-nullable primary key columns, which identify a record across ingests.
        measure: the measurement column required for a record to be valid.
        positive: whether the measure must be greater than zero.
        below: the exclusive upper bound on the measure.
        tie_break: the columns that break ties between duplicates from the same ingest, sorted
            ascending. Defaults to all non-key columns in table order.
        feed_types: the source column types, where they differ from silver's.
        dense: whether there are many records per car.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    measure: str | None = None
    positive: bool = False
    below: float | None = None
    tie_break: tuple[str, ...] = ()
    feed_types: Mapping[str, str] = field(default_factory=dict)
    dense: bool = False

    @property
    def feed_columns(self) -> dict[str, str]:
        """The source columns and their types, with timestamps still as strings."""
        return {
            name: (
                "string"
                if data_type == "timestamp"
                else self.feed_types.get(name, data_type)
            )
            for name, data_type in self.columns.items()
        }

    @property
    def parsed_columns(self) -> dict[str, str]:
        """The non-string columns, whose raw values can fail to cast."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if data_type != "string"
        }

    def deciding_columns(self, selected_columns: Iterable[str] = ()) -> list[str]:
        """Return the tie-break columns that can affect `selected_columns` (default: all columns).

        Duplicates that match up to the last selected column give the same result whichever one is
        kept, so the columns after it need not be read, parsed or shuffled.
        """
        tie_breakers = list(
            self.tie_break or (name for name in self.columns if name not in self.key)
        )
        selected_columns = set(selected_columns) or set(tie_breakers)
        while tie_breakers and tie_breakers[-1] not in selected_columns:
            tie_breakers.pop()
        return tie_breakers

    def schema(self, names: Iterable[str] = ()) -> str:
        """Return the DDL schema string for the named silver columns (default: all)."""
        return ", ".join(
            f"{name} {self.columns[name]}" for name in names or self.columns
        )


SESSIONS = Entity(
    name="sessions",
    columns={
        "session_key": "bigint",
        "meeting_key": "bigint",
        "session_name": "string",
        "session_type": "string",
        "circuit_key": "bigint",
        "circuit_short_name": "string",
        "country_name": "string",
        "location": "string",
        "year": "int",
        "date_start": "timestamp",
        "date_end": "timestamp",
    },
    key=("session_key",),
)

DRIVERS = Entity(
    name="drivers",
    columns={
        "session_key": "bigint",
        "meeting_key": "bigint",
        "driver_number": "bigint",
        "name_acronym": "string",
        "full_name": "string",
        "team_name": "string",
        "team_colour": "string",
        "country_code": "string",
        "headshot_url": "string",
    },
    key=CAR_KEY,
)

LAPS = Entity(
    name="laps",
    columns={
        "session_key": "bigint",
        "meeting_key": "bigint",
        "driver_number": "bigint",
        "lap_number": "int",
        "lap_duration": "double",
        "duration_sector_1": "double",
        "duration_sector_2": "double",
        "duration_sector_3": "double",
        "i1_speed": "double",
        "i2_speed": "double",
        "st_speed": "double",
        "is_pit_out_lap": "boolean",
        "date_start": "timestamp",
    },
    key=LAP_KEY,
    measure="lap_duration",
    positive=True,
    feed_types={"i1_speed": "int", "i2_speed": "int", "st_speed": "int"},
    dense=True,
)

PIT_STOPS = Entity(
    name="pit_stops",
    columns={
        "session_key": "bigint",
        "meeting_key": "bigint",
        "driver_number": "bigint",
        "lap_number": "int",
        "pit_duration": "double",
        "date": "timestamp",
    },
    key=LAP_KEY,
    measure="pit_duration",
    positive=True,
    below=PIT_STOP_LIMIT_SECONDS,
)

POSITIONS = Entity(
    name="positions",
    columns={
        "session_key": "bigint",
        "meeting_key": "bigint",
        "driver_number": "bigint",
        "position": "int",
        "date": "timestamp",
    },
    key=(*CAR_KEY, "date"),
    measure="position",
    tie_break=("position", "meeting_key"),
    dense=True,
)

RACE_FEEDS = (DRIVERS, LAPS, PIT_STOPS, POSITIONS)
ENTITIES = (SESSIONS, *RACE_FEEDS)

SECTOR_COLUMNS = ("duration_sector_1", "duration_sector_2", "duration_sector_3")
SPEED_COLUMNS = ("i1_speed", "i2_speed", "st_speed")
