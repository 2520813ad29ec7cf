from __future__ import annotations

import json
from math import inf, nan

import pytest

from gridlake.entities import LAPS, PIT_STOPS, POSITIONS, SESSIONS
from gridlake.plans.silver import LOAD_QUARANTINE_TABLE, LoadCounts, load_season
from gridlake.sources.landing import Landing
from gridlake.sources.silver import Silver
from gridlake.storage.database import Database
from tests.compare import values
from tests.samples import (
    AUGUST,
    JUNE,
    START,
    make_lap,
    make_position,
    session,
    stop,
    write_feeds,
    write_tree,
)


@pytest.fixture
def cleaned(spark, tmp_path):
    def get_silver_rows(entity, rows, *columns):
        silver = Silver.of(spark, write_feeds(tmp_path, **{entity.name: rows}))
        return values(silver.table(entity), *columns)

    return get_silver_rows


def test_laps_require_key_and_positive_finite_duration(cleaned):
    durations = 90.0, None, nan, inf, 0.0, -1.0
    rows = [
        make_lap(1, 44, lap_number, seconds)
        for lap_number, seconds in enumerate(durations)
    ]
    null_key_rows = [
        make_lap(None, 44, 7, 90.0),
        make_lap(1, None, 8, 90.0),
        make_lap(1, 44, None, 90.0),
    ]
    assert cleaned(LAPS, rows + null_key_rows, "lap_number") == [(0,)]


def test_pit_stops_require_duration_under_two_minutes(cleaned):
    rows = [
        stop(1, 44, lap_number, seconds)
        for lap_number, seconds in enumerate([119.999, 120.0, nan])
    ]
    assert cleaned(PIT_STOPS, rows, "pit_duration") == [(119.999,)]


def test_deduplication_keeps_latest_valid_record_without_merging_columns(cleaned):
    rows = [
        make_lap(1, 44, 1, 90.0, st_speed=300),
        make_lap(1, 44, 1, 91.0, ingested_at=JUNE, date_start="TBC"),
        make_lap(1, 44, 1, -1.0, ingested_at=AUGUST),
    ]
    assert cleaned(LAPS, rows, "lap_duration", "st_speed", "date_start") == [
        (91.0, None, None)
    ]


def test_deduplication_breaks_ties_ascending_with_nulls_last(cleaned):
    rows = [session(1, location=name) for name in (None, "Öl", "abc", "Zed")]
    assert cleaned(SESSIONS, rows, "location") == [("Zed",)]


def test_positions_with_equivalent_timestamps_are_deduplicated(cleaned):
    rows = [
        make_position(1, 44, 5, "2025-04-06T13:00:00Z", meeting_key=1),
        make_position(1, 44, 3, "2025-04-06T16:00:00+03:00", meeting_key=2),
        make_position(1, 44, 1, "n/a"),
    ]
    assert cleaned(POSITIONS, rows, "position", "date") == [(3, START)]


def test_load_season_accounts_for_every_file_and_record(spark, tmp_path):
    partition_dir = "laps/year=2025/round=07"
    files = {
        "sessions/year=2025/20250101T000000.json": [session(1, year=2024)],
        f"{partition_dir}/20250401T000000.json": [
            make_lap(1, 44, 1, 90.0),
            make_lap(1, 44, 2, "P1"),
        ],
        f"{partition_dir}/20250501T000000.json": [make_lap(1, 44, 1, 91.5)],
        f"{partition_dir}/undated.json": [make_lap(1, 44, 1, 80.0)],
        # Synthetic JSON, intentionally truncated.
        f"{partition_dir}/20250601T000000.json": '[{"session_key": 1, "driver_n',
        f"{partition_dir}/20250701T000000.json": [],
    }
    landing = Landing(spark, write_tree(tmp_path, files))
    database = Database.scratch(spark, "silver")
    counts = load_season(landing, 2025, database)
    assert LoadCounts("laps", 5, 1, 4, 1, 2, 1, 91.5) in counts
    assert LoadCounts("positions", 0, 0, 0, 0, 0, 0, 0.0) in counts
    assert load_season(landing, 2025, database) == counts
    assert values(database.table("laps"), "lap_duration") == [(91.5,)]
    assert values(database.table("sessions"), "year") == [(2024,)]
    assert database.table("positions").dtypes == list(POSITIONS.columns.items())
    corrupt_file_row, rejected_row = values(
        database.table(LOAD_QUARANTINE_TABLE), "reason", "record"
    )
    assert corrupt_file_row == ("broken_file", None)
    assert (
        rejected_row[0] == "missing_value"
        and json.loads(rejected_row[1])["lap_duration"] == "P1"
    )


def test_load_season_counts_duplicates_and_fully_rejected_feeds(spark, tmp_path):
    files = {
        "laps/year=2025/20250401T000000.json": [
            make_lap(None, 44, 1, 90.0),
            make_lap(1, 44, 1, None),
            {},
        ],
        "pit_stops/year=2025/20250401T000000.json": [stop(1, 44, 1, 20.0)] * 2,
        "positions/year=2025/20250401T000000.json": [],
    }
    database = Database.scratch(spark, "silver")
    assert load_season(Landing(spark, write_tree(tmp_path, files)), 2025, database) == [
        LoadCounts("sessions", 0, 0, 0, 0, 0, 0, 0.0),
        LoadCounts("drivers", 0, 0, 0, 0, 0, 0, 0.0),
        LoadCounts("laps", 1, 0, 3, 3, 0, 0, 0.0),
        LoadCounts("pit_stops", 1, 0, 2, 0, 1, 1, 20.0),
        LoadCounts("positions", 1, 0, 0, 0, 0, 0, 0.0),
    ]
    assert database.table(LOAD_QUARANTINE_TABLE).count() == 3


def test_files_are_read_once_and_only_when_table_is_written(spark, tmp_path):
    files_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            files_read.add(batch.num_rows)
            yield batch

    class CountingLanding(Landing):
        def files(self, *args):
            files_df = super().files(*args)
            return files_df.mapInArrow(count_reads, files_df.schema)

    class FailingDatabase(Database):
        def publish(self, table, *args):
            if table == LAPS.name:
                raise OSError("refused")
            return super().publish(table, *args)

    files = {"laps/year=2025/20250401T000000.json": [make_lap(1, 44, 1, 90.0)]}
    landing = CountingLanding(spark, write_tree(tmp_path, files))
    with pytest.raises(OSError, match="refused"):
        load_season(landing, 2025, FailingDatabase.scratch(spark, "silver"))
    assert files_read.value == 0
    load_season(landing, 2025, Database.scratch(spark, "silver"))
    assert files_read.value == 1
