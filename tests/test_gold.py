from __future__ import annotations

import json

import pytest

from gridlake.plans import adhoc, gold
from gridlake.plans.export import race_results_export
from gridlake.plans.season import rebuild_season, season_end_to_end
from gridlake.settings import MissingSettingError
from gridlake.sources.landing import Landing
from gridlake.storage.database import Database
from tests.compare import values
from tests.samples import (
    make_driver_record,
    race_time_iso,
    make_lap,
    make_position,
    session,
    stop,
    write_feeds,
    write_tree,
)

# Car 44 changes team, car 7 has laps but no position, and car 9 has no driver record.
WEEKEND = {
    "sessions": [
        session(1, circuit_short_name="Ölbach"),
        session(
            2,
            circuit_short_name="Quenmoor",
            circuit_key=2,
            date_start=race_time_iso(-86_400),
        ),
        session(3, session_type="Qualifying", circuit_short_name="Ölbach"),
    ],
    "drivers": [
        make_driver_record(1, 44, team_name="Aurum"),
        make_driver_record(3, 44, team_name="Ébène"),
        make_driver_record(1, 7),
    ],
    "laps": [
        make_lap(1, 44, 1, 90.0),
        make_lap(1, 44, 2, 91.001),
        make_lap(1, 7, 1, 95.0),
        make_lap(3, 44, 1, 80.0),
    ],
    "pit_stops": [stop(1, 44, 1, 20.0), stop(1, 44, 2, 25.0), stop(1, 9, 1, 30.0)],
    "positions": [
        make_position(1, 44, 5),
        make_position(1, 44, 1, race_time_iso(9000)),
        make_position(1, 9, 2),
        make_position(2, 44, 11),
        make_position(3, 44, 1),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("weekend"), **WEEKEND)


@pytest.fixture(scope="module")
def published(spark, source):
    database = Database.scratch(spark, "gold")
    gold.silver_to_gold(spark, source, database)
    return database


def test_race_results_derive_from_positions_and_use_latest_team(published):
    metric_columns = (
        "total_laps",
        "avg_lap_seconds",
        "total_pit_stops",
        "avg_pit_seconds",
    )
    results_df = published.table(gold.RACE_RESULTS)
    assert values(
        results_df, "session_key", "final_position", "team_name", *metric_columns
    ) == [
        (1, 1, "Ébène", 2, 90.501, 2, 22.5),
        (1, 2, None, None, None, 1, 30.0),
        (2, 11, "Ébène", None, None, 0, None),
    ]


def test_pit_stop_analysis_groups_unknown_drivers_under_null_team(published):
    assert values(published.table(gold.PIT_STOP_ANALYSIS)) == [
        ("Ébène", "Ölbach", 2, 20.0, 22.5, 25.0),
        (None, "Ölbach", 1, 30.0, 30.0, 30.0),
    ]


def test_driver_totals_count_races_without_stops_or_laps(published):
    assert values(
        published.table(gold.DRIVER_PERFORMANCE).drop("name_acronym", "full_name")
    ) == [
        (9, None, 1, 0, 1, 1, 2.0, None, 1.0),
        (44, "Ébène", 2, 1, 1, 1, 6.0, 90.0, 1.0),
    ]


def test_adhoc_queries_on_published_tables(published):
    leaderboard = adhoc.query_leaderboard(published).collect()
    assert [(row.driver_number, row.wins_rank) for row in leaderboard] == [
        (44, 1),
        (9, 2),
    ]
    assert adhoc.query_circuit_results(published, "Ölbach").count() == 2
    assert adhoc.query_circuit_results(published, "ölbach' OR '' = '").isEmpty()


@pytest.mark.parametrize(
    "job, columns, ascending",
    [
        (gold.dim_drivers, ["driver_number"], True),
        (gold.fct_race_results, ["date_start", "final_position"], True),
        (gold.fct_pit_stop_analysis, ["avg_pit_seconds"], True),
        (gold.agg_driver_performance, ["wins", "avg_final_position"], [False, True]),
    ],
)
def test_gold_tables_are_returned_sorted(spark, odd_tables, job, columns, ascending):
    pdf = job(spark, odd_tables).toArrow().to_pandas()
    sorted_pdf = pdf.sort_values(
        columns, ascending=ascending, na_position="first", kind="stable"
    )
    assert sorted_pdf.index.is_monotonic_increasing


def test_export_is_idempotent(spark, source, tmp_path):
    for _ in range(2):
        report_df = race_results_export(spark, source, str(tmp_path))
    lines_by_partition = {
        str(file.parent.relative_to(tmp_path)): file.read_text().splitlines()
        for file in tmp_path.rglob("*.json")
    }
    assert len(list(tmp_path.rglob("*.json"))) == 3
    assert values(report_df, "folder", "records") == sorted(
        (partition, len(lines)) for partition, lines in lines_by_partition.items()
    )
    result_lines = lines_by_partition["race_results/year=2025/round=07"]
    assert (
        any("Ébène" in line for line in result_lines)
        and len(json.loads(result_lines[0])) == 17
    )
    assert {
        json.loads(line)["year"]
        for line in lines_by_partition["driver_standings/year=2025"]
    } == {2025}


def test_export_removes_stale_partitions(spark, tmp_path):
    source = write_feeds(
        tmp_path / "feeds", sessions=[session(1)], positions=[make_position(1, 44, 1)]
    )
    target = tmp_path / "export"
    race_results_export(spark, source, str(target))
    write_feeds(tmp_path / "feeds", sessions=[session(1, meeting_key=3, year=2024)])
    race_results_export(spark, source, str(target))
    assert {str(path.relative_to(target)) for path in target.rglob("*=*")} == {
        "circuits/year=2024",
        "driver_standings/year=2024",
        "race_results/year=2024",
        "race_results/year=2024/round=03",
    }


def write_landing_files(landing_dir, timestamp, feeds):
    files = {
        f"{entity}/year=2025/{timestamp}.json": rows for entity, rows in feeds.items()
    }
    return write_tree(landing_dir, files)


def test_failed_rebuild_leaves_gold_readable_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    landing = Landing(spark, write_landing_files(tmp_path, "20250401T000000", WEEKEND))
    databases = Database.scratch(spark, "silver"), Database.scratch(spark, "gold")
    original_publish = Database.publish

    def fail_on_laps(database, table, *args):
        if table == "laps":
            raise OSError("stopped")
        return original_publish(database, table, *args)

    def get_final_positions():
        return values(databases[1].table(gold.RACE_RESULTS), "final_position")

    rebuild_season(landing, 2025, *databases)
    updates = {
        "sessions": [session(2, session_type="Practice")],
        "positions": [make_position(1, 7, 3)],
    }
    write_landing_files(tmp_path, "20250801T000000", updates)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Database, "publish", fail_on_laps)
        rebuild_season(landing, 2025, *databases)
    assert get_final_positions() == [(1,), (2,), (11,)]
    row_counts = rebuild_season(landing, 2025, *databases)
    assert get_final_positions() == [(1,), (2,), (3,)]
    assert list(row_counts.values()) == [3, 3, 4, 3, 6, 2, 3, 2, 3]


def test_rebuild_validates_settings_before_writing(spark, tmp_path):
    with pytest.raises(MissingSettingError, match="database"):
        season_end_to_end(spark, str(tmp_path), 2025, silver="never_written", gold="")
    with pytest.raises(MissingSettingError, match="season"):
        season_end_to_end(
            spark, str(tmp_path), None, silver="never_written", gold="nor_this"
        )
    assert not spark.catalog.databaseExists("never_written")
