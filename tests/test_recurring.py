"""The recurring load must produce the same results as a full rebuild from all files."""

from __future__ import annotations

import pytest

from gridlake.definitions import get_definition_sql
from gridlake.plans import gold, recurring
from gridlake.plans.recurring import RecurringLoad
from gridlake.sources.landing import Landing
from gridlake.storage.database import Database
from tests.compare import assert_same_rows, run_sql, values
from tests.samples import (
    make_lap,
    generate_edge_case_files,
    make_position,
    session,
    write_tree,
)


@pytest.fixture
def database(spark):
    return Database.scratch(spark, "gold")


@pytest.fixture
def load(spark, tmp_path, database):
    """Return a factory that adds landing files and creates a fresh job, simulating a new session."""

    def land_files_and_create_job(files):
        landing = Landing(spark, write_tree(tmp_path / "landing", files))
        return RecurringLoad(landing, 2025, str(tmp_path / "stored"), database)

    return land_files_and_create_job


def test_interrupted_run_recovers_and_older_files_do_not_overwrite_newer_data(
    load, database, odd_rows, odd_tables, monkeypatch
):
    files = generate_edge_case_files(odd_rows, seed=1)
    load({path: content for path, content in files.items() if "20250608" in path}).run()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(recurring, "publish_gold", None)
        load(files).run()
    load({}).run()
    expected = run_sql(get_definition_sql("season_race_results"), odd_tables)
    assert_same_rows(database.table(gold.RACE_RESULTS), expected)
    rejects_df = load({}).quarantine.read().drop("record")
    assert_same_rows(
        rejects_df, run_sql(get_definition_sql("season_load_rejects"), odd_tables)
    )


def test_run_reports_changes_and_skips_processed_files(load, tmp_path):
    initial_laps_path = "laps/year=2025/round=07/20250401T000000.json"
    load(
        {
            "sessions/year=2025/20250401T000000.json": [session(1), session(2)],
            "positions/year=2025/round=07/20250401T000000.json": [
                make_position(1, 44, 1),
                make_position(2, 7, 1),
            ],
            initial_laps_path: [make_lap(1, 44, 1, 90.0)],
        }
    ).run()
    later_files = {
        "sessions/year=2025/20250801T000000.json": [
            session(2, session_type="Practice")
        ],
        "laps/year=2025/round=07/_late.json": [
            make_lap(1, 44, 1, 1.0),
            make_lap(1, 44, 2, 92.0),
        ],
        initial_laps_path: [make_lap(1, 44, 3, 500.0)],
    }
    report = {row[0]: row[1:] for row in values(load(later_files).run())}
    assert report["silver_laps"] == (1, 1, 1, 0, 2, 182.0)
    assert report["silver_pit_stops"] == (0, 0, 0, 0, 0, 0.0)
    assert report[gold.RACE_RESULTS] == (None, 2, 0, 1, 1, 2.0)

    stored_paths = sorted((tmp_path / "stored").rglob("*"))
    load({}).run()
    assert sorted((tmp_path / "stored").rglob("*")) == stored_paths
