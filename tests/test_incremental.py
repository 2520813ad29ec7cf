"""Incrementally maintained tables must match a full rebuild, regardless of batch order."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from gridlake.definitions import get_definition_sql
from gridlake.entities import DRIVERS, LAPS, POSITIONS
from gridlake.plans import marts
from gridlake.plans.incremental import DriverTable, ResultsTable, SilverTable
from gridlake.sources.feeds import open_feeds
from tests.compare import assert_same_rows, run_sql, values
from tests.samples import (
    APRIL,
    AUGUST,
    JUNE,
    make_driver_record,
    make_feed_table,
    make_lap,
    make_position,
    session,
    write_feeds,
)


def batch(spark, entity, rows):
    return spark.createDataFrame(make_feed_table(entity, rows))


def out_of_order_batches(spark, entity, feeds):
    for ingested_at in (JUNE, AUGUST, APRIL, AUGUST):
        yield batch(
            spark,
            entity,
            [r for r in feeds[entity.name] if r["ingested_at"] == ingested_at],
        )


@pytest.mark.parametrize("entity", [LAPS, POSITIONS], ids=lambda entity: entity.name)
def test_silver_merge_matches_full_rebuild(
    spark, tmp_path, odd_rows, odd_tables, entity
):
    table = SilverTable(spark, str(tmp_path), entity)
    for batch_df in out_of_order_batches(spark, entity, odd_rows):
        changes_df = table.merge(batch_df)
    assert set(values(changes_df, "action")) == {("unchanged",)}
    assert_same_rows(
        table.read(), run_sql(get_definition_sql(f"silver_{entity.name}"), odd_tables)
    )


def test_merge_reports_action_per_row(spark, tmp_path):
    table = SilverTable(spark, str(tmp_path), LAPS)
    table.merge(
        batch(spark, LAPS, [make_lap(key, 44, 1, 90.0) for key in (1, 2, 3, 4)])
    )
    new_durations = {2: 90.0, 3: 91.0, 4: -1.0, 5: 92.0}
    rows = [
        make_lap(key, 44, 1, seconds, ingested_at=JUNE)
        for key, seconds in new_durations.items()
    ]
    changes_df = table.merge(batch(spark, LAPS, rows))
    assert values(changes_df, "session_key", "lap_duration", "action") == [
        (1, 90.0, "unchanged"),
        (2, 90.0, "unchanged"),
        (3, 91.0, "updated"),
        (4, 90.0, "unchanged"),
        (5, 92.0, "inserted"),
    ]


def test_driver_merge_matches_full_rebuild(spark, tmp_path, odd_rows, odd_tables):
    table = DriverTable(spark, str(tmp_path))
    for batch_df in out_of_order_batches(spark, DRIVERS, odd_rows):
        changes_df = table.merge(batch_df)
    assert set(values(changes_df, "action")) == {("unchanged",)}
    expected = run_sql(get_definition_sql("dim_drivers"), odd_tables)
    assert_same_rows(table.read().drop("source_session_key"), expected)


def test_reingested_older_session_does_not_overwrite_driver(spark, tmp_path):
    table = DriverTable(spark, str(tmp_path))
    table.merge(
        batch(
            spark,
            DRIVERS,
            [make_driver_record(5, number, team_name="Old") for number in (1, 2)],
        )
    )
    updates = [
        make_driver_record(3 * number, number, team_name="New", ingested_at=JUNE)
        for number in (1, 2, 3)
    ]
    changes_df = table.merge(batch(spark, DRIVERS, updates))
    assert values(
        changes_df, "source_session_key", "team_name", "previous_team_name", "action"
    ) == [
        (5, "Old", "Old", "unchanged"),
        (6, "New", "Old", "updated"),
        (9, "New", None, "inserted"),
    ]


def test_refresh_upserts_and_deletes_without_recomputing_unaffected_races(
    spark, tmp_path, at_any_size
):
    history = write_feeds(
        tmp_path / "history",
        sessions=[session(key) for key in (1, 2, 3)],
        drivers=[make_driver_record(1, 44, team_name="Old")],
        laps=[make_lap(key, 44, 1, 90.0) for key in (1, 2, 3)],
        positions=[make_position(key, 44, 1) for key in (1, 2, 3)],
    )
    table = ResultsTable(spark, str(tmp_path / "results"))
    table.rebuild(history)
    updates = {
        "sessions": [session(3, session_type="Practice", ingested_at=JUNE)],
        "drivers": [make_driver_record(4, 44, team_name="New")],
        "laps": [make_lap(2, 44, 1, 95.0, ingested_at=JUNE)],
        "positions": [make_position(2, 7, 2)],
    }
    write_feeds(tmp_path / "history", **updates)
    # This lap is not in any batch, so it only affects the results if its race is recomputed.
    write_feeds(tmp_path / "history", laps=[make_lap(1, 44, 2, 60.0)])
    batch_feeds = open_feeds(spark, write_feeds(tmp_path / "batch", **updates))
    columns = (
        "session_key",
        "driver_number",
        "team_name",
        "fastest_lap_seconds",
        "is_new",
    )
    for is_first_run in (True, False):
        assert values(table.refresh(history, batch_feeds), *columns) == [
            (1, 44, "New", 90.0, False),
            (2, 7, None, None, is_first_run),
            (2, 44, "New", 95.0, False),
        ]


def test_small_merge_writes_only_batch_rows(spark, tmp_path, medium_tables):
    table = SilverTable(spark, str(tmp_path), LAPS)
    table.merge(open_feeds(spark, medium_tables)(LAPS))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    largest_races = (
        table.read()
        .groupBy("session_key")
        .count()
        .orderBy("count", ascending=False)
        .take(20)
    )
    table.merge(
        batch(
            spark,
            LAPS,
            [make_lap(race.session_key, 44, 999, 90.0) for race in largest_races],
        )
    )
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )
    new_files = set(tmp_path.rglob("*.parquet")) - original_mtimes.keys()
    assert spark.read.parquet(*map(str, new_files)).count() == 20


def test_session_updates_recompute_only_sessions_reclassified_as_races(
    spark, tmp_path, monkeypatch
):
    sessions = [session(1), session(2, session_type="Practice"), session(3)]
    positions = [make_position(1, 44, 1), make_position(2, 44, 5)]
    history = write_feeds(tmp_path / "history", sessions=sessions, positions=positions)
    table = ResultsTable(spark, str(tmp_path / "results"))
    table.rebuild(history)

    def refresh_with_sessions(batch_name, rows):
        write_feeds(tmp_path / "history", sessions=rows)
        results_df = table.refresh(
            history, write_feeds(tmp_path / batch_name, sessions=rows)
        )
        return values(
            results_df, "session_key", "meeting_key", "final_position", "is_new"
        )

    with monkeypatch.context() as patch:
        patch.setattr(marts, "race_results", None)
        layers = table.table.layers()
        assert (
            refresh_with_sessions("again", sessions) == [(1, 7, 1, False)]
            and table.table.layers() == layers
        )
        assert refresh_with_sessions("moved", [session(1, meeting_key=2)]) == [
            (1, 2, 1, False)
        ]
    reclassified_results = refresh_with_sessions(
        "promoted", [session(2, ingested_at=JUNE)]
    )
    assert reclassified_results == [(1, 2, 1, False), (2, 7, 5, True)]


def test_merge_shuffles_once_and_does_not_sort_existing_layers(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    table = SilverTable(spark, str(tmp_path), LAPS)
    initial_df = batch(
        spark, LAPS, [make_lap(key, 44, 1, 90.0) for key in (1, 2, 3, 3)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(type(initial_df), "write", property(explain_and_get_writer))
        table.merge(initial_df)
    assert capsys.readouterr().out.count("Exchange") == 1
    changes_df = table.merge(
        batch(spark, LAPS, [make_lap(2, 44, 1, 91.0, ingested_at=JUNE)])
    )
    changes_df.explain()
    assert "Window" not in capsys.readouterr().out
    actions = values(changes_df, "session_key", "action")
    assert actions == [(1, "unchanged"), (2, "updated"), (3, "unchanged")]
