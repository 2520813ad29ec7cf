"""Streaming results must not depend on batching or on restarts between or within micro-batches."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridlake.definitions import get_definition_sql
from gridlake.storage.scratch import get_shared_folder
from gridlake.streaming.laps import (
    LiveLapStats,
    LiveLaps,
    LiveTrackActivity,
    LiveTrackRuns,
)
from gridlake.streaming.pit_stops import LiveOutLaps, LiveTeamPitStats
from gridlake.streaming.positions import LiveClassification
from tests.compare import assert_same_rows, run_sql, values
from tests.samples import (
    JUNE,
    race_time,
    race_time_iso,
    make_lap,
    generate_edge_case_files,
    session,
    stop,
    write_feeds,
    write_tree,
)

FEED_TABLES = {
    "stream_final_positions": LiveClassification,
    "stream_race_lap_stats": LiveLapStats,
    "stream_lap_windows": LiveTrackActivity,
    "stream_track_runs": LiveTrackRuns,
    "stream_team_pit_stats": LiveTeamPitStats,
    "stream_pit_out_laps": LiveOutLaps,
}


def crash_after_one_batch(live_table):
    """Write a micro-batch, then fail before the checkpoint commit so it is replayed on restart."""
    original_absorb = live_table.absorb

    def process_batch_and_fail(batch_df, batch_id):
        original_absorb(batch_df, batch_id)
        raise OSError("stopped on purpose")

    live_table.absorb = process_batch_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        live_table.catch_up()


def test_out_of_order_micro_batches_with_restarts_match_batch_results(
    spark, subtests, tmp_path, odd_rows, odd_tables
):
    def slice_feeds(offset):
        return {
            name: odd_rows[name][offset::3]
            for name in ("laps", "pit_stops", "positions")
        }

    def run_with_restarts(name):
        source_dir = tmp_path / name / "source"
        output_dir = str(tmp_path / name / "live")
        write_feeds(source_dir, **{**odd_rows, **slice_feeds(0)})
        FEED_TABLES[name](spark, str(source_dir), output_dir).catch_up()
        write_feeds(source_dir, **slice_feeds(1))
        write_feeds(source_dir, **slice_feeds(2))
        crash_after_one_batch(
            FEED_TABLES[name](spark, str(source_dir), output_dir, files_per_batch=1)
        )
        return FEED_TABLES[name](
            spark, str(source_dir), output_dir, files_per_batch=1
        ).catch_up()

    with ThreadPoolExecutor() as pool:
        futures = {name: pool.submit(run_with_restarts, name) for name in FEED_TABLES}
    for name, future in futures.items():
        with subtests.test(name):
            assert_same_rows(
                future.result(), run_sql(get_definition_sql(name), odd_tables)
            )


def test_late_arriving_files_do_not_overwrite_newer_records(
    spark, tmp_path, odd_rows, odd_tables
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "live")
    files = generate_edge_case_files(odd_rows, seed=1)
    older_files = {
        path: content for path, content in files.items() if "20250408" in path
    }
    assert LiveLaps(spark, write_tree(landing_dir, {}), output_dir).catch_up().isEmpty()
    write_tree(
        landing_dir, {path: files[path] for path in files.keys() - older_files.keys()}
    )
    crash_after_one_batch(LiveLaps(spark, str(landing_dir), output_dir))
    write_tree(landing_dir, older_files)
    for path in older_files:
        os.utime(landing_dir / path, (0, 0))
    laps_df = LiveLaps(spark, str(landing_dir), output_dir).catch_up()
    assert_same_rows(
        laps_df, run_sql(get_definition_sql("stream_silver_laps"), odd_tables)
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert quarantine_df.filter("reason = 'broken_file'").count() == 3
    assert (
        quarantine_df.count()
        == quarantine_df.select("path", "record_index").distinct().count()
        > 3
    )


def test_live_laps_ingests_hidden_files_and_quarantines_empty_files(spark, tmp_path):
    files = {"laps/_a.json": [make_lap(1, 44, 1, 90.0)], "laps/b.json": ""}
    live_table = LiveLaps(
        spark, write_tree(tmp_path / "landing", files), str(tmp_path / "live")
    )
    assert values(live_table.catch_up(), "lap_duration") == [(90.0,)]
    assert values(spark.read.parquet(f"{live_table.folder}/quarantine"), "path") == [
        ("laps/b.json",)
    ]


def test_correction_can_increase_fastest_lap_time(spark, tmp_path):
    laps = [make_lap(1, 44, 1, 80.0), make_lap(1, 44, 2, 90.0)]
    live_table = LiveLapStats(
        spark, write_feeds(tmp_path, sessions=[session(1)], laps=laps)
    )
    live_table.catch_up()
    write_feeds(tmp_path, laps=[make_lap(1, 44, 1, 95.0, ingested_at=JUNE)])
    assert values(live_table.catch_up(), "total_laps", "fastest_lap_seconds") == [
        (2, 90.0)
    ]


def test_late_arriving_lap_merges_two_track_runs(spark, tmp_path):
    laps = [
        make_lap(1, 44, 1, None, date_start=race_time_iso(0)),
        make_lap(1, 44, 3, 90.0, date_start=race_time_iso(600)),
    ]
    live_table = LiveTrackRuns(spark, write_feeds(tmp_path, laps=laps))
    assert live_table.catch_up().count() == 2
    write_feeds(
        tmp_path, laps=[make_lap(1, 44, 2, 90.0, date_start=race_time_iso(300))]
    )
    assert values(live_table.catch_up()) == [(1, 44, race_time(0), race_time(600), 3)]


def test_running_query_matches_pit_stop_when_out_lap_arrives(spark, tmp_path):
    live_table = LiveOutLaps(
        spark, write_feeds(tmp_path / "source", pit_stops=[stop(1, 44, 5, 21.0)])
    )
    write_feeds(tmp_path / "late", laps=[make_lap(1, 44, 6, 110.0)])
    query = live_table.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(live_table.result(), "matched", "out_lap_seconds") == [
            (False, None)
        ]
        late_file = tmp_path / "source/raw_laps.parquet/late.parquet"
        late_file.hardlink_to(tmp_path / "late/raw_laps.parquet/0.parquet")
        query.processAllAvailable()
        assert values(live_table.result(), "matched", "out_lap_seconds") == [
            (True, 110.0)
        ]
    finally:
        query.stop()


def test_each_batch_is_read_once_and_leaves_no_scratch_data(spark, tmp_path):
    scratch_dir = Path(get_shared_folder(spark))
    paths_before = set(scratch_dir.glob("*/*"))
    for lap_number in range(1, 6):
        laps = [make_lap(1, driver, lap_number, 90.0) for driver in range(10)]
        source_dir = write_feeds(tmp_path / "source", sessions=[session(1)], laps=laps)
    live_table = LiveLapStats(
        spark, source_dir, str(tmp_path / "live"), files_per_batch=1
    )
    query = live_table.start(availableNow=True)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [10] * 5
    assert set(values(live_table.result(), "total_laps")) == {(5,)}
    assert set(scratch_dir.glob("*/*")) == paths_before
