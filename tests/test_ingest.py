from __future__ import annotations

import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from gridlake.entities import ENTITIES, LAPS
from gridlake.functions.paths import format_timestamp
from gridlake.plans import ingest
from gridlake.plans.ingest import SeasonIngest, finished_races, season_ingest
from gridlake.plans.season import season_results_via_parquet, season_source_to_gold
from gridlake.plans.silver import load_season
from gridlake.settings import MissingSettingError
from gridlake.sources.feeds import open_feeds, filter_feeds_by_session
from gridlake.sources.landing import Landing
from gridlake.sources.records import typed_records
from gridlake.sources.silver import Silver
from gridlake.storage.database import Database
from gridlake.storage.json_folders import append_version
from tests.compare import assert_same_rows, counted_tasks, values
from tests.samples import (
    JUNE,
    make_driver_record,
    race_time_iso,
    make_lap,
    make_position,
    session,
    write_feeds,
    write_tree,
)


@pytest.fixture
def source(tmp_path):
    """Write feeds for a sprint and race at one meeting, a race at another, and a qualifying session (no pit stops)."""
    return write_feeds(
        tmp_path / "source",
        sessions=[
            session(1),
            session(2),
            session(3, meeting_key=1254),
            session(4, session_type="Qualifying"),
        ],
        drivers=[make_driver_record(1, 44, full_name='Zoë "Z"\nØster')],
        laps=[
            make_lap(key, 44, 1, 90.5, date_start=race_time_iso(0.25), st_speed=301)
            for key in (1, 2, 3)
        ]
        + [make_lap(1, 44, 2, float("nan")), make_lap(1, None, 3, -1.0)],
        positions=[make_position(1, 44, 1)],
    )


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def read_landed_files(folder):
    return {
        str(file.relative_to(folder)): file.read_text()
        for file in folder.rglob("*.json")
    }


def test_finished_races_require_valid_end_time_in_the_past(spark, tmp_path):
    end_times = (
        "2020-03-15T15:00:00+00:00",
        "2099-12-31T15:00:00Z",
        "2025-10-01T00:00:00",
        None,
        "",
        "x",
    )
    sessions = [
        session(key, date_end=end_time, meeting_key=None)
        for key, end_time in enumerate(end_times)
    ]
    excluded_sessions = [session(10, session_type="race"), session(11, year=2024)]
    races_df = finished_races(
        spark, write_feeds(tmp_path, sessions=sessions + excluded_sessions)
    )
    assert values(races_df) == [(0, "00", "unknown", datetime(2020, 3, 15, 15))]


def test_records_land_unmodified_in_timestamped_files(spark, source, landing):
    job = SeasonIngest(spark, source, str(landing))
    assert values(job.run(), "folder", "records", "sessions") == [
        ("drivers/year=2025/round=07", 1, 1),
        ("laps/year=2025/round=07", 4, 2),
        ("laps/year=2025/round=1254", 1, 1),
        ("positions/year=2025/round=07", 1, 1),
        ("sessions/year=2025", 4, 4),
    ]
    files = read_landed_files(landing)
    assert len(files) == 5 and all(
        f"/{format_timestamp(job.started_at)}." in path for path in files
    )
    assert not (landing / "pit_stops").exists()
    (driver_json,) = read_landed_files(landing / "drivers").values()
    assert "Zoë" in driver_json and json.loads(driver_json)["team_name"] is None


def test_rerun_appends_files_and_silver_matches_source(spark, source, landing):
    SeasonIngest(spark, source, str(landing)).run()
    initial_files = read_landed_files(landing)
    SeasonIngest(spark, source, str(landing)).run()
    assert initial_files.items() < read_landed_files(landing).items() and len(
        read_landed_files(landing)
    ) == 2 * len(initial_files)
    database = Database.scratch(spark, "silver")
    load_season(Landing(spark, str(landing)), 2025, database)
    for entity in ENTITIES:
        assert_same_rows(
            database.table(entity.name), Silver.of(spark, source).table(entity)
        )


def test_correction_supersedes_original_landed_in_same_run(spark, tmp_path, landing):
    versions = [make_lap(1, 44, 1, 80.0), make_lap(1, 44, 1, 90.0, ingested_at=JUNE)]
    feeds = {
        "sessions": [session(1)],
        "laps": versions,
        "positions": [make_position(1, 44, 1)],
    }
    season_ingest(spark, write_feeds(tmp_path / "feeds", **feeds), str(landing))
    database = Database.scratch(spark, "silver")
    load_season(Landing(spark, str(landing)), 2025, database)
    assert values(database.table("laps"), "lap_duration") == [(90.0,)]
    results_df = season_results_via_parquet(spark, str(landing))
    assert values(results_df, "fastest_lap_seconds") == [(90.0,)]


def test_landing_path_must_be_set_and_exist(spark, source, tmp_path):
    with pytest.raises(MissingSettingError, match="landing"):
        SeasonIngest(spark, source, "")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        SeasonIngest(spark, source, str(tmp_path / "nowhere"))


def test_failed_race_is_logged_and_landed_on_resume(
    spark, source, landing, monkeypatch, caplog
):
    def fail_on_session_2(df, folder, partition_cols, *args):
        key = col("session_key")
        key_or_error = (
            when(key == 2, raise_error("refused")).otherwise(key)
            if partition_cols
            else key
        )
        append_version(
            df.withColumn("session_key", key_or_error), folder, partition_cols, *args
        )

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "append_version", fail_on_session_2)
        report_df = SeasonIngest(spark, source, str(landing)).run()
    assert values(report_df.filter("entity = 'laps'"), "records") == [(1,), (3,)]
    assert "could not land the laps of session 2" in caplog.text

    files_before_resume = read_landed_files(landing)
    first_resume_df = SeasonIngest(spark, source, str(landing)).resume()
    columns = "session_key", "status", "records_before", "records_added"
    assert values(first_resume_df.filter("entity = 'laps'"), *columns) == [
        (1, "present", 3, 0),
        (2, "landed", 0, 1),
        (3, "present", 1, 0),
    ]
    files_after_resume = read_landed_files(landing)
    assert files_before_resume.items() < files_after_resume.items()
    second_resume_df = SeasonIngest(spark, source, str(landing)).resume()
    assert set(values(second_resume_df, "status")) == {("present",), ("missing",)}
    assert read_landed_files(landing) == files_after_resume


def test_remaining_races_land_regardless_of_failure_count(
    spark, tmp_path, landing, monkeypatch
):
    def fail_on_early_sessions(df, folder, partition_cols, *args):
        if partition_cols and not df.filter("session_key < 25").isEmpty():
            raise PySparkException("refused")
        append_version(df, folder, partition_cols, *args)

    monkeypatch.setattr(ingest, "append_version", fail_on_early_sessions)
    feeds = {
        "sessions": map(session, range(28)),
        "laps": [make_lap(n, 44, 1, 90.0) for n in range(28)],
    }
    job = SeasonIngest(spark, write_feeds(tmp_path / "feeds", **feeds), str(landing))
    status_counts_df = (
        job.run_by_race().filter("entity = 'laps'").groupBy("status", "error").count()
    )
    assert values(status_counts_df) == [("failed", "refused", 25), ("landed", None, 3)]
    assert values(spark.read.json(str(landing / "laps")), "session_key") == [
        (25,),
        (26,),
        (27,),
    ]


def test_unwritable_landing_folder_aborts_run(spark, source, landing):
    (landing / "drivers").write_text("a file where a folder should be")
    with pytest.raises(Py4JJavaError):
        SeasonIngest(spark, source, str(landing)).run()


def test_outage_fails_one_feed_and_skips_subsequent_feeds(
    spark, source, landing, caplog
):
    def fake_request(feed, session_key):
        if (feed, session_key) == ("laps", 1):
            raise TimeoutError("no answer")

    report_df = SeasonIngest(
        spark, source, str(landing), request=fake_request
    ).run_by_race()
    assert values(
        report_df.filter("session_key = 1"), "entity", "status", "records", "error"
    ) == [
        ("drivers", "landed", 1, None),
        ("laps", "failed", 0, "TimeoutError: no answer"),
        ("pit_stops", "skipped", 0, None),
        ("positions", "skipped", 0, None),
    ]
    assert "could not land the laps of session 1: TimeoutError" in caplog.text
    assert values(spark.read.json(str(landing / "laps")), "session_key") == [(2,), (3,)]
    assert not (landing / "positions").exists()


def test_source_to_gold_returns_same_results_on_rerun(spark, source, landing):
    with pytest.raises(MissingSettingError, match="database"):
        season_source_to_gold(spark, source, str(landing), gold="")
    for completed_runs in range(2):
        assert len(read_landed_files(landing)) == 5 * completed_runs
        results_df = season_source_to_gold(spark, source, str(landing))
        columns = (
            "session_key",
            "full_name",
            "final_position",
            "total_laps",
            "avg_lap_seconds",
        )
        assert values(results_df, *columns) == [(1, 'Zoë "Z"\nØster', 1, 1, 90.5)]


def test_report_counts_are_evaluated_lazily(spark, source, landing, monkeypatch):
    original_per_session = ingest._per_session
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    def spy_per_session(records_df):
        counts_df = original_per_session(records_df)
        return counts_df.mapInArrow(count_rows, counts_df.schema)

    monkeypatch.setattr(ingest, "_per_session", spy_per_session)
    report_df = SeasonIngest(spark, source, str(landing)).run()
    assert len(read_landed_files(landing)) == 5 and row_counter.value == 0
    assert values(report_df.agg(F.sum("records"))) == [(11,)] and row_counter.value > 0


def test_session_key_range_is_pushed_down_to_scan(
    spark, source, landing, monkeypatch, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    monkeypatch.setattr(ingest, "append_version", lambda df, *_: df.explain())
    SeasonIngest(spark, source, str(landing)).run()
    (scan,) = (
        line for line in capsys.readouterr().out.splitlines() if "raw_laps" in line
    )
    assert "GreaterThanOrEqual(session_key,1), LessThanOrEqual(session_key,3)" in scan


def test_race_without_records_is_reported_empty_when_others_fail(
    spark, tmp_path, landing, monkeypatch, at_any_size
):
    def fail_on_laps(df, folder, *args):
        if "/laps/" in folder:
            raise PySparkException("refused")
        append_version(df, folder, *args)

    monkeypatch.setattr(ingest, "append_version", fail_on_laps)
    source = write_feeds(
        tmp_path / "feeds",
        sessions=map(session, (1, 1, 2, 3, None)),
        laps=[make_lap(key, 44, 1, 90.0) for key in (1, 3, None)],
        positions=[make_position(key, 44, 1) for key in (2, 2, None, 9)],
    )
    report_df = SeasonIngest(spark, source, str(landing)).run_by_race()
    actual = values(report_df, "status", "entity", "session_key", "records")
    assert [status for status, *_ in actual[:9]] == ["empty"] * 9
    assert actual[9:] == [
        ("failed", "laps", 1, 0),
        ("failed", "laps", 3, 0),
        ("landed", "positions", 2, 2),
    ]


def test_unreadable_feed_aborts_run(spark, source, landing, tmp_path):
    # Synthetic test data: deliberately not a valid Parquet file.
    (tmp_path / "source/raw_laps.parquet/damaged.parquet").write_text("no footer here")
    with pytest.raises((Py4JJavaError, PySparkException), match="damaged.parquet"):
        SeasonIngest(spark, source, str(landing)).run()


def test_feeds_can_be_filtered_by_session(spark, source):
    assert values(
        filter_feeds_by_session(open_feeds(spark, source), 2, 3)(LAPS), "session_key"
    ) == [
        (2,),
        (3,),
    ]


def test_resume_does_not_launch_one_task_per_landed_round(spark, tmp_path, landing):
    race_keys = range(600)
    sessions = [session(key, meeting_key=key) for key in race_keys]
    laps = [make_lap(key, 44, 1, 90.0) for key in race_keys]
    partial_source = write_feeds(
        tmp_path / "earlier", sessions=sessions, laps=laps[:500]
    )
    SeasonIngest(spark, partial_source, str(landing)).run()
    full_source = write_feeds(tmp_path / "later", sessions=sessions, laps=laps)
    with counted_tasks(spark) as task_counts:
        report_df = (
            SeasonIngest(spark, full_source, str(landing))
            .resume()
            .filter("entity = 'laps'")
        )
    assert values(report_df.groupBy("status").count()) == [
        ("landed", 100),
        ("present", 500),
    ]
    assert len(read_landed_files(landing / "laps")) == len(race_keys)
    assert max(task_counts) < 500


def test_resume_fully_parses_only_files_it_cannot_count_directly(
    spark, source, landing, monkeypatch
):
    def spy_typed_records(files_df, *args):
        parsed_paths.extend(path for (path,) in values(files_df, "path"))
        return typed_records(files_df, *args)

    # Synthetic test data: valid files with alternative JSON formatting, then malformed files.
    file_contents = {
        "array.json": '[{"session_key":1},{"session_key":2}]',
        "a.lines-quoted.json": '{"session_key":"2"}\n{"session_key":2.0}\n',
        "a.lines-twice.json": '{"session_key":1,"session_key":3}\n',
        "a.lines-cut.json": '{"session_key":1}\n{"session_key":1,"lap',
        "a.lines-bare.json": '{"session_key":1,"lap_duration":NaN}\n',
        "a.lines-blank.json": '{"session_key":1}\n\n{"session_key":1}\n',
        "a.lines-joined.json": '{"session_key":1}{"session_key":1}\n',
        "a.lines-empty.json": "",
    }
    nonstandard_files = {
        f"laps/year=2025/round=07/{name}": text for name, text in file_contents.items()
    }
    standard_jsonl = (
        '{"car":{"session_key":1},"lap_duration":"NaN","session_key":3}\n{}\n'
    )
    SeasonIngest(spark, source, str(landing)).run()
    write_tree(
        landing,
        {
            **nonstandard_files,
            "laps/year=2025/round=07/a.lines-plain.json": standard_jsonl,
        },
    )
    parsed_paths = []
    monkeypatch.setattr(ingest, "typed_records", spy_typed_records)
    report_df = (
        SeasonIngest(spark, source, str(landing)).resume().filter("entity = 'laps'")
    )
    assert values(report_df, "session_key", "records_before") == [
        (1, 4),
        (2, 4),
        (3, 3),
    ]
    assert sorted(parsed_paths) == sorted(nonstandard_files)
