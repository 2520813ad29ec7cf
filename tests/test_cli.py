from __future__ import annotations

import pytest

from gridlake.cli import main
from gridlake.reports import REPORTS
from tests.compare import values
from tests.samples import (
    make_driver_record,
    make_lap,
    make_position,
    session,
    write_feeds,
)


@pytest.fixture
def source(spark, tmp_path):
    return write_feeds(
        tmp_path / "source",
        sessions=[session(1, year=2024, circuit_short_name="Ölbach")],
        drivers=[make_driver_record(1, 44, full_name="Zoë Øster")],
        laps=[make_lap(1, 44, 1, 90.5)],
        positions=[make_position(1, 44, 1)],
    )


def test_season_pipeline_end_to_end(spark, source, tmp_path, monkeypatch, capsys):
    (tmp_path / "landing").mkdir()
    monkeypatch.setenv("GRIDLAKE_LANDING", str(tmp_path / "landing"))
    monkeypatch.setenv("GRIDLAKE_WAREHOUSE", str(tmp_path / "warehouse"))
    monkeypatch.setenv("GRIDLAKE_SEASON", "2024")
    main(["ingest", "--source", source])
    main(["silver"])
    main(["gold"])
    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT full_name FROM racing_gold.agg_driver_performance WHERE wins = 1",
        ]
    )
    assert "Zoë Øster" in capsys.readouterr().out
    main(["report", "circuit_lap_times", "--output", str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert values(report_df, "circuit_short_name", "avg_lap_seconds") == [
        ("Ölbach", 90.5)
    ]


def test_merge_and_follow_commands_print_results(source, tmp_path, capsys):
    main(["merge", "laps", source, str(tmp_path / "laps")])
    assert "inserted" in capsys.readouterr().out
    main(["follow", "lap_figures", str(tmp_path / "live"), "--source", source])
    assert "90.5" in capsys.readouterr().out


@pytest.mark.parametrize("key, is_shown", [("1", True), ("2", False)])
def test_report_filters_by_session(source, capsys, key, is_shown):
    main(["report", "ideal_laps", "--source", source, "--session", key])
    assert ("90.5" in capsys.readouterr().out) == is_shown


def test_error_message_names_missing_setting(capsys):
    with pytest.raises(SystemExit):
        main(["rebuild"])
    assert "missing required setting: landing" in capsys.readouterr().err


def test_reports_command_lists_all_reports_with_descriptions(capsys):
    main(["reports"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(REPORTS)
    assert all(line.endswith(".") for line in lines)
