"""Each report on a handful of rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from gridlake.analytics import (
    circuits,
    pace,
    pit_stops,
    running_order,
    standings,
    teams,
)
from gridlake.plans import gold
from gridlake.quality import feeds, tables
from tests.compare import values
from tests.samples import (
    APRIL,
    AUGUST,
    JUNE,
    race_time,
    make_driver_record,
    race_time_iso,
    make_lap,
    make_position,
    session,
    stop,
    write_feeds,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def report(spark, tmp_path):
    """Runs a job on the given rows. Unless a calendar is given, session 1 is the only race."""

    def run(job, **rows):
        source = write_feeds(
            tmp_path / job.__name__, **{"sessions": [session(1)], **rows}
        )
        found = values(job(spark, source))
        return [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in found
        ]

    return run


def make_consecutive_laps(number, *seconds, key=1):
    """A car's laps from the first on, each beginning as the one before it ends."""
    return [
        make_lap(
            key,
            number,
            index + 1,
            float(duration),
            date_start=race_time_iso(sum(seconds[:index])),
        )
        for index, duration in enumerate(seconds)
    ]


def make_position_history(number, *positions, every=100):
    return [
        make_position(1, number, position, race_time_iso(every * n))
        for n, position in enumerate(positions)
    ]


def test_the_first_broken_rule_names_a_rejection(report):
    stops = [
        stop(1, 44, n, seconds)
        for n, seconds in enumerate((119.999, 120.0, 0.0, 0.0), 1)
    ]
    laps = [make_lap(1, None, 1, -1.0), make_lap(1, 44, 1, float("nan"))]
    rows = {
        "pit_stops": stops,
        "laps": laps,
        "positions": [make_position(1, 44, 3, "TBC")],
    }
    assert report(feeds.silver_quarantine, **rows) == [
        ("laps", 1, 44, 1, None, None, APRIL, "missing_value"),
        ("laps", 1, None, 1, None, -1.0, APRIL, "missing_key"),
        ("pit_stops", 1, 44, 2, None, 120.0, APRIL, "too_long"),
        ("pit_stops", 1, 44, 3, None, 0.0, APRIL, "not_positive"),
        ("pit_stops", 1, 44, 4, None, 0.0, APRIL, "not_positive"),
        ("positions", 1, 44, None, "TBC", 3.0, APRIL, "missing_key"),
    ]


def test_a_correction_supersedes_and_a_later_bad_value_does_not(report):
    versions = [
        *[make_lap(1, 44, 1, 90.0)] * 2,
        make_lap(1, 44, 1, 91.0, st_speed=300, ingested_at=JUNE),
        make_lap(1, 44, 1, -1.0, ingested_at=AUGUST),
    ]
    assert report(feeds.ingest_audit, sessions=[], laps=versions) == [
        ("laps", 2025, APRIL.date(), 2, 0, 0, 2, 1),
        ("laps", 2025, JUNE.date(), 1, 0, 1, 0, 1),
        ("laps", 2025, AUGUST.date(), 1, 1, 0, 0, 1),
    ]
    assert report(feeds.lap_corrections, laps=versions) == [
        (1, 44, 1, JUNE, "lap_duration", APRIL, 90.0, 91.0),
        (1, 44, 1, JUNE, "st_speed", APRIL, None, 300.0),
    ]


def test_a_feed_is_late_by_its_first_ingest(report):
    laps = [
        make_lap(1, 44, 1, 90.0),
        make_lap(1, 44, 2, 90.0),
        make_lap(1, 44, 1, 90.0, ingested_at=JUNE),
    ]
    assert report(feeds.race_feed_delays, laps=laps) == [
        (1, "drivers", race_time(7200), 0, None, None, None),
        (1, "laps", race_time(7200), 2, APRIL, JUNE, 36.0),
        (1, "pit_stops", race_time(7200), 0, None, None, None),
        (1, "positions", race_time(7200), 0, None, None, None),
    ]


def test_a_profile_counts_empty_text_as_a_value(report):
    entries = [
        make_driver_record(1, n, team_name=team)
        for n, team in enumerate(("A", "a", "", None, "A"), 3)
    ]
    profile = {
        row[:2]: row[2:]
        for row in report(tables.silver_column_profile, drivers=entries)
    }
    assert len(profile) == 44
    assert profile["drivers", "team_name"] == (5, 1, 3, None, None)
    assert profile["drivers", "driver_number"] == (5, 0, 5, 3.0, 7.0)
    assert profile["laps", "lap_duration"] == (0, 0, 0, None, None)


def test_a_misfiled_session_stays_listed_after_its_correction(report):
    calendar = [
        *[session(1, year=2024)] * 2,
        session(1, ingested_at=JUNE),
        session(2, year=None),
    ]
    assert report(feeds.session_year_mismatches, sessions=calendar) == [
        (1, 2025, 2024, 2, APRIL, APRIL, 2025, False),
        (2, 2025, None, 1, APRIL, APRIL, None, True),
    ]


def test_orphans_tell_unknown_drivers_from_those_entered_elsewhere(report):
    laps = [
        *make_consecutive_laps(44, 90),
        *make_consecutive_laps(7, 90, 90) * 2,
        *make_consecutive_laps(9, 90, -1),
    ]
    assert report(
        tables.feed_orphans,
        drivers=[make_driver_record(1, 44), make_driver_record(2, 7)],
        laps=laps,
    ) == [
        ("drivers", 2, 7, True, False, False, 1),
        ("laps", 1, 7, False, True, False, 2),
        ("laps", 1, 9, False, True, True, 1),
    ]


def test_gaps_end_at_the_last_valid_lap(report):
    laps = [make_lap(1, 44, n, 90.0) for n in (0, 2, 6)] + [
        make_lap(1, 44, n, None) for n in (4, 4, 9)
    ]
    assert report(tables.lap_sequence_gaps, laps=laps) == [
        (1, 44, 1, 1, 1, 0),
        (1, 44, 3, 5, 3, 1),
    ]


def test_only_a_race_with_one_winner_and_all_its_cars_is_consistent(report):
    assert report(
        tables.race_results_reconciliation,
        sessions=map(session, (1, 2, 3)),
        drivers=[make_driver_record(1, 44), make_driver_record(2, 44)],
        laps=[
            *make_consecutive_laps(44, 90),
            *make_consecutive_laps(44, 90, key=2),
            *make_consecutive_laps(9, 90, key=2),
        ],
        positions=[
            make_position(1, 44, 1),
            make_position(2, 44, 1),
            make_position(2, 7, 1),
        ],
    ) == [
        (1, 1, 1, 0, 0, 1, 0, True),
        (2, 1, 2, 1, 1, 2, 1, False),
        (3, 0, 0, 0, 0, 0, 0, False),
    ]


# Two races a day apart. Drivers 1 and 2 win one each; 3 starts once, and 2 changes teams.
TWO_RACES = {
    "sessions": [session(1), session(2, date_start=race_time_iso(SECONDS_PER_DAY))],
    "positions": [
        make_position(1, 1, 1),
        make_position(1, 2, 2),
        make_position(1, 3, 11),
        make_position(2, 1, 4),
        make_position(2, 2, 1),
    ],
    "drivers": [
        *(make_driver_record(1, number, team_name="Aurum") for number in (1, 2, 3)),
        make_driver_record(2, 1, team_name="Aurum"),
        make_driver_record(2, 2, team_name="AURUM"),
    ],
}


def test_equal_wins_are_ranked_by_the_average_finish(report):
    assert report(standings.driver_standings, **TWO_RACES) == [
        (2025, 1, 2, 1, 1, 2, 2.5, 2, 0),
        (2025, 2, 2, 1, 2, 2, 1.5, 1, 0),
        (2025, 3, 1, 0, 0, 0, 11.0, 3, 1),
    ]


def test_a_driver_who_does_not_race_stays_in_the_standings(report):
    assert report(standings.standings_by_race_day, **TWO_RACES) == [
        (2025, date(2025, 4, 6), 1, 1, 1, 1, 1, 1.0, 1),
        (2025, date(2025, 4, 6), 2, 1, 0, 1, 1, 2.0, 2),
        (2025, date(2025, 4, 6), 3, 1, 0, 0, 0, 11.0, 3),
        (2025, date(2025, 4, 7), 1, 2, 1, 1, 2, 2.5, 2),
        (2025, date(2025, 4, 7), 2, 2, 1, 2, 2, 1.5, 1),
        (2025, date(2025, 4, 7), 3, 1, 0, 0, 0, 11.0, 3),
    ]


def test_a_result_counts_for_the_team_of_the_day(report):
    assert report(standings.team_standings, **TWO_RACES) == [
        (2025, "AURUM", 1, 1, 1, 1, 1, 1, 1.0, 1),
        (2025, "Aurum", 3, 2, 4, 1, 2, 3, 4.5, 2),
    ]


def test_recent_form_covers_three_races_and_restarts_each_year(report):
    calendar = [session(key, year=2024 if key == 1 else 2025) for key in range(1, 6)]
    results = [
        make_position(key, 44, position)
        for key, position in enumerate((1, 9, 1, 2, 6), 1)
    ]
    found = report(
        standings.driver_season_evolution, sessions=calendar, positions=results
    )
    assert [row[4:] for row in found] == [
        (1, 1, None, None, 1.0, 1.0, 1),
        (1, 9, None, None, 9.0, 9.0, 0),
        (2, 1, 9, 8, 5.0, 5.0, 1),
        (3, 2, 1, -1, 4.0, 4.0, 1),
        (4, 6, 2, -4, 4.5, 3.0, 1),
    ]


def test_returning_to_a_team_starts_a_new_spell(report):
    calendar = [session(key, date_start=race_time_iso(key)) for key in range(5)]
    entries = [
        make_driver_record(key, 44, team_name=team)
        for key, team in enumerate(("A", None, *"ABA"))
    ]
    assert report(teams.driver_team_history, sessions=calendar, drivers=entries) == [
        (44, 1, "A", race_time(0), race_time(3), False, 2),
        (44, 2, "B", race_time(3), race_time(4), False, 1),
        (44, 3, "A", race_time(4), None, True, 1),
    ]


def test_three_teammates_make_three_duels_and_may_tie(report):
    results = [
        make_position(1, 1, 5),
        make_position(1, 2, 2),
        make_position(1, 3, 5),
        make_position(2, 1, 1),
        make_position(2, 2, 2),
    ]
    assert report(
        teams.teammate_head_to_head, **{**TWO_RACES, "positions": results}
    ) == [
        ("Aurum", 1, 2, 1, 0, 1, 0, -3.0),
        ("Aurum", 1, 3, 1, 0, 0, 1, 0.0),
        ("Aurum", 2, 3, 1, 1, 0, 0, 3.0),
    ]


def test_a_teams_mean_is_over_its_stops_and_equal_means_share_a_rank(report):
    stops = [
        (1, 1, 1, 20.0),
        (1, 1, 2, 20.0),
        (2, 1, 1, 26.0),
        (1, 2, 1, 22.0),
        (1, 9, 1, 12.0),
    ]
    assert report(
        pit_stops.team_pit_rollup,
        sessions=[session(1, circuit_short_name="Quenmoor"), session(2)],
        drivers=[
            make_driver_record(1, 1, team_name="A"),
            make_driver_record(1, 2, team_name="B"),
        ],
        pit_stops=[stop(*one) for one in stops],
    ) == [
        ("all", None, None, 5, 12.0, 20.0, 26.0, None),
        ("team", "A", None, 3, 20.0, 22.0, 26.0, 1),
        ("team", "B", None, 1, 22.0, 22.0, 22.0, 1),
        ("team", None, None, 1, 12.0, 12.0, 12.0, None),
        ("team_circuit", "A", "Quenmoor", 2, 20.0, 20.0, 20.0, None),
        ("team_circuit", "A", None, 1, 26.0, 26.0, 26.0, None),
        ("team_circuit", "B", "Quenmoor", 1, 22.0, 22.0, 22.0, None),
        ("team_circuit", None, "Quenmoor", 1, 12.0, 12.0, 12.0, None),
    ]


def test_ties_among_the_ten_fastest_stops_go_to_the_lower_driver(report):
    stops = [stop(1, number, 3, 20.0) for number in range(1, 12)] + [
        stop(1, 11, 4, 19.0)
    ]
    assert report(pit_stops.fastest_pit_stops, pit_stops=stops) == [
        (2025, 1, 1, 11, 4, 19.0, None, None, None),
        *(
            (2025, number + 1, 1, number, 3, 20.0, None, None, None)
            for number in range(1, 10)
        ),
    ]


def test_a_stop_costs_its_two_laps_less_twice_the_median(report):
    assert report(
        pit_stops.pit_stop_cost,
        laps=make_consecutive_laps(44, 90, 95, 110, 91),
        pit_stops=[stop(1, 44, 2, 21.0), stop(1, 44, 4, 22.0)],
        positions=make_position_history(44, 2, 5, every=200),
    ) == [
        (1, 44, 2, 21.0, 95.0, 110.0, 93.0, 19_000, 2, 5, 3),
        (1, 44, 4, 22.0, 91.0, None, 93.0, None, 5, None, None),
    ]


def test_of_equally_common_strategies_the_one_with_fewer_stops_is_named(report):
    results = [make_position(1, number, number) for number in (1, 2, 3, 6)]
    stops = [stop(1, 1, 9, 20.0), stop(1, 6, 9, 20.0)]
    assert report(
        pit_stops.pit_strategy_outcomes, positions=results, pit_stops=stops
    ) == [
        (None, 0, 2, 0, 2, 2.5, 0.5, True),
        (None, 1, 2, 1, 1, 3.5, 0.5, False),
    ]


def test_stops_that_only_touch_do_not_overlap(report):
    stops = [
        stop(1, n, 5, 20.0, date=race_time_iso(at))
        for n, at in enumerate((0, 0, 20, 39.999), 1)
    ]
    assert report(
        pit_stops.pit_lane_traffic, pit_stops=[*stops, stop(1, 9, 5, 20.0)]
    ) == [
        (1, 1, 5, race_time(0), race_time(20), 1, 1),
        (1, 2, 5, race_time(0), race_time(20), 1, 1),
        (1, 3, 5, race_time(20), race_time(40), 1, 0),
        (1, 4, 5, race_time(39.999), race_time(59.999), 1, 1),
    ]


def test_a_position_exactly_at_the_end_of_a_lap_counts(report):
    positions = [
        make_position(1, 44, 3, race_time_iso(180)),
        make_position(1, 44, 2, race_time_iso(270.001)),
    ]
    assert report(
        running_order.lap_chart,
        laps=make_consecutive_laps(44, 90, 90, 90),
        positions=positions,
    ) == [
        (1, 44, 1, race_time(90), None, None),
        (1, 44, 2, race_time(180), 3, race_time(180)),
        (1, 44, 3, race_time(270), 3, race_time(180)),
    ]


def test_a_dead_heat_is_led_by_the_lower_number(report):
    laps = [
        *make_consecutive_laps(7, 90),
        *make_consecutive_laps(5, 90),
        *make_consecutive_laps(1, 91.25),
    ]
    assert report(running_order.gap_to_leader, laps=laps) == [
        (1, 1, 1, race_time(91.25), 3, 5, 1250, 1250),
        (1, 5, 1, race_time(90), 1, 5, 0, None),
        (1, 7, 1, race_time(90), 2, 5, 0, 0),
    ]


def test_places_won_and_lost_add_up_to_the_net_gain(report):
    positions = make_position_history(44, 8, 3, 3, 10, 6) + make_position_history(7, 2)
    assert report(running_order.places_gained, positions=positions) == [
        (1, 7, 2, 2, 2, 2, 0, 0, 0, 0),
        (1, 44, 8, 6, 3, 10, 2, 9, 7, 3),
    ]


def test_a_lap_begun_as_the_lead_is_lost_does_not_count(report):
    rows = {
        "positions": make_position_history(44, 1, 1, 2, 1),
        "laps": make_consecutive_laps(44, 100, 100, 100, 100),
    }
    assert report(running_order.lead_spells, **rows) == [
        (1, 44, race_time(0), race_time(200), 200_000, 2),
        (1, 44, race_time(300), None, None, 1),
    ]


def test_only_mirrored_moves_at_one_instant_are_swaps(report):
    swap = make_position_history(1, 4, 1) + make_position_history(2, 1, 4)
    rotation = (
        make_position_history(3, 5, 6)
        + make_position_history(4, 6, 7)
        + make_position_history(5, 7, 5)
    )
    apart = make_position_history(6, 9, 8) + make_position_history(7, 8, 9, every=101)
    found = report(running_order.position_swaps, positions=swap + rotation + apart)
    assert found == [(1, race_time(100), 1, 2, 4, 1)]


def test_the_lap_of_a_stop_ends_its_stint_and_sets_no_trend(report):
    rows = {
        "laps": make_consecutive_laps(44, 99, 90, 92, 103, 110),
        "pit_stops": [stop(1, 44, 4, 20.0)],
    }
    assert report(pace.race_stints, **rows) == [
        (1, 44, 1, 1, 4, 4, 96.0, 2.0),
        (1, 44, 2, 5, 5, 1, 110.0, None),
    ]


def test_a_lap_at_exactly_the_factor_is_not_slow_and_a_missing_one_ends_a_phase(report):
    laps = make_consecutive_laps(44, *[100] * 5, 120, 130, 150, -1, 125)
    found = report(pace.slow_phases, laps=laps)
    assert found == [(1, 7, 8, 2, 100.0, 1.5), (1, 10, 10, 1, 100.0, 1.25)]


def test_cars_tied_for_third_at_a_speed_trap_all_stay(report):
    kmh = {1: (330, 330), 2: (0, 320), 3: (310,), 4: (300, 310), 5: (309,)}
    laps = [
        make_lap(1, car, n, 90.0, st_speed=v)
        for car in kmh
        for n, v in enumerate(kmh[car], 1)
    ]
    assert report(pace.speed_trap_ranking, laps=laps) == [
        (1, "st", 1, 330.0, 1, 2, 1),
        (1, "st", 2, 320.0, 2, 1, 2),
        (1, "st", 3, 310.0, 1, 1, 3),
        (1, "st", 4, 310.0, 2, 2, 3),
    ]


def test_consistency_leaves_out_the_first_lap_and_interpolates(report):
    laps = [
        *make_consecutive_laps(44, 200, 88, 90, 92),
        *make_consecutive_laps(7, 200, 99),
    ]
    assert report(pace.lap_consistency, laps=laps) == [
        (1, 7, 1, 99.0, 99.0, None, 1.1),
        (1, 44, 3, 90.0, 91.6, 2.0, 1.0),
    ]


def test_the_last_qualifying_counts_with_those_who_did_not_race(report):
    qualifying = [session(key, session_type="Qualifying") for key in (2, 3)]
    assert report(
        pace.qualifying_vs_race,
        sessions=[session(1), *qualifying, session(4, meeting_key=None)],
        laps=[
            *make_consecutive_laps(44, 70, key=2),
            *make_consecutive_laps(44, 85, 81, key=3),
            *make_consecutive_laps(9, 80, key=3),
        ],
        positions=[
            make_position(1, 44, 1),
            make_position(1, 7, 2),
            make_position(4, 44, 5),
        ],
    ) == [
        (1, 7, 2, 3, None, None, None),
        (1, 44, 1, 3, 81.0, 2, 1),
        (4, 44, 5, *[None] * 4),
    ]


def test_equalling_a_lap_record_sets_none(report):
    assert report(
        circuits.circuit_record_progression,
        laps=make_consecutive_laps(44, 90, 90, 95, 89),
    ) == [
        (1, 1, 1, 44, 1, 90.0, race_time(0), None, race_time(275)),
        (1, 2, 1, 44, 4, 89.0, race_time(275), 90.0, None),
    ]


def test_a_circuit_takes_even_the_nulls_of_its_highest_session(report):
    calendar = [
        session(
            1,
            circuit_short_name="Old",
            country_name="Norland",
            date_start=race_time_iso(SECONDS_PER_DAY),
        ),
        session(2, session_type="race"),
        session(3, circuit_short_name="New", date_start="TBC"),
        session(4, circuit_key=None),
    ]
    found = report(gold.dim_circuits, sessions=calendar)
    assert found == [
        (1, "New", None, None, 3, 2, race_time(0), race_time(SECONDS_PER_DAY))
    ]
