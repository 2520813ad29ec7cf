"""Compare each job that can be expressed in SQL with its reference SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridlake.analytics import (
    circuits,
    pace,
    pit_stops,
    running_order,
    standings,
    teams,
)
from gridlake.definitions import get_definition_sql
from gridlake.plans import adhoc, bronze, export, gold, ingest, season, silver
from gridlake.quality import feeds, tables
from gridlake.storage.database import Database
from gridlake.streaming import laps as live_laps
from gridlake.streaming import pit_stops as live_pit_stops
from gridlake.streaming import positions as live_positions
from tests.compare import assert_same_rows, run_sql

# These jobs sort or rank rows within groups, so they use a different code path for skewed keys.
ORDERING_JOBS = (
    feeds.lap_corrections,
    tables.lap_sequence_gaps,
    standings.driver_standings,
    standings.team_standings,
    standings.standings_by_race_day,
    standings.driver_season_evolution,
    teams.driver_team_history,
    teams.teammate_head_to_head,
    teams.teammate_networks,
    circuits.circuit_lap_times,
    circuits.circuit_record_progression,
    pace.race_stints,
    pace.lap_consistency,
    pace.slow_phases,
    pace.qualifying_vs_race,
    pit_stops.team_pit_rollup,
    pit_stops.pit_stop_cost,
    pit_stops.pit_lane_traffic,
    running_order.lap_chart,
    running_order.gap_to_leader,
    running_order.places_gained,
    running_order.lead_spells,
    running_order.position_swaps,
)

OTHER_JOBS = (
    ingest.finished_races,
    ingest.season_ingest,
    bronze.bronze_file_inventory,
    bronze.bronze_laps_scan,
    bronze.bronze_schema_drift,
    bronze.bronze_type_failures,
    bronze.bronze_parquet_layout,
    silver.bronze_to_silver,
    silver.season_load_rejects,
    silver.silver_sessions,
    silver.silver_drivers,
    silver.silver_laps,
    silver.silver_pit_stops,
    silver.silver_positions,
    gold.dim_drivers,
    gold.dim_circuits,
    gold.fct_race_results,
    gold.fct_pit_stop_analysis,
    gold.agg_driver_performance,
    gold.silver_to_gold,
    season.season_end_to_end,
    adhoc.gold_sql_leaderboard,
    adhoc.gold_sql_circuit_results,
    export.race_results_export,
    feeds.silver_quarantine,
    feeds.race_feed_delays,
    feeds.ingest_audit,
    feeds.session_year_mismatches,
    tables.silver_column_profile,
    tables.feed_orphans,
    tables.race_results_reconciliation,
    pace.ideal_laps,
    pace.speed_trap_ranking,
    pit_stops.fastest_pit_stops,
    pit_stops.pit_strategy_outcomes,
    live_laps.stream_silver_laps,
    live_laps.stream_race_lap_stats,
    live_laps.stream_lap_windows,
    live_laps.stream_track_runs,
    live_pit_stops.stream_team_pit_stats,
    live_pit_stops.stream_pit_out_laps,
    live_positions.stream_final_positions,
)


def compute_expected(job, data_dir):
    return run_sql(get_definition_sql(job.__name__), data_dir)


def assert_jobs_match_definitions(spark, subtests, jobs, data_dir):
    """Check jobs against their SQL definitions, concurrently as small jobs leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        futures = [
            pool.submit(lambda job: job(spark, data_dir).toArrow(), job) for job in jobs
        ]
        for job, future in zip(jobs, futures):
            with subtests.test(job.__name__):
                assert_same_rows(future.result(), compute_expected(job, data_dir))
    return [future.result().num_rows for future in futures]


@pytest.mark.parametrize(
    "job",
    [
        ingest.finished_races,
        bronze.bronze_laps_scan,
        feeds.ingest_audit,
        standings.standings_by_race_day,
        live_laps.stream_lap_windows,
    ],
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, configure, odd_tables, job
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.ansi.enabled": False,
        }
    )
    assert_same_rows(job(spark, odd_tables), compute_expected(job, odd_tables))


def test_parquet_results_match_json_results(spark, odd_tables):
    expected = run_sql(get_definition_sql("season_race_results"), odd_tables)
    assert_same_rows(season.season_results_via_parquet(spark, odd_tables), expected)


def test_reports_from_published_silver_match_reports_from_feeds(spark, odd_tables):
    database = Database.scratch(spark, "silver")
    silver.publish_silver(odd_tables, database)
    for job in (pace.race_stints, running_order.lead_spells, pit_stops.pit_stop_cost):
        assert_same_rows(job(spark, database), compute_expected(job, odd_tables))
