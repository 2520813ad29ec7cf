"""Registry of the reports that can be run by name, grouped by input source."""

from __future__ import annotations

from gridlake.analytics import (
    circuits,
    pace,
    pit_stops,
    running_order,
    standings,
    teams,
)
from gridlake.learning import anomalies, forecasts, missing_laps, ratings, track_types
from gridlake.plans import bronze, ingest, silver
from gridlake.quality import feeds, tables

LANDING_REPORTS = (
    bronze.bronze_file_inventory,
    bronze.bronze_laps_scan,
    bronze.bronze_schema_drift,
    bronze.bronze_type_failures,
    silver.season_load_rejects,
)

# These reports need rejected or superseded records, which the published silver tables exclude.
FEED_REPORTS = (
    feeds.silver_quarantine,
    feeds.ingest_audit,
    feeds.race_feed_delays,
    feeds.session_year_mismatches,
    feeds.lap_corrections,
    feeds.approx_feed_cardinality,
    tables.lap_sequence_gaps,
    missing_laps.untimed_lap_estimates,
)

SILVER_REPORTS = (
    ingest.finished_races,
    tables.silver_column_profile,
    tables.feed_orphans,
    tables.race_results_reconciliation,
    standings.driver_standings,
    standings.team_standings,
    standings.standings_by_race_day,
    standings.driver_season_evolution,
    teams.driver_team_history,
    teams.teammate_head_to_head,
    teams.teammate_networks,
    circuits.circuit_lap_times,
    circuits.circuit_record_progression,
    circuits.approx_lap_percentiles,
    circuits.lap_preview_sample,
    pace.race_stints,
    pace.lap_consistency,
    pace.slow_phases,
    pace.ideal_laps,
    pace.speed_trap_ranking,
    pace.qualifying_vs_race,
    pit_stops.team_pit_rollup,
    pit_stops.fastest_pit_stops,
    pit_stops.pit_strategy_outcomes,
    pit_stops.pit_stop_cost,
    pit_stops.pit_lane_traffic,
    running_order.lap_chart,
    running_order.gap_to_leader,
    running_order.places_gained,
    running_order.lead_spells,
    running_order.position_swaps,
    ratings.driver_strength,
    ratings.driver_pace_factors,
    ratings.driver_rating_by_month,
    forecasts.lap_time_forecast,
    forecasts.pit_stop_forecast,
    forecasts.podium_forecast,
    track_types.race_speed_clusters,
    anomalies.lap_anomaly_scores,
)

REPORTS = {
    report.__name__: report
    for report in (*LANDING_REPORTS, *FEED_REPORTS, *SILVER_REPORTS)
}
