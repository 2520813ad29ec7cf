-- The row count and control total of each gold table.
SELECT 'dim_drivers' AS table_name, count(*) AS row_count, count(team_name) AS control_total
FROM dim_drivers
UNION ALL
SELECT 'fct_race_results', count(*), coalesce(sum(total_laps), 0)::bigint
FROM fct_race_results
UNION ALL
SELECT 'fct_pit_stop_analysis', count(*), coalesce(sum(total_pit_stops), 0)::bigint
FROM fct_pit_stop_analysis
UNION ALL
SELECT 'agg_driver_performance', count(*), coalesce(sum(podiums), 0)::bigint
FROM agg_driver_performance
