-- Each driver's totals over all results.
SELECT driver_number, name_acronym, full_name, team_name, count(*) AS races_completed,
       count(*) FILTER (final_position = 1) AS wins,
       count(*) FILTER (final_position <= 3) AS podiums,
       count(*) FILTER (final_position <= 10) AS points_finishes,
       round(avg(final_position)::decimal(38, 9), 2)::double AS avg_final_position,
       round(avg(fastest_lap_seconds)::decimal(38, 9), 3)::double AS avg_fastest_lap,
       round(avg(total_pit_stops)::decimal(38, 9), 2)::double AS avg_pit_stops_per_race
FROM fct_race_results
GROUP BY ALL
