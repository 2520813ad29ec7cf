-- Each car's best sectors against its fastest lap.
SELECT session_key, driver_number,
       min(duration_sector_1) FILTER (duration_sector_1 > 0) AS best_sector_1,
       min(duration_sector_2) FILTER (duration_sector_2 > 0) AS best_sector_2,
       min(duration_sector_3) FILTER (duration_sector_3 > 0) AS best_sector_3,
       best_sector_1 + best_sector_2 + best_sector_3 AS ideal_lap_seconds,
       min(lap_duration) AS fastest_lap_seconds,
       first(lap_number ORDER BY lap_duration, lap_number) AS fastest_lap_number,
       round((fastest_lap_seconds - ideal_lap_seconds) * 1000)::bigint AS time_left_ms
FROM silver_laps
GROUP BY session_key, driver_number
