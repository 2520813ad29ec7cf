-- Each classified car with its lap and pit figures. Decimals make halves round up.
WITH laps AS (
    SELECT session_key, driver_number, count(*) AS total_laps,
           round(min(lap_duration)::decimal(38, 9), 3)::double AS fastest_lap_seconds,
           round(avg(lap_duration)::decimal(38, 9), 3)::double AS avg_lap_seconds,
           round(sum(lap_duration)::decimal(38, 9), 3)::double AS total_race_time_seconds
    FROM silver_laps
    GROUP BY ALL),
stops AS (
    SELECT session_key, driver_number, count(*) AS stop_count,
           round(min(pit_duration)::decimal(38, 9), 3)::double AS fastest_pit_seconds,
           round(avg(pit_duration)::decimal(38, 9), 3)::double AS avg_pit_seconds
    FROM silver_pit_stops
    GROUP BY ALL)
SELECT session_key, meeting_key, circuit_short_name, country_name, date_start, driver_number,
       name_acronym, full_name, team_name, final_position, total_laps, fastest_lap_seconds,
       avg_lap_seconds, total_race_time_seconds, coalesce(stop_count, 0) AS total_pit_stops,
       fastest_pit_seconds, avg_pit_seconds
FROM classified_cars
LEFT JOIN laps USING (session_key, driver_number)
LEFT JOIN stops USING (session_key, driver_number)
LEFT JOIN dim_drivers USING (driver_number)
