-- The race results that the files landed for 2025 give.
WITH silver AS (SELECT * FROM season_records WHERE kept),
cars AS (
    SELECT session_key, driver_number,
           arg_max(measure, instant)::integer AS final_position,
           list(measure) FILTER (entity = 'laps') AS laps,
           list(measure) FILTER (entity = 'pit_stops') AS stops
    FROM silver
    GROUP BY ALL),
calendar AS (
    SELECT session_key, meeting_key, circuit_short_name, country_name, date_start
    FROM silver
    WHERE entity = 'sessions' AND session_type = 'Race'),
drivers AS (
    SELECT driver_number, name_acronym, full_name, team_name
    FROM silver
    WHERE entity = 'drivers'
    QUALIFY session_key = max(session_key) OVER (PARTITION BY driver_number))
SELECT calendar.*, driver_number, name_acronym, full_name, team_name, final_position,
       len(laps) AS total_laps,
       round(list_min(laps)::decimal(38, 9), 3)::double AS fastest_lap_seconds,
       round(list_avg(laps)::decimal(38, 9), 3)::double AS avg_lap_seconds,
       round(list_sum(laps)::decimal(38, 9), 3)::double AS total_race_time_seconds,
       coalesce(len(stops), 0) AS total_pit_stops,
       round(list_min(stops)::decimal(38, 9), 3)::double AS fastest_pit_seconds,
       round(list_avg(stops)::decimal(38, 9), 3)::double AS avg_pit_seconds
FROM cars
JOIN calendar USING (session_key)
LEFT JOIN drivers USING (driver_number)
WHERE final_position IS NOT NULL
