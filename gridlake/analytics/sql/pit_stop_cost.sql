-- The time and places that each race pit stop cost.
SELECT session_key, driver_number, lap_number, pit_duration, in_lap_seconds, out_lap_seconds,
       median_lap_seconds,
       round((in_lap_seconds + out_lap_seconds - 2 * median_lap_seconds) * 1000)::bigint
           AS time_lost_ms,
       position_before, position_after, position_after - position_before AS places_lost
FROM (SELECT stops.* FROM silver_pit_stops AS stops JOIN race_sessions USING (session_key))
LEFT JOIN (
    SELECT session_key, driver_number, lap_number, lap_duration AS in_lap_seconds
    FROM silver_laps) USING (session_key, driver_number, lap_number)
LEFT JOIN (
    SELECT session_key, driver_number, lap_number - 1 AS lap_number, lap_duration AS out_lap_seconds
    FROM silver_laps) USING (session_key, driver_number, lap_number)
LEFT JOIN (
    SELECT session_key, driver_number, lap_number + 1 AS lap_number, position AS position_before
    FROM lap_chart) USING (session_key, driver_number, lap_number)
LEFT JOIN (
    SELECT session_key, driver_number, lap_number - 1 AS lap_number, position AS position_after
    FROM lap_chart) USING (session_key, driver_number, lap_number)
LEFT JOIN (
    SELECT session_key, driver_number, median(lap_duration) AS median_lap_seconds
    FROM silver_laps GROUP BY ALL) USING (session_key, driver_number)
