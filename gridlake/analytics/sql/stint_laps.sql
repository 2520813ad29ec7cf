-- Every race lap with the car's stops before it, and whether it was a flying lap.
SELECT laps.*, coalesce(lap_number IN stop_laps, false) AS pitted,
       list_filter(coalesce(stop_laps, []), lambda stop: stop < lap_number) AS earlier_stops,
       lap_number != 1 AND NOT pitted AND NOT coalesce(is_pit_out_lap, false) AS flying
FROM race_laps AS laps
LEFT JOIN (
    SELECT session_key, driver_number, list(lap_number) AS stop_laps
    FROM silver_pit_stops
    GROUP BY ALL) USING (session_key, driver_number)
