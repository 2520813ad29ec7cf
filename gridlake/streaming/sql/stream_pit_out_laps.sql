-- Every pit stop with the lap after it.
SELECT stops.session_key, stops.driver_number, stops.lap_number, pit_duration,
       laps.lap_number IS NOT NULL AS matched, lap_duration AS out_lap_seconds,
       is_pit_out_lap AS flagged_out
FROM silver_pit_stops AS stops
LEFT JOIN silver_laps AS laps
    ON laps.session_key = stops.session_key AND laps.driver_number = stops.driver_number
    AND laps.lap_number = stops.lap_number + 1
