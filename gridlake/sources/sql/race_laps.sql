-- The laps of races, with the race's circuit and year.
SELECT laps.*, circuit_key, circuit_short_name, year
FROM silver_laps AS laps
JOIN race_sessions USING (session_key)
