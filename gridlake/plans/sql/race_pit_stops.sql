-- The pit stops of races, with the race's circuit and year and the driver's name and team.
SELECT stops.*, circuit_short_name, year, full_name, team_name
FROM silver_pit_stops AS stops
JOIN race_sessions USING (session_key)
LEFT JOIN dim_drivers USING (driver_number)
