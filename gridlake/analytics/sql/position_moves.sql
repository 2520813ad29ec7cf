-- Every position record of a race with the car's position before it.
SELECT session_key, driver_number, date, position,
       lag(position) OVER (PARTITION BY session_key, driver_number ORDER BY date) AS previous
FROM silver_positions
JOIN race_sessions USING (session_key)
