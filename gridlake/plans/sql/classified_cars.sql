-- The last position of every car in every race, with the race's details.
SELECT *
FROM (
    SELECT session_key, driver_number, arg_max(position, date) AS final_position
    FROM silver_positions
    GROUP BY ALL)
JOIN race_sessions USING (session_key)
