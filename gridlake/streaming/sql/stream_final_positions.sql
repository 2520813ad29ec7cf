-- Each car's latest position in every race.
SELECT session_key, driver_number, arg_max(position, date) AS final_position,
       max(date) AS position_at, min(date) AS first_seen_at
FROM silver_positions
JOIN race_sessions USING (session_key)
GROUP BY ALL
