-- Each result beside the driver's rank in the meeting's last qualifying.
WITH qualifying AS (
    SELECT meeting_key, max(session_key) AS qualifying_session_key
    FROM silver_sessions
    WHERE session_type = 'Qualifying'
    GROUP BY ALL),
times AS (
    SELECT session_key AS qualifying_session_key, driver_number,
           min(lap_duration) AS qualifying_seconds,
           (rank() OVER (PARTITION BY session_key ORDER BY min(lap_duration)))::integer
               AS qualifying_rank
    FROM silver_laps
    GROUP BY session_key, driver_number)
SELECT session_key, driver_number, final_position, qualifying_session_key, qualifying_seconds,
       qualifying_rank, qualifying_rank - final_position AS places_gained
FROM classified_cars
LEFT JOIN qualifying USING (meeting_key)
LEFT JOIN times USING (qualifying_session_key, driver_number)
