-- Each driver's details from their highest session.
SELECT * EXCLUDE (session_key, meeting_key)
FROM silver_drivers
QUALIFY session_key = max(session_key) OVER (PARTITION BY driver_number)
