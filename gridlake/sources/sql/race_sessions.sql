-- The sessions that are races.
SELECT * FROM silver_sessions WHERE session_type = 'Race'
