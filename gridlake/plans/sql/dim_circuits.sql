-- Each circuit's names from its highest session, and its use.
SELECT circuit_key, circuit_short_name, country_name, location,
       count(*) OVER circuit AS sessions,
       count(if(session_type = 'Race', 1, NULL)) OVER circuit AS races,
       min(date_start) OVER circuit AS first_session_at,
       max(date_start) OVER circuit AS last_session_at
FROM silver_sessions
WHERE circuit_key IS NOT NULL
WINDOW circuit AS (PARTITION BY circuit_key)
QUALIFY session_key = max(session_key) OVER circuit
