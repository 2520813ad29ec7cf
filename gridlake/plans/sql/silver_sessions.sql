-- The current row of every session.
SELECT * EXCLUDE (season, ingested_at, date_text, reason)
FROM typed_sessions
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY session_key
    ORDER BY ingested_at DESC, meeting_key, session_name, session_type, circuit_key,
             circuit_short_name, country_name, location, year, date_start, date_end) = 1
