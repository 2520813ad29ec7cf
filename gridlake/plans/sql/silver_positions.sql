-- The current valid row of every session, driver and instant.
SELECT * EXCLUDE (season, ingested_at, date_text, reason)
FROM typed_positions
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number, date
    ORDER BY ingested_at DESC, position, meeting_key) = 1
