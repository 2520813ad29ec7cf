-- The current valid row of every pit stop.
SELECT * EXCLUDE (season, ingested_at, date_text, reason)
FROM typed_pit_stops
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number, lap_number
    ORDER BY ingested_at DESC, meeting_key, pit_duration, date) = 1
