-- Every rejected raw row with its reason.
SELECT entity, session_key, driver_number, lap_number, date_text, measure, ingested_at, reason
FROM (
    SELECT 'sessions' AS entity, * FROM typed_sessions
    UNION ALL BY NAME SELECT 'drivers' AS entity, * FROM typed_drivers
    UNION ALL BY NAME SELECT 'laps' AS entity, *, lap_duration AS measure FROM typed_laps
    UNION ALL BY NAME SELECT 'pit_stops' AS entity, *, pit_duration AS measure FROM typed_pit_stops
    UNION ALL BY NAME SELECT 'positions' AS entity, *, position AS measure FROM typed_positions)
WHERE reason IS NOT NULL
