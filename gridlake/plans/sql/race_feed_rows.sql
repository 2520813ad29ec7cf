-- The session and ingest time of every row of the four race feeds.
SELECT 'drivers' AS entity, session_key, ingested_at FROM raw_drivers
UNION ALL SELECT 'laps', session_key, ingested_at FROM raw_laps
UNION ALL SELECT 'pit_stops', session_key, ingested_at FROM raw_pit_stops
UNION ALL SELECT 'positions', session_key, ingested_at FROM raw_positions
