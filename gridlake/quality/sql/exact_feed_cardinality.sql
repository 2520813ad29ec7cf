-- The exact distinct counts that the cardinality report estimates.
SELECT entity, season, count(*) AS records, count(DISTINCT session_key) AS sessions,
       count(DISTINCT driver_number) AS drivers,
       count(DISTINCT session_key || '/' || driver_number || '/' || rest) AS keys
FROM (
    SELECT 'drivers' AS entity, season, session_key, driver_number, 0 AS rest FROM raw_drivers
    UNION ALL SELECT 'laps', season, session_key, driver_number, lap_number FROM raw_laps
    UNION ALL SELECT 'pit_stops', season, session_key, driver_number, lap_number FROM raw_pit_stops
    UNION ALL
    SELECT 'positions', season, session_key, driver_number, epoch_us(date) FROM typed_positions)
GROUP BY entity, ROLLUP (season)
