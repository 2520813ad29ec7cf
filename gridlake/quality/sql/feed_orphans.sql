-- Cars whose silver rows lack a session or an entry.
WITH cars AS (
    SELECT entity, session_key, driver_number, count(*) AS orphan_rows
    FROM (
        SELECT 'drivers' AS entity, session_key, driver_number FROM silver_drivers
        UNION ALL SELECT 'laps', session_key, driver_number FROM silver_laps
        UNION ALL SELECT 'pit_stops', session_key, driver_number FROM silver_pit_stops
        UNION ALL SELECT 'positions', session_key, driver_number FROM silver_positions)
    GROUP BY ALL),
checked AS (
    SELECT entity, session_key, driver_number,
           session_key NOT IN (SELECT session_key FROM silver_sessions) AS unknown_session,
           NOT EXISTS (
               SELECT 1 FROM silver_drivers AS entry
               WHERE entry.session_key = cars.session_key
                 AND entry.driver_number = cars.driver_number) AS not_entered,
           driver_number NOT IN (SELECT driver_number FROM silver_drivers) AS unknown_driver,
           orphan_rows
    FROM cars)
SELECT * FROM checked WHERE unknown_session OR not_entered
