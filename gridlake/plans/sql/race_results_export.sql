-- The number of records in each exported folder.
SELECT folder, split_part(folder, '/', 1) AS entity, year, count(*) AS records
FROM (
    SELECT printf('race_results/year=%d/round=%02d', year, coalesce(meeting_key, 0)) AS folder, year
    FROM classified_cars
    UNION ALL
    SELECT 'driver_standings/year=' || year, year
    FROM driver_standings
    UNION ALL
    SELECT 'circuits/year=' || year, year
    FROM (SELECT DISTINCT circuit_key, year FROM silver_sessions WHERE circuit_key IS NOT NULL))
WHERE year IS NOT NULL
GROUP BY ALL
