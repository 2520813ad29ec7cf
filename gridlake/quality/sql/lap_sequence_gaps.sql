-- The runs of lap numbers missing before each car's highest lap.
WITH gaps AS (
    SELECT session_key, driver_number,
           lag(lap_number, 1, 0) OVER (PARTITION BY session_key, driver_number ORDER BY lap_number)
               + 1 AS first_missing,
           lap_number - 1 AS last_missing
    FROM silver_laps
    WHERE lap_number >= 1)
SELECT *, (last_missing - first_missing + 1)::bigint AS missing_laps,
       (SELECT count(DISTINCT lap_number) FROM raw_laps AS sent
        WHERE sent.session_key = gaps.session_key AND sent.driver_number = gaps.driver_number
          AND lap_number BETWEEN first_missing AND last_missing) AS rejected_laps
FROM gaps
WHERE first_missing <= last_missing
