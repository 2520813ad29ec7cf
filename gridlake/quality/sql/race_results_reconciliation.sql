-- Each race's entries, laps and results, set against each other.
WITH entries AS (SELECT session_key, count(*) AS entries FROM silver_drivers GROUP BY ALL),
cars AS (
    SELECT session_key, final_position, has_laps,
           count(*) OVER (PARTITION BY session_key, final_position) AS holders
    FROM classified_cars
    FULL JOIN (SELECT DISTINCT session_key, driver_number, true AS has_laps FROM silver_laps)
        USING (session_key, driver_number)),
counts AS (
    SELECT session_key, coalesce(entries, 0) AS entered, count(final_position) AS classified,
           count(has_laps) FILTER (final_position IS NULL) AS laps_without_result,
           count(final_position) FILTER (has_laps IS NULL) AS result_without_laps,
           count(*) FILTER (final_position = 1) AS winners,
           count(DISTINCT final_position) FILTER (holders > 1) AS shared_positions
    FROM race_sessions
    LEFT JOIN entries USING (session_key)
    LEFT JOIN cars USING (session_key)
    GROUP BY ALL)
SELECT *, entered = classified AND winners = 1 AND laps_without_result = 0
          AND result_without_laps = 0 AND shared_positions = 0 AS consistent
FROM counts
