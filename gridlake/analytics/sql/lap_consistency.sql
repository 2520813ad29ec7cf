-- The median and spread of each car's flying laps.
SELECT *, median_seconds / min(median_seconds) OVER (PARTITION BY session_key) AS pace_ratio
FROM (
    SELECT session_key, driver_number, count(*) AS laps,
           quantile_cont(lap_duration, 0.5) AS median_seconds,
           quantile_cont(lap_duration, 0.9) AS p90_seconds,
           stddev_samp(lap_duration) AS stddev_seconds
    FROM stint_laps
    WHERE flying
    GROUP BY ALL)
