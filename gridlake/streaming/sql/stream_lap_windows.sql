-- Track activity per session and five minutes, over all valid versions of the laps.
SELECT session_key, time_bucket(INTERVAL 5 MINUTE, date_start) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, date_start) + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT (driver_number, lap_number)) AS laps,
       count(DISTINCT driver_number) AS drivers,
       min(lap_duration) AS fastest_reported_seconds, max(st_speed) AS top_speed
FROM typed_laps
WHERE reason IS NULL AND date_start IS NOT NULL
GROUP BY ALL
