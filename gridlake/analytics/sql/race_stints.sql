-- Each car's laps between pit stops.
SELECT session_key, driver_number, (len(earlier_stops) + 1)::integer AS stint_number,
       min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS laps,
       avg(lap_duration) AS avg_lap_seconds,
       CASE WHEN count(*) FILTER (flying) >= 2
            THEN regr_slope(lap_duration, lap_number) FILTER (flying)
       END AS trend_seconds_per_lap
FROM stint_laps
GROUP BY ALL
