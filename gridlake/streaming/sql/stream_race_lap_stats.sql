-- Each car's lap figures in every race.
SELECT session_key, driver_number, count(*) AS total_laps,
       min(lap_duration) AS fastest_lap_seconds, avg(lap_duration) AS avg_lap_seconds,
       sum(lap_duration) AS total_race_time_seconds, max(lap_number) AS last_lap_number,
       arg_max(lap_duration, lap_number) AS last_lap_seconds
FROM race_laps
GROUP BY ALL
