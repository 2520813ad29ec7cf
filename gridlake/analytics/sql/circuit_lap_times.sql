-- Race lap times per circuit name.
SELECT circuit_short_name, count(DISTINCT session_key) AS races, count(*) AS laps,
       min(lap_duration) AS fastest_lap_seconds, avg(lap_duration) AS avg_lap_seconds,
       max(lap_duration) AS slowest_lap_seconds,
       rank() OVER (ORDER BY round(avg(lap_duration)::decimal(38, 9), 6) DESC) AS slowness_rank
FROM race_laps
GROUP BY circuit_short_name
