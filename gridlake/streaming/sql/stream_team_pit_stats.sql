-- Unrounded race pit figures per team and circuit.
SELECT team_name, circuit_short_name, count(*) AS total_pit_stops,
       min(pit_duration) AS fastest_pit_seconds, avg(pit_duration) AS avg_pit_seconds,
       max(pit_duration) AS slowest_pit_seconds
FROM race_pit_stops
GROUP BY ALL
