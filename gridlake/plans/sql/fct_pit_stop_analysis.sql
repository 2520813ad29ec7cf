-- Race pit figures per team and circuit.
SELECT team_name, circuit_short_name, count(*) AS total_pit_stops,
       round(min(pit_duration)::decimal(38, 9), 3)::double AS fastest_pit_seconds,
       round(avg(pit_duration)::decimal(38, 9), 3)::double AS avg_pit_seconds,
       round(max(pit_duration)::decimal(38, 9), 3)::double AS slowest_pit_seconds
FROM race_pit_stops
GROUP BY ALL
