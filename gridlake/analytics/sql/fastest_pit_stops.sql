-- The ten fastest race pit stops of each year.
SELECT year, (row_number() OVER (
           PARTITION BY year ORDER BY pit_duration, session_key, driver_number, lap_number))::integer
           AS place,
       session_key, driver_number, lap_number, pit_duration, circuit_short_name, full_name,
       team_name
FROM race_pit_stops
WHERE year IS NOT NULL
QUALIFY place <= 10
