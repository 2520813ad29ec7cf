-- The three highest ranks at each measuring point of each race.
WITH readings AS (
    SELECT session_key, driver_number, lap_number, unnest(['i1', 'i2', 'st']) AS trap,
           unnest([i1_speed, i2_speed, st_speed]) AS speed
    FROM race_laps),
cars AS (
    SELECT session_key, trap, driver_number, max(speed) AS top_speed,
           first(lap_number ORDER BY speed DESC, lap_number) AS lap_number, count(*) AS readings
    FROM readings
    WHERE speed > 0
    GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY session_key, trap ORDER BY top_speed DESC))::integer
           AS speed_rank
FROM cars
QUALIFY speed_rank <= 3
