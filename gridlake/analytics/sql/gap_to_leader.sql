-- The order and gaps in which cars completed each race lap.
SELECT *, (row_number() OVER line)::integer AS crossing_order,
       first_value(driver_number) OVER line AS leader_number,
       (epoch_us(lap_end) - epoch_us(min(lap_end) OVER line)) // 1000 AS gap_to_leader_ms,
       (epoch_us(lap_end) - epoch_us(lag(lap_end) OVER line)) // 1000 AS gap_ahead_ms
FROM race_lap_ends
WINDOW line AS (PARTITION BY session_key, lap_number ORDER BY lap_end, driver_number)
