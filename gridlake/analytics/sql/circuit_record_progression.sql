-- The race laps that beat all earlier laps at their circuit.
WITH records AS (
    SELECT *
    FROM race_laps
    WHERE circuit_key IS NOT NULL AND date_start IS NOT NULL
    QUALIFY coalesce(lap_duration < min(lap_duration) OVER (
        PARTITION BY circuit_key
        ORDER BY date_start, lap_duration, session_key, driver_number, lap_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT circuit_key, (row_number() OVER history)::integer AS record_number, session_key,
       driver_number, lap_number, lap_duration, date_start AS set_at,
       lag(lap_duration) OVER history AS previous_record_seconds,
       lead(date_start) OVER history AS broken_at
FROM records
WINDOW history AS (PARTITION BY circuit_key ORDER BY date_start)
