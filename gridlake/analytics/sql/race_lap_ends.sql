-- The instant at which each race lap with a start time ended.
SELECT session_key, driver_number, lap_number,
       date_start + to_milliseconds(round(lap_duration * 1000)::bigint) AS lap_end
FROM race_laps
WHERE date_start IS NOT NULL
