-- The current valid row of every lap.
SELECT * EXCLUDE (season, ingested_at, date_text, reason)
FROM typed_laps
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number, lap_number
    ORDER BY ingested_at DESC, meeting_key, lap_duration, duration_sector_1, duration_sector_2,
             duration_sector_3, i1_speed, i2_speed, st_speed, is_pit_out_lap, date_start) = 1
