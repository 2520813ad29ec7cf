-- The current version of every valid landed lap.
SELECT * EXCLUDE (path, season, round_number, ingested_at)
FROM bronze_laps_scan
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
  AND lap_duration > 0
QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number, lap_number
    ORDER BY ingested_at DESC, meeting_key, lap_duration, duration_sector_1, duration_sector_2,
             duration_sector_3, i1_speed, i2_speed, st_speed, is_pit_out_lap, date_start) = 1
