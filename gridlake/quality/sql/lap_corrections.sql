-- Every value that differs between two consecutive versions of a lap.
WITH versions AS (
    SELECT *
    FROM typed_laps
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_key, driver_number, lap_number, ingested_at
        ORDER BY meeting_key, lap_duration, duration_sector_1, duration_sector_2,
                 duration_sector_3, i1_speed, i2_speed, st_speed) = 1)
SELECT session_key, driver_number, lap_number, ingested_at, field,
       lag(ingested_at) OVER history AS previous_ingested_at,
       lag(new_value) OVER history AS old_value, new_value
FROM versions UNPIVOT INCLUDE NULLS (new_value FOR field IN (
    lap_duration, duration_sector_1, duration_sector_2, duration_sector_3,
    i1_speed, i2_speed, st_speed))
WINDOW history AS (PARTITION BY session_key, driver_number, lap_number, field ORDER BY ingested_at)
QUALIFY previous_ingested_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
