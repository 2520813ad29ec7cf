-- Every lap record with its silver types and the reason, if any, for which it is rejected.
SELECT * REPLACE (
           if(isfinite(lap_duration), lap_duration, NULL) AS lap_duration,
           if(isfinite(duration_sector_1), duration_sector_1, NULL) AS duration_sector_1,
           if(isfinite(duration_sector_2), duration_sector_2, NULL) AS duration_sector_2,
           if(isfinite(duration_sector_3), duration_sector_3, NULL) AS duration_sector_3,
           i1_speed::double AS i1_speed,
           i2_speed::double AS i2_speed,
           st_speed::double AS st_speed,
           try_cast(date_start AS timestamptz)::timestamp AS date_start,
           ingested_at::timestamp AS ingested_at),
       date_start AS date_text,
       CASE WHEN session_key IS NULL OR driver_number IS NULL OR lap_number IS NULL
                THEN 'missing_key'
            WHEN lap_duration IS NULL OR NOT isfinite(lap_duration) THEN 'missing_value'
            WHEN lap_duration <= 0 THEN 'not_positive'
       END AS reason
FROM raw_laps
