-- Every pit stop record with its silver types and the reason, if any, for which it is rejected.
SELECT * REPLACE (
           if(isfinite(pit_duration), pit_duration, NULL) AS pit_duration,
           try_cast(date AS timestamptz)::timestamp AS date,
           ingested_at::timestamp AS ingested_at),
       date AS date_text,
       CASE WHEN session_key IS NULL OR driver_number IS NULL OR lap_number IS NULL
                THEN 'missing_key'
            WHEN pit_duration IS NULL OR NOT isfinite(pit_duration) THEN 'missing_value'
            WHEN pit_duration <= 0 THEN 'not_positive'
            WHEN pit_duration >= 120 THEN 'too_long'
       END AS reason
FROM raw_pit_stops
