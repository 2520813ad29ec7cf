-- Every position record with its silver types and the reason, if any, for which it is rejected.
SELECT * REPLACE (
           try_cast(date AS timestamptz)::timestamp AS date,
           ingested_at::timestamp AS ingested_at),
       date AS date_text,
       CASE WHEN session_key IS NULL OR driver_number IS NULL
                 OR try_cast(date AS timestamptz) IS NULL THEN 'missing_key'
            WHEN position IS NULL THEN 'missing_value'
       END AS reason
FROM raw_positions
