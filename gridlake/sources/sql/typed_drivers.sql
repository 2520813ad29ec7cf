-- Every entry list record with the reason, if any, for which it is rejected.
SELECT * REPLACE (ingested_at::timestamp AS ingested_at),
       CASE WHEN session_key IS NULL OR driver_number IS NULL THEN 'missing_key' END AS reason
FROM raw_drivers
