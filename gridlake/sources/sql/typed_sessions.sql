-- Every calendar record with its silver types and the reason, if any, for which it is rejected.
SELECT * REPLACE (
           try_cast(date_start AS timestamptz)::timestamp AS date_start,
           try_cast(date_end AS timestamptz)::timestamp AS date_end,
           ingested_at::timestamp AS ingested_at),
       date_start AS date_text,
       CASE WHEN session_key IS NULL THEN 'missing_key' END AS reason
FROM raw_sessions
