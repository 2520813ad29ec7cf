-- The records and sessions that an ingest of 2025 lands in each folder.
SELECT folder, entity, count(*) AS records, count(DISTINCT session_key) AS sessions
FROM (
    SELECT 'sessions/year=2025' AS folder, 'sessions' AS entity, session_key
    FROM raw_sessions
    WHERE year = 2025
    UNION ALL
    SELECT entity || '/year=2025/round=' || round_label, entity, session_key
    FROM race_feed_rows
    JOIN finished_races USING (session_key))
GROUP BY ALL
