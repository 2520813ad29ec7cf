-- The races of 2025 that ended before October.
SELECT session_key, printf('%02d', coalesce(meeting_key, 0)) AS round_label,
       coalesce(circuit_short_name, 'unknown') AS circuit, date_end
FROM race_sessions
WHERE year = 2025 AND date_end < TIMESTAMP '2025-10-01'
