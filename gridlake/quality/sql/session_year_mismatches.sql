-- Calendar records whose year is not the season they were fetched for.
SELECT session_key, season, filed.year, count(*) AS records,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       latest.year AS current_year,
       coalesce(latest.year != season, true) AS still_differs
FROM typed_sessions AS filed
JOIN silver_sessions AS latest USING (session_key)
WHERE filed.year IS NULL OR filed.year != season
GROUP BY ALL
