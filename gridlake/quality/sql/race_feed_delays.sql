-- Every race and feed with its ingests, and the hours from the race's end to the first.
SELECT session_key, entity, date_end, count(DISTINCT ingested_at) AS ingests,
       min(ingested_at)::timestamp AS first_ingested_at,
       max(ingested_at)::timestamp AS last_ingested_at,
       epoch(first_ingested_at - date_end) / 3600 AS hours_to_first
FROM (SELECT *, unnest(['drivers', 'laps', 'pit_stops', 'positions']) AS entity FROM race_sessions)
LEFT JOIN race_feed_rows USING (session_key, entity)
GROUP BY session_key, entity, date_end
