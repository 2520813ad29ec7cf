-- The fields and JSON types that landed records hold.
WITH sightings AS (
    SELECT entity, field, path, ingested_at,
           CASE json_type(json_extract(record, field))
               WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
           END AS json_type
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM landed_records))
SELECT entity, field, json_type, count(*) AS records, count(DISTINCT path) AS files,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       count(expected_type) > 0 AS declared
FROM sightings
LEFT JOIN declared_fields USING (entity, field)
GROUP BY ALL
