-- The broken files and invalid records landed for 2025, each with the first rule it breaks.
SELECT entity, path, record_index, ingested_at,
       CASE WHEN session_key IS NULL OR driver_number IS NULL
                 OR (lap_number IS NULL AND instant IS NULL) THEN 'missing_key'
            WHEN measure IS NULL THEN 'missing_value'
            WHEN measure <= 0 THEN 'not_positive'
            ELSE 'too_long'
       END AS reason
FROM season_records
WHERE NOT valid
UNION ALL
SELECT entity, path, NULL, ingested_at, 'broken_file'
FROM bronze_file_inventory
WHERE status = 'broken' AND starts_with(path, entity || '/year=2025/')
