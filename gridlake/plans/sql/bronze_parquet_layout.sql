-- What each Parquet folder holds after the conversion.
SELECT replace(regexp_replace(path, '/[^/]*$', ''), 'year=', 'season=') AS folder, entity,
       count(*) AS source_files, sum(records)::bigint AS records,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_file_inventory
WHERE status = 'ok'
GROUP BY ALL
