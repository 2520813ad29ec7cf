-- Every record of every loadable landed file, as JSON, with its origin.
SELECT path, entity, season, round_number, ingested_at,
       unnest(range(records))::integer AS record_index,
       unnest(json_extract(if(status = 'ok', content, '[]'), '$[*]')) AS record
FROM bronze_file_inventory
JOIN bronze_files USING (path)
