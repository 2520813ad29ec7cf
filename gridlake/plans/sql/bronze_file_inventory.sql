-- Every landed file with what its path says and whether it can be loaded.
WITH files AS (
    SELECT path, split_part(path, '/', 1) AS entity,
           try_cast(regexp_extract(path, '/year=(-?\d+)/', 1) AS integer) AS season,
           try_cast(regexp_extract(path, '/round=(-?\d+)/', 1) AS bigint) AS round_number,
           try_strptime(split_part(split_part(path, '/', -1), '.', 1), '%Y%m%dT%H%M%S')
               AS ingested_at,
           strlen(content) AS size_bytes,
           if(json_valid(content), content, 'null') AS document
    FROM bronze_files)
SELECT * EXCLUDE (document),
       CASE WHEN NOT ends_with(path, '.json')
                 OR entity NOT IN ('sessions', 'drivers', 'laps', 'pit_stops', 'positions')
                THEN 'ignored'
            WHEN json_type(document) != 'ARRAY'
                 OR NOT list_has_all(['OBJECT'], json_type(document, '$[*]')) THEN 'broken'
            WHEN json_array_length(document) = 0 THEN 'empty'
            ELSE 'ok'
       END AS status,
       if(status IN ('ok', 'empty'), json_array_length(document), NULL)::bigint AS records
FROM files
