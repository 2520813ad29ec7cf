-- The load counts of each entity for 2025.
WITH file_counts AS (
    SELECT entity, count(path) AS files, count(*) FILTER (status = 'broken') AS broken_files
    FROM (SELECT DISTINCT entity FROM declared_fields)
    LEFT JOIN (
        SELECT * FROM bronze_file_inventory
        WHERE status != 'ignored' AND starts_with(path, entity || '/year=2025/')) USING (entity)
    GROUP BY ALL)
SELECT entity, files, broken_files, count(valid) AS records_read,
       count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (valid AND NOT kept) AS superseded,
       count(*) FILTER (kept) AS rows_written,
       coalesce(sum(measure) FILTER (kept), 0) AS control_total
FROM file_counts
LEFT JOIN season_records USING (entity)
GROUP BY ALL
