-- Rows, nulls, distinct values and range of every silver column.
WITH cells AS (
    SELECT 'sessions' AS entity, field, cell
    FROM (SELECT COLUMNS(*)::varchar FROM silver_sessions)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'drivers', field, cell
    FROM (SELECT COLUMNS(*)::varchar FROM silver_drivers)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'laps', field, cell
    FROM (SELECT COLUMNS(*)::varchar FROM silver_laps)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pit_stops', field, cell
    FROM (SELECT COLUMNS(*)::varchar FROM silver_pit_stops)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'positions', field, cell
    FROM (SELECT COLUMNS(*)::varchar FROM silver_positions)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))),
typed AS (
    SELECT entity, field, cell, cells.entity IS NOT NULL AS present,
           if(expected_type IN ('int', 'bigint', 'double'), try_cast(cell AS double), NULL) AS number
    FROM declared_fields
    LEFT JOIN cells USING (entity, field))
SELECT entity, field AS column_name, count(*) FILTER (present) AS row_count,
       count(*) FILTER (present AND cell IS NULL) AS null_count,
       count(DISTINCT cell) AS distinct_count, min(number) AS min_value, max(number) AS max_value
FROM typed
GROUP BY ALL
