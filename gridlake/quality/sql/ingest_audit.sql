-- The fate of the raw rows of each entity, season and ingest day.
WITH versions AS (
    SELECT 'sessions' AS entity, season, ingested_at, session_key, reason, row_number() OVER (
        PARTITION BY reason, session_key
        ORDER BY ingested_at DESC, meeting_key, session_name, session_type, circuit_key,
                 circuit_short_name, country_name, location, year, date_start, date_end, season)
        AS place
    FROM typed_sessions
    UNION ALL
    SELECT 'drivers', season, ingested_at, session_key, reason, row_number() OVER (
        PARTITION BY reason, session_key, driver_number
        ORDER BY ingested_at DESC, meeting_key, name_acronym, full_name, team_name, team_colour,
                 country_code, headshot_url, season)
    FROM typed_drivers
    UNION ALL
    SELECT 'laps', season, ingested_at, session_key, reason, row_number() OVER (
        PARTITION BY reason, session_key, driver_number, lap_number
        ORDER BY ingested_at DESC, meeting_key, lap_duration, duration_sector_1, duration_sector_2,
                 duration_sector_3, i1_speed, i2_speed, st_speed, is_pit_out_lap, date_start, season)
    FROM typed_laps
    UNION ALL
    SELECT 'pit_stops', season, ingested_at, session_key, reason, row_number() OVER (
        PARTITION BY reason, session_key, driver_number, lap_number
        ORDER BY ingested_at DESC, meeting_key, pit_duration, date, season)
    FROM typed_pit_stops
    UNION ALL
    SELECT 'positions', season, ingested_at, session_key, reason, row_number() OVER (
        PARTITION BY reason, session_key, driver_number, date
        ORDER BY ingested_at DESC, position, meeting_key, season)
    FROM typed_positions)
SELECT entity, season, ingested_at::date AS ingest_day, count(*) AS records,
       count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND place = 1) AS current_rows,
       count(*) FILTER (reason IS NULL AND place > 1) AS superseded,
       count(DISTINCT session_key) AS sessions
FROM versions
GROUP BY ALL
