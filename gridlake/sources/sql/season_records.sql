-- The records landed for 2025, each `valid` or not, and `kept` if it is its key's current version.
-- Ties are broken only as far as the columns that the season's results use.
WITH typed AS (
    SELECT entity, path, record_index, ingested_at,
           fields['session_key']::bigint AS session_key,
           fields['meeting_key']::bigint AS meeting_key,
           fields['driver_number']::bigint AS driver_number,
           fields['lap_number']::integer AS lap_number,
           if(entity = 'positions', fields['date']::timestamptz, NULL) AS instant,
           coalesce(fields['lap_duration'], fields['pit_duration'], fields['position'])::double
               AS measure,
           fields['session_name'] AS session_name,
           fields['session_type'] AS session_type,
           fields['circuit_key']::bigint AS circuit_key,
           fields['circuit_short_name'] AS circuit_short_name,
           fields['country_name'] AS country_name,
           fields['location'] AS location,
           fields['year']::integer AS year,
           fields['date_start']::timestamptz::timestamp AS date_start,
           fields['name_acronym'] AS name_acronym,
           fields['full_name'] AS full_name,
           fields['team_name'] AS team_name
    FROM landed_rows
    WHERE starts_with(path, entity || '/year=2025/')),
validated AS (
    SELECT *, coalesce(session_key IS NOT NULL AND CASE entity
               WHEN 'sessions' THEN true
               WHEN 'drivers' THEN driver_number IS NOT NULL
               WHEN 'laps' THEN driver_number IS NOT NULL AND lap_number IS NOT NULL AND measure > 0
               WHEN 'pit_stops' THEN driver_number IS NOT NULL AND lap_number IS NOT NULL
                                     AND measure > 0 AND measure < 120
               ELSE driver_number IS NOT NULL AND instant IS NOT NULL AND measure IS NOT NULL
           END, false) AS valid
    FROM typed)
SELECT *, valid AND row_number() OVER (
           PARTITION BY entity, valid, session_key, driver_number, lap_number, instant
           ORDER BY ingested_at DESC, if(entity = 'positions', measure, 0), meeting_key, measure,
                    session_name, session_type, circuit_key, circuit_short_name, country_name,
                    location, year, date_start, name_acronym, full_name, team_name) = 1 AS kept
FROM validated
