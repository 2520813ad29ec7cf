-- Each driver's unbroken spells with a team.
WITH entries AS (
    SELECT driver_number, team_name, date_start,
           row_number() OVER (PARTITION BY driver_number ORDER BY date_start, session_key) AS place,
           row_number() OVER (
               PARTITION BY driver_number, team_name ORDER BY date_start, session_key) AS in_team
    FROM silver_drivers
    JOIN silver_sessions USING (session_key)
    WHERE team_name IS NOT NULL AND date_start IS NOT NULL),
spells AS (
    SELECT driver_number, team_name, min(place) AS first_place, min(date_start) AS valid_from,
           count(*) AS sessions
    FROM entries
    GROUP BY driver_number, team_name, place - in_team)
SELECT driver_number, (row_number() OVER career)::integer AS spell_number, team_name, valid_from,
       lead(valid_from) OVER career AS valid_to,
       lead(valid_from) OVER career IS NULL AS is_current, sessions
FROM spells
WINDOW career AS (PARTITION BY driver_number ORDER BY first_place)
