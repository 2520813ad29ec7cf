-- The current row of every session and driver.
SELECT * EXCLUDE (season, ingested_at, reason)
FROM typed_drivers
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number
    ORDER BY ingested_at DESC, meeting_key, name_acronym, full_name, team_name, team_colour,
             country_code, headshot_url) = 1
