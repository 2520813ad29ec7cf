-- Every two classified teammates of a race, once from the side of each.
WITH cars AS (
    SELECT session_key, date_start, team_name, driver_number, final_position
    FROM classified_cars
    JOIN silver_drivers USING (session_key, driver_number))
SELECT own.*, other.driver_number AS opponent, other.final_position AS opponent_position
FROM cars AS own
JOIN cars AS other USING (session_key, team_name)
WHERE own.driver_number != other.driver_number
