-- Everyone whom each driver reaches through teammates.
WITH RECURSIVE mates AS (
    SELECT DISTINCT own.driver_number, other.driver_number AS mate
    FROM silver_drivers AS own
    JOIN silver_drivers AS other USING (session_key, team_name)
    WHERE own.driver_number != other.driver_number),
reach(driver_number, reached) AS (
    SELECT DISTINCT driver_number, driver_number FROM silver_drivers
    UNION
    SELECT reach.driver_number, mate FROM reach JOIN mates ON mates.driver_number = reached)
SELECT driver_number, min(reached) AS network_id, count(*) AS network_size,
       (SELECT count(*) FROM mates WHERE mates.driver_number = reach.driver_number) AS teammates
FROM reach
GROUP BY driver_number
