-- The teams of each year in championship order.
SELECT *,
       row_number() OVER (PARTITION BY year ORDER BY wins DESC, avg_final_position, team_name)
           AS standing
FROM (
    SELECT year, team_name, count(DISTINCT driver_number) AS drivers,
           count(DISTINCT session_key) AS races, count(*) AS entries,
           count(*) FILTER (final_position = 1) AS wins,
           count(*) FILTER (final_position <= 3) AS podiums,
           count(*) FILTER (final_position <= 10) AS points_finishes,
           round(avg(final_position)::decimal(38, 9), 2)::double AS avg_final_position
    FROM classified_cars
    JOIN silver_drivers USING (session_key, driver_number)
    WHERE year IS NOT NULL AND team_name IS NOT NULL
    GROUP BY ALL)
