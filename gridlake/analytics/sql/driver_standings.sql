-- The drivers of each year in championship order.
SELECT *,
       row_number() OVER (PARTITION BY year ORDER BY wins DESC, avg_final_position, driver_number)
           AS standing,
       max(wins) OVER (PARTITION BY year) - wins AS wins_behind
FROM (
    SELECT year, driver_number, count(*) AS races,
           count(*) FILTER (final_position = 1) AS wins,
           count(*) FILTER (final_position <= 3) AS podiums,
           count(*) FILTER (final_position <= 10) AS points_finishes,
           round(avg(final_position)::decimal(38, 9), 2)::double AS avg_final_position
    FROM classified_cars
    WHERE year IS NOT NULL
    GROUP BY ALL)
