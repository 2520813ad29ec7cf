-- The drivers' standings after every race day, from all results up to that day.
WITH results AS (SELECT *, date_start::date AS raced_on FROM classified_cars),
totals AS (
    SELECT days.year, race_day, driver_number, count(*) AS races,
           count(*) FILTER (final_position = 1) AS wins,
           count(*) FILTER (final_position <= 3) AS podiums,
           count(*) FILTER (final_position <= 10) AS points_finishes,
           round(avg(final_position)::decimal(38, 9), 2)::double AS avg_final_position
    FROM (SELECT DISTINCT year, raced_on AS race_day FROM results) AS days
    JOIN results ON results.year = days.year AND raced_on <= race_day
    GROUP BY ALL)
SELECT *, row_number() OVER (
           PARTITION BY year, race_day ORDER BY wins DESC, avg_final_position, driver_number)
           AS standing
FROM totals
