-- Each result beside the driver's earlier ones of the year.
SELECT session_key, driver_number, year, date_start,
       (row_number() OVER season)::integer AS race_number, final_position,
       lag(final_position) OVER season AS previous_position,
       lag(final_position) OVER season - final_position AS places_improved,
       avg(final_position) OVER season AS running_avg_position,
       avg(final_position) OVER (season ROWS 2 PRECEDING) AS recent_avg_position,
       count(if(final_position = 1, 1, NULL)) OVER season AS wins_so_far
FROM classified_cars
WHERE year IS NOT NULL AND date_start IS NOT NULL
WINDOW season AS (PARTITION BY year, driver_number ORDER BY date_start, session_key)
