-- Each car's lap starts, grouped into runs without a pause of more than five minutes.
WITH starts AS (
    SELECT *, coalesce(
               date_start > lag(date_start) OVER (
                   PARTITION BY session_key, driver_number ORDER BY date_start)
                   + INTERVAL 300 SECOND, true) AS opens
    FROM (SELECT DISTINCT session_key, driver_number, date_start FROM typed_laps)
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date_start IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::integer) OVER (
               PARTITION BY session_key, driver_number ORDER BY date_start) AS run
    FROM starts)
SELECT session_key, driver_number, min(date_start) AS run_start,
       max(date_start) AS last_lap_start, count(*) AS lap_starts
FROM numbered
GROUP BY session_key, driver_number, run
