-- Each timed race pit stop compared with every other stop of its race.
WITH visits AS (
    SELECT session_key, driver_number, lap_number, date AS entered_at,
           date + to_milliseconds(round(pit_duration * 1000)::bigint) AS left_at
    FROM silver_pit_stops
    JOIN race_sessions USING (session_key)
    WHERE date IS NOT NULL)
SELECT own.*,
       count(*) FILTER (other.entered_at < own.left_at AND other.left_at > own.entered_at)
           AS overlapping_stops,
       count(*) FILTER (other.entered_at <= own.entered_at AND other.left_at > own.entered_at)
           AS in_lane_at_entry
FROM visits AS own
LEFT JOIN visits AS other
    ON other.session_key = own.session_key
    AND (other.driver_number != own.driver_number OR other.lap_number != own.lap_number)
GROUP BY ALL
