-- The position that each car held at the end of each race lap.
SELECT laps.*, position, date AS position_since
FROM race_lap_ends AS laps
ASOF LEFT JOIN silver_positions AS held
    ON held.session_key = laps.session_key AND held.driver_number = laps.driver_number
    AND laps.lap_end >= held.date
