-- Every two moves of one instant that mirror each other.
SELECT session_key, date AS swapped_at, gain.driver_number AS passing_driver,
       loss.driver_number AS passed_driver, gain.previous AS from_position,
       gain.position AS to_position
FROM position_moves AS gain
JOIN position_moves AS loss USING (session_key, date)
WHERE gain.position < gain.previous
  AND loss.previous = gain.position AND loss.position = gain.previous
