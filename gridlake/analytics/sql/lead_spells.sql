-- Every run of a car's records in first place.
WITH spells AS (
    SELECT session_key, driver_number, date AS lead_from,
           (SELECT min(later.date) FROM silver_positions AS later
            WHERE later.session_key = taken.session_key
              AND later.driver_number = taken.driver_number
              AND later.date > taken.date AND later.position != 1) AS lead_to
    FROM position_moves AS taken
    WHERE position = 1 AND coalesce(previous != 1, true))
SELECT *, (epoch_us(lead_to) - epoch_us(lead_from)) // 1000 AS lead_ms,
       (SELECT count(*) FROM silver_laps AS laps
        WHERE laps.session_key = spells.session_key AND laps.driver_number = spells.driver_number
          AND date_start >= lead_from AND (lead_to IS NULL OR date_start < lead_to)) AS laps_begun
FROM spells
