-- The runs of lap numbers on which the field was more than 1.2 times slower than usual.
WITH slow AS (
    SELECT *, lap_number - row_number() OVER (PARTITION BY session_key ORDER BY lap_number) AS phase
    FROM (
        SELECT session_key, lap_number, median(lap_duration) AS field_seconds
        FROM race_laps GROUP BY ALL)
    JOIN (
        SELECT session_key, median(lap_duration) AS race_median_seconds
        FROM race_laps GROUP BY ALL) USING (session_key)
    WHERE field_seconds > 1.2 * race_median_seconds)
SELECT session_key, min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS laps,
       race_median_seconds, max(field_seconds) / race_median_seconds AS peak_ratio
FROM slow
GROUP BY session_key, phase, race_median_seconds
