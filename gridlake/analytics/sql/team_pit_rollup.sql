-- Race pit figures per team and circuit, per team and overall.
WITH figures AS (
    SELECT level, team_name, circuit_short_name, count(*) AS total_pit_stops,
           min(pit_duration) AS fastest_pit_seconds, avg(pit_duration) AS avg_pit_seconds,
           max(pit_duration) AS slowest_pit_seconds
    FROM (
        SELECT 'team_circuit' AS level, team_name, circuit_short_name, pit_duration
        FROM race_pit_stops
        UNION ALL SELECT 'team', team_name, NULL, pit_duration FROM race_pit_stops
        UNION ALL SELECT 'all', NULL, NULL, pit_duration FROM race_pit_stops)
    GROUP BY ALL)
SELECT *, CASE WHEN level = 'team' AND team_name IS NOT NULL THEN rank() OVER (
              PARTITION BY level, team_name IS NULL
              ORDER BY round(avg_pit_seconds::decimal(38, 9), 6))
          END AS team_rank
FROM figures
