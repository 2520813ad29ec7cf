-- The duels of each pair of teammates.
SELECT team_name, driver_number AS driver_a, opponent AS driver_b, count(*) AS duels,
       count(*) FILTER (final_position < opponent_position) AS a_ahead,
       count(*) FILTER (final_position > opponent_position) AS b_ahead,
       count(*) FILTER (final_position = opponent_position) AS ties,
       avg(opponent_position - final_position) AS avg_position_gap
FROM teammate_duels
WHERE driver_number < opponent
GROUP BY ALL
