-- Each car's way through a race.
SELECT session_key, driver_number, arg_min(position, date) AS start_position,
       arg_max(position, date) AS final_position,
       min(position) AS best_position, max(position) AS worst_position,
       start_position - final_position AS net_gain,
       coalesce(sum(previous - position) FILTER (position < previous), 0)::bigint AS places_won,
       coalesce(sum(position - previous) FILTER (position > previous), 0)::bigint AS places_lost,
       count(*) FILTER (position != previous) AS changes
FROM position_moves
GROUP BY session_key, driver_number
