-- Results by circuit and number of stops.
SELECT *, entries / sum(entries) OVER (PARTITION BY circuit_short_name) AS share_of_entries,
       row_number() OVER (PARTITION BY circuit_short_name ORDER BY entries DESC, total_pit_stops)
           = 1 AS is_most_common
FROM (
    SELECT circuit_short_name, total_pit_stops, count(*) AS entries,
           count(*) FILTER (final_position = 1) AS wins,
           count(*) FILTER (final_position <= 3) AS podiums,
           avg(final_position) AS avg_final_position
    FROM fct_race_results
    GROUP BY ALL)
