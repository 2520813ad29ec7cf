-- The results at the default circuit.
SELECT * FROM fct_race_results WHERE circuit_short_name = 'Quenmoor'
