-- The driver table ranked by wins.
SELECT *, rank() OVER (ORDER BY wins DESC) AS wins_rank FROM agg_driver_performance
