"""Models fitted to the timing data: ratings, forecasts, track types, faults and missing laps."""
