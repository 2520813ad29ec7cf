"""Batch jobs that load a season's data from the source into the bronze, silver and gold layers."""
