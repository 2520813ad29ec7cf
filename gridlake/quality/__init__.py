"""Data quality checks for ingested data and the silver and gold layers."""
