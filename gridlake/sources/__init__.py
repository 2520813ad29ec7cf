"""Data sources: feed tables, landing files, and the silver view over either."""
