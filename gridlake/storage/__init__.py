"""Output storage: catalog tables, JSON folders, updatable Parquet tables and scratch space."""
