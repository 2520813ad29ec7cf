"""Reports on championships, teams, pace, pit stops and the running order.

Each report takes a SparkSession and a silver data source, and returns a DataFrame. Name comparisons
are case- and whitespace-sensitive.
"""
