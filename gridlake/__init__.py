"""Bronze, silver and gold tables for motor-racing timing data, built on Apache Spark."""

__version__ = "0.1.0"
