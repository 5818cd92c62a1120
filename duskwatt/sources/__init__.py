"""Data sources and sinks: Parquet, CSV, JDBC, the warehouse and shared scratch storage."""
