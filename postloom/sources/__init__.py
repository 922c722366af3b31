"""Data sources and sinks: JSON Lines, Parquet and JDBC."""
