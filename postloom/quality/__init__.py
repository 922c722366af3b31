"""Data quality checks that locate and count problems in raw archives and staging tables."""
