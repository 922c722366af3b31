"""Batch jobs that load, repair, merge, publish and export tables."""
