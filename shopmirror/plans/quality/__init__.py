"""Data quality and profiling jobs."""
