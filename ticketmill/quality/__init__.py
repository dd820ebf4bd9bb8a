"""Data quality checks, gates and profiling."""
