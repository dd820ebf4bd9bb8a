"""Batch jobs that read files or tables, apply operators and publish the results."""
