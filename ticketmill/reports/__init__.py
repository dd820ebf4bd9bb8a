"""Analyses of resolution time, workload, recurrence, heating, geography and history."""
