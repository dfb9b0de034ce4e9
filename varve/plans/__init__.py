"""Batch jobs that connect sources to operators, with steps ordered to be crash-safe throughout."""
