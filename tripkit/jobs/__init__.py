"""Batch jobs that read input data, apply the plans and write tables."""
