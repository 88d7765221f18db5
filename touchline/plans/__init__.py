"""Batch jobs over landed data: star loads, merges, checks and named queries."""
