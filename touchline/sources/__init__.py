"""Readers for landed documents and the writers that store the star tables."""
