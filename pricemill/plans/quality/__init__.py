"""Completeness and consistency checks for the stored tables."""
