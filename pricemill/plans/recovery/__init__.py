"""Recover from interrupted or failed runs: find pending work and insert late rows in order."""
