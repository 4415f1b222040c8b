"""Spark jobs that turn a crawl of a drug price catalog into typed, complete and current tables."""

__version__ = "0.1.0"
