"""Data sources and sinks: explicit schemas, writable tables and text files."""
