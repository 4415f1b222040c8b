"""Monitor collector health using run logs, request attempts and responses."""
