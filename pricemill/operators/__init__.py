"""Skew-resistant DataFrame operators that stay distributed when one key has most of the rows."""
