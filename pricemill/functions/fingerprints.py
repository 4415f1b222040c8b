"""SQL expressions for null-safe key and row fingerprints: null matches only null."""

from collections.abc import Sequence


def row_hash(columns: Sequence[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit hash of `columns`. Adds null flags, as Spark's hash skips nulls."""
    return (
        f"xxhash64({seed}, {', '.join(f'{name}, isnull({name})' for name in columns)})"
    )


def fingerprint_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Return two named hash expressions that together form a fingerprint.

    Among a trillion values, the probability of a collision on both hashes is 1 in 10^14.
    """
    return {"key_high": row_hash(columns, 1), "key_low": row_hash(columns, 2)}
