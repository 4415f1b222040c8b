"""Prefilter rows in the scan stage with a Bloom filter of the build-side join keys.

The filter is a small table with one row per block of eight 64-bit words. Each key sets one bit in
every word of its block. The filter is built with one aggregation and probed with one join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from pricemill.operators.staging import ScratchSpace

# This load gives a false positive rate of 1 in 240.
KEYS_PER_BLOCK = 42
# Enough for 88 million keys in a broadcast of about 200 MB.
MAX_BROADCAST_BLOCKS = 1 << 21
# Enough for 5.5 million keys in an 8 MiB bit array.
MAX_SPLIT_BLOCKS = 1 << 17
# At this key count, the false positive rate of a MAX_SPLIT_BLOCKS filter reaches 50%.
MAX_SPLIT_KEYS = 4 * KEYS_PER_BLOCK * MAX_SPLIT_BLOCKS

_WORDS_PER_BLOCK = 8
# Empty blocks are not stored, and filters of the same size reuse generated code.
_MIN_BLOCKS = 1 << 11


def bloom_prefilter(
    rows: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    build_count: int | None = None,
    *,
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Return all rows whose `keys` occur in `build_df`, plus a few false positives.

    Use this ahead of expensive processing and an exact join. The filter is sized from the row count
    of `build_df` (computed unless `build_count` is given), so it is equally selective at any scale.
    A filter too large to broadcast uses a shuffle join, where adaptive query execution (AQE) splits
    the skewed partition of a hot key.
    """
    required_blocks = (
        build_df.count() if build_count is None else build_count
    ) // KEYS_PER_BLOCK
    num_blocks = max(1 << required_blocks.bit_length(), _MIN_BLOCKS)
    key_hash = f"xxhash64({', '.join(keys)})"
    hash_exprs = [
        f"xxhash64({key_hash}) & {num_blocks - 1} AS _block",
        f"{key_hash} AS _bits",
    ]
    masks = [
        f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    ]
    words = expr(f"array({', '.join(f'bit_or({mask})' for mask in masks)}) AS _words")
    bloom = (
        build_df.selectExpr(*hash_exprs)
        .groupBy(col("_block").alias("_filled"))
        .agg(words)
    )
    bit_checks = [f"_words[{i}] & {mask} <> 0" for i, mask in enumerate(masks)]
    condition = expr(" AND ".join(["_block = _filled", *bit_checks]))
    bloom = broadcast(bloom) if num_blocks <= max_broadcast_blocks else bloom
    return (
        rows.selectExpr("*", *hash_exprs)
        .join(bloom, condition, "left_semi")
        .drop("_block", "_bits")
    )


def split_by_hash(
    rows: DataFrame,
    build_df: DataFrame,
    key: str,
    build_count: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `build_df` and definite non-matches.

    `key` must be a 64-bit hash column. `rows` is never shuffled: unlike in `bloom_prefilter`, the
    filter size is capped so it can always be broadcast. Exceeding its capacity only adds false
    positives to the first DataFrame.
    """
    required_blocks = 1 << (build_count // KEYS_PER_BLOCK).bit_length()
    num_blocks = min(max(required_blocks, _MIN_BLOCKS), MAX_SPLIT_BLOCKS)
    block_id = f"xxhash64({key}) & {num_blocks - 1}"
    masks = [
        f"shiftleft(1L, int(shiftright({key}, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    ]
    words = [expr(f"bit_or({mask}) AS _word{i}") for i, mask in enumerate(masks)]
    blocks_df = build_df.groupBy(expr(f"{block_id} AS _filled")).agg(*words)
    bloom = broadcast(scratch.materialize(blocks_df))
    bit_checks = [f"_word{i} & {mask} <> 0" for i, mask in enumerate(masks)]
    condition = expr(" AND ".join([f"{block_id} = _filled", *bit_checks]))
    return rows.join(bloom, condition, "left_semi"), rows.join(
        bloom, condition, "left_anti"
    )
