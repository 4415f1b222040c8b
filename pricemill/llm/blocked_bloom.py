"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) built in parallel on the executors.

Each key maps to one 512-bit block (a cache line) and sets one bit in each of its eight words. A
probe therefore costs one cache miss regardless of the filter size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from pricemill.llm.arrays import splitmix64_mix

BITS_PER_KEY = 12
MAX_BYTES = 128 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
_BIT_SHIFTS = np.arange(_WORDS_PER_BLOCK, dtype=np.uint64) * np.uint64(6)


def _blocks_and_masks(
    hashes: pa.Array, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index of each 64-bit hash and a bitmask for each word in that block."""
    values = hashes.to_numpy()
    bit_positions = (
        splitmix64_mix(values.view(np.uint64))[:, None] >> _BIT_SHIFTS
    ) & np.uint64(63)
    return values % num_blocks, np.uint64(1) << bit_positions


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter backed by a broadcast `words` array with one row per block."""

    words: Broadcast

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        bits_per_key: float = BITS_PER_KEY,
        max_bytes: int = MAX_BYTES,
    ) -> "BlockedBloomFilter":
        """Build a filter from the single-column DataFrame `keys`, which is scanned twice.

        At 12 bits per key, the false positive rate is 1 in 240. The size is capped at `max_bytes`:
        beyond that, more keys raise the false positive rate but never cause false negatives.
        """
        target_blocks = math.ceil(keys.count() * bits_per_key / (8 * _BLOCK_BYTES))
        num_blocks = max(min(target_blocks, max_bytes // _BLOCK_BYTES), 1)

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_words = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.uint64)
            for batch in batches:
                np.bitwise_or.at(
                    local_words, *_blocks_and_masks(batch["hash"], num_blocks)
                )
            block_indices = np.flatnonzero(local_words[:, 0])
            yield pa.record_batch(
                {
                    "blocks": [block_indices.tobytes()],
                    "words": [local_words[block_indices].tobytes()],
                }
            )

        # Partition by block so each block is built by one task and the collected partial filters
        # add up to no more than the full filter.
        hashes = keys.select(xxhash64(*keys.columns).alias("hash"))
        partitioned = hashes.repartition(pmod("hash", lit(num_blocks)))
        words = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.uint64)
        for index_bytes, word_bytes in partitioned.mapInArrow(
            build_partial_filter, "blocks binary, words binary"
        ).collect():
            words[np.frombuffer(index_bytes, np.int64)] = np.frombuffer(
                word_bytes, (np.uint64, _WORDS_PER_BLOCK)
            )
        return cls(keys.sparkSession.sparkContext.broadcast(words))

    def might_contain(self, value: Column) -> Column:
        """Return false only if `value` is definitely absent. Its type must match the key type."""
        broadcast_words = self.words

        def probe(hashes: pa.Array) -> pa.Array:
            block_indices, masks = _blocks_and_masks(hashes, len(broadcast_words.value))
            return pa.array((broadcast_words.value[block_indices] & masks).all(axis=1))

        return arrow_udf(probe, "boolean")(xxhash64(value))
