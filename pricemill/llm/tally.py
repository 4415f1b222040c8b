"""Look up the corpus frequency of every token in every document, without a broadcast.

This is equivalent to a count and a join, but costs a few bytes per token instead of a shuffled row.
Documents are partitioned into blocks. Each block sends its distinct tokens and their partial
counts, packed as one row per hash range, to the task that aggregates that range, and receives the
totals in the same order. Each token is sent once per block, regardless of its frequency.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pricemill.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    release_memory,
    text_chunk_slices,
    unpacked,
)
from pricemill.llm.documents import assign_blocks

BLOCK_BYTES = 5 << 20

_BLOCKS_PER_RANGE = 2

Tokenizer = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]
Finisher = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def map_with_counts(
    texts: DataFrame,
    tokenize: Tokenizer,
    finish: Finisher,
    schema: StructType,
    *,
    key_type: type = np.uint64,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `finish(block, tokens, offsets, counts)` to each block of `texts` and return the rows.

    `texts` has `doc_id`, `text` and `counted`, which flags rows whose tokens add to the counts.
    `tokenize` converts texts to uniformly distributed 64-bit tokens and their offsets. A 32-bit
    `key_type` halves the shuffle size, but a few tokens in ten thousand then collide and get the
    sum of two tokens' counts, consistently across blocks.
    """
    blocks, block_count = assign_blocks(texts, block_bytes)
    range_width = (2**64 - 1) // -(-block_count // _BLOCKS_PER_RANGE)

    def tokenize_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        parts = [
            tokenize(block["text"][chunk]) for chunk in text_chunk_slices(block["text"])
        ]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
        return np.concatenate([tokens for tokens, _ in parts]), sizes_to_offsets(sizes)

    def count_block_tokens(block: pa.Table) -> pa.Table:
        tokens, offsets = tokenize_block(block)
        keys, counts = np.unique(tokens, return_counts=True)
        uncounted = tokens[np.repeat(~block["counted"].to_numpy(), np.diff(offsets))]
        counts -= np.bincount(
            np.searchsorted(keys, np.sort(uncounted)), minlength=len(keys)
        )
        ranges, sizes = np.unique(keys // range_width, return_counts=True)
        bounds = sizes_to_offsets(sizes)
        partials = {
            "block": np.full(len(ranges), block["block"][0].as_py()),
            "range": ranges.astype(np.int64),
            "keys": pack_binary(keys.astype(key_type), bounds),
            "counts": pack_binary(counts.astype(np.uint32), bounds),
        }
        return pa.table(partials)

    def merge_counts(partials: pa.Table) -> pa.Table:
        keys, bounds = unpacked(partials["keys"], key_type)
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        release_memory()
        totals = np.bincount(codes, unpacked(partials["counts"], np.uint32)[0]).astype(
            np.int64
        )
        return partials.select(["block", "range"]).append_column(
            "totals", pack_binary(totals[codes], bounds)
        )

    def finish_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        tokens, offsets = tokenize_block(block)
        totals, _ = unpacked(block_totals.sort_by("range")["totals"], np.int64)
        return finish(
            block, tokens, offsets, totals[np.unique(tokens, return_inverse=True)[1]]
        )

    merged = (
        blocks.groupBy("block")
        .applyInArrow(
            count_block_tokens, "block long, range long, keys binary, counts binary"
        )
        .groupBy("range")
        .applyInArrow(merge_counts, "block long, range long, totals binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(merged.groupBy("block"))
        .applyInArrow(finish_block, schema)
    )
