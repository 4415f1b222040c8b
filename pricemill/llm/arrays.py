"""NumPy views of Arrow columns for vectorized text processing without per-word loops.

Variable-length rows are stored as a flat array of values plus an `offsets` array that holds the
start of each row and a final end offset.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 20

_MAX_BUFFERED_ROWS = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, with 0 for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), dtype)
    sums[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=dtype
    )
    return sums


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into one or more contiguous slices, each under `limit` excluding its last row."""
    boundaries = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def text_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Group texts into slices of about `limit` bytes to bound memory use. No text is split."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + 1, limit)


def release_memory() -> None:
    """Release unused Arrow pool memory, which an idle worker would otherwise hold indefinitely."""
    pa.default_memory_pool().release_unused()


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column and any extra columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk in text_chunk_slices(columns[0], chunk_bytes):
            results.append(func(*(column[chunk] for column in columns)))
            release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones with about `CHUNK_BYTES` of `text` each."""
    return (
        batch[chunk] for batch in batches for chunk in text_chunk_slices(batch["text"])
    )


def partial_sums(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Compute partial sums of the last column, grouped by the other columns, in bounded memory.

    This map-side aggregation leaves far fewer rows for the final aggregation in Spark.
    """

    def sum_by_key(parts: list[pa.Table]) -> pa.Table:
        *key_cols, value_col = column_names = parts[0].column_names
        grouped = pa.concat_tables(parts).group_by(key_cols, use_threads=False)
        sums = grouped.aggregate([(value_col, "sum")])
        release_memory()
        return sums.rename_columns({f"{value_col}_sum": value_col}).select(column_names)

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_ROWS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from sum_by_key(buffer).to_batches()


def unpacked(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and row offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a little-endian integer."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = splitmix64_mix(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_ranges] - 1) // 8
    range_indices, block_indices = ragged_indices(tail_block_counts)
    block_starts = starts[long_ranges][range_indices] + 8 * (block_indices + 1)
    tail_blocks = (
        windows[block_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(ends[long_ranges][range_indices] - block_starts, 8)
        ]
    )
    block_hashes = splitmix64_mix(
        splitmix64_mix(tail_blocks) + (block_indices + 1).astype(np.uint64)
    )
    hashes[long_ranges] += row_sums(
        block_hashes, sizes_to_offsets(tail_block_counts), np.uint64
    )
    return splitmix64_mix(hashes)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of each row's runs of True, and the row offsets into the runs."""
    previous = np.append(False, mask)
    current = np.append(mask, False)
    is_boundary = previous != current
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & current)
    return (
        starts,
        np.flatnonzero(is_boundary & previous),
        np.searchsorted(starts, offsets),
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word after ASCII lowercasing, returning the hashes and per-text offsets."""
    data, offsets = unpacked(pc.ascii_lower(texts))
    starts, ends, word_offsets = find_true_runs(is_word_byte(data), offsets)
    return hash_byte_ranges(data, starts, ends), word_offsets
