"""Segment signatures and probe substrings for finding lines within a small edit distance.

A line is split into one more segment than the number of edits allowed, so any similar line contains
at least one segment unchanged, near its original position (Li, Deng, Wang and Feng, "Pass-Join",
2011). This holds for any segment boundaries. Lines are split evenly at first. When many lines share
a segment, such as URLs with a common prefix, they are re-segmented where they differ.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricemill.llm.arrays import splitmix64_mix, sizes_to_offsets, text_chunk_slices

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BATCH_SIZE = 1 << 17
# Re-segmenting multiplies the postings, so at most this fraction of candidate pairs may remain.
_SHARE_THRESHOLD = 0.2


def code_points(lines: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings and each string's offsets."""
    codes = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), "<u4")
    return codes, sizes_to_offsets(pc.utf8_length(lines).to_numpy())


def _hash_substrings(
    lines: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash the substrings bounded by `starts` and `ends`, which each have one row per line."""
    chunks = list(text_chunk_slices(lines, _HASH_BATCH_SIZE))
    max_size = max(
        pc.sum(pc.binary_length(lines[chunk]), min_count=0).as_py() for chunk in chunks
    )
    powers = np.cumprod(np.full(max_size + 1, _HASH_BASE, np.uint64))
    hashes = []
    for chunk in chunks:
        codes, offsets = code_points(lines[chunk])
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=prefix_sums[1:])
        start = offsets[:-1, None] + starts[chunk]
        end = offsets[:-1, None] + ends[chunk]
        # Scale every substring to the same power so its hash is independent of its position.
        scaled = (prefix_sums[end] - prefix_sums[start]) * powers[max_size - start]
        hashes.append(splitmix64_mix(scaled * pow(_HASH_BASE, -max_size, 2**64)))
    return np.concatenate(hashes)


@dataclass(frozen=True)
class SegmentIndex:
    """Segment index for lines within an edit distance of `edits`."""

    edits: int

    def probes(self) -> list[tuple[int, int, int]]:
        """Return the probes as (how much shorter the other line is, segment index, shift).

        If any segment is unchanged, then so is one with at most as many edits before it as there
        are segments before it, and likewise after it. This bounds its shift from both ends. The
        first `edits` + 1 probes are the line's own segments.
        """
        indices = range(self.edits + 1)
        return [(0, segment, 0) for segment in indices] + [
            (length_diff, segment, shift)
            for length_diff in indices
            for segment in indices
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= self.edits - segment
            and (length_diff or shift)
        ]

    def signatures(
        self, lines: pa.Array | pa.ChunkedArray, probing: bool
    ) -> np.ndarray:
        """Hash each line's evenly split segments, or all its probes if `probing`, into one row."""
        n_segments = self.edits + 1
        length_diff, segment, shift = np.array(
            self.probes()[: None if probing else n_segments]
        ).T
        length = pc.utf8_length(lines).to_numpy()[:, None] - length_diff
        starts, ends = (
            shift + length * cut // n_segments for cut in (segment, segment + 1)
        )
        slots = (length * n_segments + segment).astype(np.uint64)
        return splitmix64_mix(_hash_substrings(lines, starts, ends) + slots).view(
            np.int64
        )

    def postings(
        self, batches: Iterator[pa.RecordBatch], probing: bool
    ) -> Iterator[pa.RecordBatch]:
        """Explode each line's `signatures` into one posting per row."""
        for batch in batches:
            signatures = self.signatures(batch["line"], probing)
            n_lines, width = signatures.shape
            yield pa.record_batch(
                {
                    "id": np.repeat(batch["id"].to_numpy(), width),
                    "signature": signatures.ravel(),
                    "indexed": np.tile(np.arange(width) <= self.edits, n_lines),
                }
            )

    def better_cuts(self, sample: pa.Table) -> pa.Table:
        """Return the most selective `cuts` for lines sharing a `signature`, if any are worthwhile.

        The sampled lines have equal length, and each segment gets an equal share of their entropy.
        Near-duplicates match in most segments regardless of the boundaries, so they produce no row.
        """
        codes = code_points(sample["line"])[0].reshape(len(sample), -1)
        matches = np.concatenate(
            [codes == np.roll(codes, step, axis=0) for step in range(1, 9)]
        )
        cum_entropy = np.append(
            0, -np.log((matches.sum(axis=0) + 1) / (len(matches) + 1))
        ).cumsum()
        targets = cum_entropy[-1] * np.arange(1, self.edits + 1) / (self.edits + 1)
        inner_cuts = np.abs(cum_entropy[:, None] - targets).argmin(axis=0)
        match_rate = sum(
            part.all(axis=1).mean() for part in np.split(matches, inner_cuts, axis=1)
        )
        cuts = pa.array([[0, *inner_cuts, codes.shape[1]]], pa.list_(pa.int64()))
        plan = pa.table({"signature": sample["signature"][:1], "cuts": cuts})
        return plan if match_rate <= _SHARE_THRESHOLD else plan[:0]

    def finer_postings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Refine each posting by combining its signature with each segment of its `cuts`."""
        length_diff, segment, shift = np.array(self.probes()).T
        for batch in batches:
            cuts = pc.list_flatten(batch["cuts"]).to_numpy().reshape(-1, self.edits + 2)
            length = pc.utf8_length(batch["line"]).to_numpy()[:, None]
            starts = cuts[:, segment] + shift
            ends = cuts[:, segment + 1] + shift
            valid = (
                (length - length_diff == cuts[:, -1:])
                & (starts >= 0)
                & (ends <= length)
            )
            parents = batch["signature"].to_numpy()[:, None] + segment
            combined = _hash_substrings(
                batch["line"], starts * valid, ends * valid
            ) + parents.view(np.uint64)
            rows, probes = np.nonzero(valid)
            is_indexed = batch["indexed"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "signature": splitmix64_mix(combined[valid]).view(np.int64),
                    "indexed": is_indexed[rows] & (probes <= self.edits),
                    "weight": length[rows, 0],
                }
            )
