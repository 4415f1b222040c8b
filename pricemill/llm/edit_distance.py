"""Vectorised edit distance threshold checks for batches of string pairs.

Strings are slices of a single array of code points. Only the diagonal band reachable within the
edit limit is computed, as the bits of one machine word per pair (Hyyrö, "A bit-vector algorithm for
computing Levenshtein and Damerau edit distances", 2003).
"""

import numpy as np

# The band of 2 * max_edits + 1 diagonals, plus a carry bit, must fit in a signed 64-bit word.
MAX_EDITS = 30

_COMPARISON_BATCH_SIZE = 1 << 20


def within_edit_distance(
    code_points: np.ndarray,
    long_starts: np.ndarray,
    long_lengths: np.ndarray,
    short_starts: np.ndarray,
    short_lengths: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return whether each pair's Levenshtein distance is at most `max_edits`.

    The first string of a pair indexes the rows of the DP matrix and must be at least as long as
    the second. In each column, bit b represents the row b - `max_edits` below the main diagonal.
    In the paper's notation, `vp`/`vn` mark vertical deltas of +1/-1, `hp`/`hn` mark horizontal
    deltas of +1/-1, and `d0` marks zero diagonal deltas. The distance is tracked along the last
    cell's diagonal. It never decreases, so pairs that exceed the limit exit early.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1
    row_offsets = np.arange(-max_edits, max_edits + 1)
    bit_values = 1 << np.arange(2 * max_edits + 1)
    length_diff = long_lengths - short_lengths
    distance = length_diff.copy()
    column = np.zeros(len(length_diff), np.int64)
    active = np.flatnonzero(distance <= max_edits)
    vp = np.full(len(active), band_mask ^ upper_mask)
    vn = np.full(len(active), upper_mask)
    while len(active):
        # Skip ahead: no bit changes while the strings match along every local-minimum diagonal.
        active_idx, bit_idx = np.nonzero((~vn & ~(vp << 1))[:, None] & bit_values)
        pairs = active[active_idx]
        skip_lengths = short_lengths[active] - column[active]
        diagonal_starts = long_starts[pairs] + row_offsets[bit_idx]
        pos = column[pairs]
        match_lengths = _common_prefix_length(
            code_points,
            diagonal_starts + pos,
            short_starts[pairs] + pos,
            skip_lengths[active_idx],
        )
        np.minimum.at(skip_lengths, active_idx, match_lengths)
        column[active] += skip_lengths

        still_active = column[active] < short_lengths[active]
        active = active[still_active]
        vp = vp[still_active]
        vn = vn[still_active]
        pos = column[active, None]
        window = code_points.take(
            long_starts[active, None] + pos + row_offsets, mode="clip"
        )
        matches = (window == code_points[short_starts[active, None] + pos]) @ bit_values
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        distance[active] += ~d0 >> (max_edits + length_diff[active]) & 1
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
        column[active] += 1

        still_active = distance[active] <= max_edits
        active = active[still_active]
        vp = vp[still_active]
        vn = vn[still_active]
    return distance <= max_edits


def _common_prefix_length(
    code_points: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length for each pair of start positions, capped at `limits`."""
    lengths, active, width = (
        np.zeros(len(left_starts), np.int64),
        np.flatnonzero(limits > 0),
        4,
    )
    while len(active):
        width = max(min(2 * width, _COMPARISON_BATCH_SIZE // len(active)), 1)
        offsets = lengths[active, None] + np.arange(width)
        left, right = (
            code_points.take(starts[active, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
    return np.minimum(lengths, limits)
