"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are removed first. The segments of each distinct line are indexed by line length
and segment number. Each line probes the index with the few substrings that could be a segment of a
line of equal or slightly shorter length, and candidate pairs are verified by edit distance.

A segment shared by many lines would make every pair of them a candidate. Such lines are
re-segmented until the groups are small or consist of near duplicates, whose comparisons exit early.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from pricemill.functions.binding import let
from pricemill.llm.arrays import splitmix64_mix, ragged_indices
from pricemill.llm.documents import (
    row_key,
    stepwise,
    unwrap_docs,
    sanitized_text,
    wrap_docs,
)
from pricemill.llm.edit_distance import MAX_EDITS, within_edit_distance
from pricemill.llm.meetings import (
    assign_comparison_groups,
    comparison_batch_id,
    find_candidate_postings,
)
from pricemill.llm.segments import SegmentIndex, code_points
from pricemill.operators.bloom import bloom_prefilter
from pricemill.operators.keyed import union_all
from pricemill.operators.staging import ScratchSpace, materialize

_NOT_BLANK = r"[^\x20\x09-\x0D]"
_PAIR_BATCH_SIZE = 1 << 17
_POSTING_SCHEMA = "id long, signature long, indexed boolean"
# Per-group sample limits for choosing new cut points. They affect performance, never the result.
_SAMPLED_LINES = 100
_SAMPLED_CHARS = 1 << 22


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_fuzzy_chars: int = 20,
    *,
    cell_chars: int = 1 << 21,
    heavy_postings: int = 256,
) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines` and `n_lines_removed` columns.

    A line is removed if it equals any earlier line (even a removed one), or if both have at least
    `min_fuzzy_chars` code points and differ by at most `max_edits` insertions, deletions and
    substitutions. Lines are split on line feeds and ordered by `doc_id` (nulls last, ties broken by
    text hash), then by line number. Blank lines are kept and not counted, so null or empty text is
    unchanged. Duplicate rows are treated as one document and all get the same result.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_fuzzy_chars <= max_edits:
        raise ValueError(
            f"max_edits must be 0 to {MAX_EDITS} and less than min_fuzzy_chars"
        )
    with stepwise(docs.sparkSession) as scratch:
        lines = scratch.materialize(_first_occurrences(docs))
        fuzzy_lines = lines.where(col("weight") >= min_fuzzy_chars)
        group_dfs = _build_candidate_groups(
            fuzzy_lines, SegmentIndex(max_edits), cell_chars, heavy_postings, scratch
        )
        duplicate_ids = scratch.materialize(
            union_all(_find_near_duplicates(df, max_edits) for df in group_dfs)
        )
        kept_line_numbers = materialize(
            lines.join(duplicate_ids, "id", "left_anti")
            .groupBy("first.row_key")
            .agg(collect_list("first.number").alias("kept"))
        )

    rows = wrap_docs(docs, row_key()).join(kept_line_numbers, "row_key", "left")
    rows = rows.withColumn("kept", coalesce("kept", array()))
    rebuilt = let(
        split("doc.text", "\n"), lambda lines: _rebuild_text(lines, col("kept"))
    )
    return unwrap_docs(
        rows.select("doc", "kept", inline(array(rebuilt))),
        {
            "text": "text",
            "n_lines": "n_lines",
            "n_lines_removed": expr("n_lines - size(kept)"),
        },
    )


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with an `id`, length (`weight`) and `first` position."""
    return (
        docs.select(row_key(), split(sanitized_text(), "\n").alias("lines"))
        .select("row_key", posexplode("lines").alias("number", "line"))
        .where(col("line").rlike(_NOT_BLANK))
        .groupBy("line")
        .agg(F.min(struct("row_key", "number")).alias("first"))
        .withColumns({"id": monotonically_increasing_id(), "weight": length("line")})
    )


def _build_candidate_groups(
    lines: DataFrame,
    segment_index: SegmentIndex,
    cell_chars: int,
    heavy_postings: int,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield DataFrames of lines assigned to comparison groups, with the `postings` to match on."""

    def build_postings(is_probe: bool) -> DataFrame:
        line_texts = lines.select("id", "line")
        return line_texts.mapInArrow(
            lambda batches: segment_index.postings(batches, is_probe), _POSTING_SCHEMA
        )

    candidates = find_candidate_postings(
        build_postings(False), build_postings(True), scratch
    )
    heavy_signatures = scratch.materialize(
        _signature_stats(candidates).where(col("postings") > heavy_postings)
    )
    unsplit_dfs = []
    while (
        cuts := _split_heavy_signatures(
            candidates, heavy_signatures, lines, segment_index, scratch
        )
    ) is not None:
        unsplit_dfs.append(candidates.join(cuts, "signature", "left_anti"))
        to_split = candidates.drop("first").join(cuts, "signature")
        affected_lines = scratch.materialize(bloom_prefilter(lines, to_split, ["id"]))
        to_split = to_split.join(affected_lines.select("id", "line"), "id")
        refined = to_split.mapInArrow(
            segment_index.finer_postings, f"{_POSTING_SCHEMA}, weight int"
        )
        refined = scratch.materialize(refined)
        is_heavy = (count("*") > heavy_postings) | (F.sum("weight") > cell_chars)
        stats = _signature_stats(refined, is_heavy.alias("is_heavy")).where(
            "hosts > 0 AND postings > 1"
        )
        stats = scratch.materialize(stats)
        light_postings = refined.join(
            stats.where("NOT is_heavy"), "signature", "left_semi"
        )
        yield _own_meetings(light_postings, affected_lines).withColumn(
            "batch", comparison_batch_id(refined, cell_chars)
        )
        heavy_signatures = stats.where("is_heavy")
        candidates = refined.drop("weight").join(
            heavy_signatures.select("signature", "first"), "signature"
        )

    candidates = union_all([*unsplit_dfs, candidates])
    posting_set = collect_set(struct("signature", "indexed")).alias("postings")
    postings_by_line = scratch.materialize(candidates.groupBy("id").agg(posting_set))
    yield assign_comparison_groups(lines, candidates, cell_chars, scratch).join(
        postings_by_line, "id"
    )


def _signature_stats(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count all `postings` and indexed ones (`hosts`) per signature, with the `first` indexed id."""
    agg_exprs = [
        "count(*) postings",
        "count_if(indexed) hosts",
        "min(IF(indexed, id, NULL)) first",
    ]
    return postings.groupBy("signature").agg(*map(expr, agg_exprs), *extra_aggs)


def _own_meetings(postings: DataFrame, lines: DataFrame) -> DataFrame:
    """Create one comparison group per signature. Intended for signatures with few postings."""
    membership_exprs = [
        "true AS is_host",
        "true AS is_guest",
        "array(struct(signature, indexed)) AS postings",
    ]
    return postings.selectExpr("id", "signature AS meeting", *membership_exprs).join(
        lines, "id"
    )


def _split_heavy_signatures(
    candidates: DataFrame,
    heavy_signatures: DataFrame,
    lines: DataFrame,
    segment_index: SegmentIndex,
    scratch: ScratchSpace,
) -> DataFrame | None:
    """Return new `cuts` for the heavy signatures that split well, or None if there are none."""
    if heavy_signatures.isEmpty():
        return None
    indexed_postings = candidates.where("indexed").join(
        heavy_signatures.select("signature", "hosts"), "signature"
    )
    sampled_ids = indexed_postings.selectExpr(
        "signature", "id", "pmod(xxhash64(signature, id), hosts) AS draw"
    )
    sampled_ids = scratch.materialize(
        sampled_ids.where(col("draw") < _SAMPLED_LINES).distinct()
    )
    sample = bloom_prefilter(lines, sampled_ids, ["id"]).join(sampled_ids, "id")
    sample = sample.where(f"draw * weight < {_SAMPLED_CHARS}").select(
        "signature", "draw", "line"
    )
    cuts = sample.groupBy("signature").applyInArrow(
        lambda group: segment_index.better_cuts(group.sort_by("draw")),
        "signature long, cuts array<long>",
    )
    return None if (cuts := scratch.materialize(cuts)).isEmpty() else cuts


def _find_near_duplicates(memberships: DataFrame, max_edits: int) -> DataFrame:
    """Return the `id` of each near duplicate of an earlier line in its group. Ids may repeat."""
    flattened = memberships.select("*", "first.row_key.*", "first.number").drop("first")
    return flattened.groupBy("batch").applyInArrow(
        lambda batch: _find_near_duplicates_in_batch(batch, max_edits), "id long"
    )


def _rebuild_text(lines: Column, kept_numbers: Column) -> Column:
    def build_result(blank_numbers: Column) -> Column:
        output_lines = transform(
            sort_array(concat(kept_numbers, blank_numbers)),
            lambda number: lines[number],
        )
        n_lines = zeroifnull(array_size(lines) - array_size(blank_numbers)).cast("long")
        return struct(
            array_join(output_lines, "\n").alias("text"), n_lines.alias("n_lines")
        )

    blank_numbers_or_null = transform(
        lines, lambda line, number: when(~line.rlike(_NOT_BLANK), number)
    )
    return let(array_compact(blank_numbers_or_null), build_result)


def _find_near_duplicates_in_batch(batch: pa.Table, max_edits: int) -> pa.Table:
    sort_keys = ("no_id", "doc_id", "text_hash", "number")
    batch = batch.sort_by([(name, "ascending") for name in sort_keys])
    lines = _LineBatch(batch["line"])
    is_duplicate = np.zeros(len(batch), bool)
    posting_lists = batch["postings"].combine_chunks()
    rows = pc.list_parent_indices(posting_lists).to_numpy()
    signatures, is_indexed = map(np.asarray, posting_lists.flatten().flatten())
    join_keys = (
        splitmix64_mix(signatures.view(np.uint64))
        ^ batch["meeting"].to_numpy().view(np.uint64)[rows]
    )
    postings = np.unique(join_keys, return_inverse=True)[1] * len(batch) + rows
    index_side = is_indexed & batch["is_host"].to_numpy()[rows]
    probe_side = batch["is_guest"].to_numpy()[rows]
    # Compare probe-side postings with earlier index-side ones. An index-side posting then still
    # needs the earlier probe-only postings, or all earlier probe-side postings if it is index-only.
    mask_pairs = [
        (probe_side, index_side),
        (index_side & probe_side, probe_side & ~index_side),
        (index_side & ~probe_side, probe_side),
    ]
    ids = batch["id"].to_numpy()
    for later_mask, earlier_mask in mask_pairs:
        for later, earlier in _earlier_matches(
            postings[later_mask], postings[earlier_mask], is_duplicate
        ):
            matches = np.flatnonzero(lines.are_close(later, earlier, max_edits))
            # Skip self-matches: a line appears twice in a group if two of its probes are equal.
            is_duplicate[
                later[matches[ids[later[matches]] != ids[earlier[matches]]]]
            ] = True
    return batch.select(["id"]).filter(is_duplicate)


def _earlier_matches(
    queries: np.ndarray, candidates: np.ndarray, is_resolved: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (row, earlier row) pairs that share a key, nearest rows first.

    Postings are encoded as `key_index * n_rows + row_index`. A row is skipped as soon as the caller
    marks it in `is_resolved`, so a group of near duplicates needs only a few comparisons per line.
    """
    candidates = np.sort(candidates)
    rows = queries % len(is_resolved)
    window_size = 1
    starts = np.searchsorted(candidates, queries - rows)
    ends = np.searchsorted(candidates, queries)
    while (is_active := (starts < ends) & ~is_resolved[rows]).any():
        rows = rows[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        window_size = max(min(2 * window_size, _PAIR_BATCH_SIZE // len(rows)), 1)
        pair_counts = np.minimum(ends - starts, window_size)
        ends = ends - pair_counts
        query_indices, offsets = ragged_indices(pair_counts)
        yield rows[query_indices], candidates[ends[query_indices] + offsets] % len(
            is_resolved
        )


class _LineBatch:
    """A batch of non-empty lines, preprocessed for edit distance comparisons."""

    def __init__(self, lines: pa.ChunkedArray) -> None:
        self._codes, offsets = code_points(lines)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        # One parity bit per character hash bucket, set if the line's count in that bucket is odd.
        bits = np.uint32(1) << (self._codes * 0x9E3779B1 >> 27)
        self._parities = np.bitwise_xor.reduceat(bits, self._starts)

    def are_close(
        self, left: np.ndarray, right: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Return a mask of the line pairs that are within `max_edits` of each other.

        Pairs are prefiltered by parity, since one edit flips at most two parity bits.
        """
        is_close = (
            np.bitwise_count(self._parities[left] ^ self._parities[right])
            <= 2 * max_edits
        )
        left = left[is_close]
        right = right[is_close]
        starts = self._starts
        lengths = self._lengths
        longer, shorter = np.where(
            lengths[left] >= lengths[right], [left, right], [right, left]
        )
        is_close[is_close] = within_edit_distance(
            self._codes,
            starts[longer],
            lengths[longer],
            starts[shorter],
            lengths[shorter],
            max_edits,
        )
        return is_close
