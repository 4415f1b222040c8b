"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Shingles are ordered by ascending document frequency. Two sets with sufficient overlap must share a
token in their prefixes. That filter is not selective for frequent tokens, so the prefix is extended
until the sets must share two or three tokens of one frequency class, and those combinations are
indexed instead (Wang et al., "Local similarity search for unstructured text", 2016).

Sets of equal size that differ only in tokens unique to one document form an equivalence class
(`kind`): they have the same matches, so each class is joined once. This collapses both exact
duplicates and templated documents. Candidates are verified in comparison groups (`meeting`) of
bounded size, which emit match counts and a spanning forest rather than all matching pairs.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from pricemill.llm.arrays import (
    splitmix64_mix,
    sizes_to_offsets,
    row_sums,
    ragged_indices,
    unpacked,
    hash_words,
)
from pricemill.llm.documents import row_key, stepwise, sanitized_text, wrap_docs
from pricemill.llm.meetings import assign_comparison_groups, find_candidate_postings
from pricemill.llm.tally import BLOCK_BYTES, map_with_counts
from pricemill.operators.graphs import connected_components
from pricemill.operators.keyed import lookup_join
from pricemill.operators.staging import ScratchSpace, materialize

# Enforced through a minimum weight per set. Bounds the row count of a comparison group's matrix.
_MAX_SETS_PER_CELL = 1024
_MATRIX_COLUMNS = 2048

_PROFILE_SCHEMA = (
    "n_shingles long, shared binary, indexed array<long>, probed array<long>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle has `shingle_words` words
    and is compared by its 64-bit hash. A text with fewer words produces a single shingle. Null,
    empty or whitespace-only text produces the empty set and matches nothing. The threshold is
    inclusive, and duplicate rows match each other.

    The remaining settings only affect performance. Tokens whose document frequency exceeds the
    first, second, ... value of `class_bounds` are indexed in pairs, triples, ...; `cell_tokens`
    limits the size of each side of a comparison group.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_bounds: tuple[int, ...] = (32, 1024)
    cell_tokens: int = 1 << 18
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

        `component_id` is the smallest id in the row's connected component. Rows with null ids can
        match, but are ignored when choosing that id. `n_links` is the number of other rows that
        the row matches directly.
        """
        return self._grouped(docs).selectExpr(
            "row_key.doc_id", "n_shingles", "leader.doc_id AS component_id", "n_links"
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per component, the one with the smallest id, preserving all columns."""
        representatives = (
            self._grouped(docs).where("row_key = leader").select("row_key")
        )
        distinct_docs = wrap_docs(docs, row_key()).dropDuplicates(["row_key"])
        return distinct_docs.join(representatives, "row_key", "left_semi").select(
            "doc.*"
        )

    @property
    def _prefixes(self) -> "Prefixes":
        return Prefixes.of(self.threshold, self.class_bounds)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, set size, match count and component representative (`leader`)."""
        with stepwise(docs.sparkSession) as scratch:
            profiles = scratch.materialize(self._profiles(docs))
            sets = scratch.materialize(self._kinds(profiles))
            edges = scratch.materialize(self._links(sets, scratch))
            components = connected_components(
                edges.selectExpr("id AS source", "root AS target")
            )
            degrees = edges.groupBy("id").agg(F.sum("linked_rows").alias("linked_rows"))
            matched = scratch.materialize(
                sets.join(components.toDF("id", "component"), "id", "left")
                .join(degrees, "id", "left")
                .selectExpr(
                    "kind",
                    "first_row",
                    "coalesce(component, id) AS component",
                    "IF(links_within, copies - 1, 0) + zeroifnull(linked_rows) AS n_links",
                )
                .where("n_links > 0")
            )
            representatives = matched.groupBy("component").agg(
                F.min("first_row").alias("leader")
            )
            return materialize(
                profiles.join(
                    lookup_join(matched, representatives, ["component"]), "kind", "left"
                ).selectExpr(
                    "row_key",
                    "n_shingles",
                    "coalesce(leader, row_key) AS leader",
                    "zeroifnull(n_links) AS n_links",
                )
            )

    def _profiles(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            "doc_id", row_key(), sanitized_text(), lit(True).alias("counted")
        )
        schema = StructType(
            [texts.schema["row_key"], *StructType.fromDDL(_PROFILE_SCHEMA)]
        ).toNullable()
        prefixes = self._prefixes
        shingle_words = self.shingle_words
        # Overcounting only moves a token later in the ordering, so 32-bit keys are sufficient.
        profiles = map_with_counts(
            texts,
            lambda column: _shingle_sets(column, shingle_words),
            prefixes.profile,
            schema,
            key_type=np.uint32,
            block_bytes=self.block_bytes,
        )
        # Give each unmatchable set its own equivalence class so they do not form a hot key.
        digest = "coalesce(unhex(md5(shared)), binary(string(xxhash64(row_key))))"
        return profiles.selectExpr(
            "*", f"struct(n_shingles, {digest} AS digest) AS kind"
        )

    def _kinds(self, profiles: DataFrame) -> DataFrame:
        """Return one row per matchable equivalence class, flagging whether its own members match."""
        numerator, denominator = self._prefixes.ratio.as_integer_ratio()
        overlap = expr("octet_length(shared) DIV 8")
        profile_cols = [
            first(name).alias(name)
            for name in ("n_shingles", "shared", "indexed", "probed")
        ]
        weight = greatest("n_shingles", lit(self.cell_tokens // _MAX_SETS_PER_CELL))
        return (
            profiles.where("shared IS NOT NULL")
            .groupBy("kind")
            .agg(
                F.min("row_key").alias("first_row"),
                count("*").alias("copies"),
                *profile_cols,
            )
            .withColumns({"id": monotonically_increasing_id(), "weight": weight})
            .withColumn(
                "links_within",
                overlap * denominator >= (2 * col("n_shingles") - overlap) * numerator,
            )
        )

    def _links(self, sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
        index = sets.selectExpr(
            "id", "explode(indexed) AS signature", "true AS indexed"
        )
        probes = index.union(sets.selectExpr("id", "explode(probed)", "false"))
        items = sets.select("id", "weight", "copies", "n_shingles", "shared")
        postings = find_candidate_postings(index, probes, scratch)
        threshold = self._prefixes.ratio
        return (
            assign_comparison_groups(items, postings, self.cell_tokens, scratch)
            .groupBy("batch")
            .applyInArrow(
                lambda candidates: _verify_candidates(candidates, threshold),
                "id long, root long, linked_rows long",
            )
        )


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets."""
    word_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    rows, positions = ragged_indices(lengths)
    # Zero padding between texts completes the single shingle of a short text.
    padded_indices = np.arange(len(word_hashes)) + width * rows
    padded = np.zeros(len(word_hashes) + width * (len(lengths) + 1), np.uint64)
    padded[padded_indices] = word_hashes
    rolling = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling *= 0x9E3779B97F4A7C15
        rolling += padded[shift : shift - width]
    sizes = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = splitmix64_mix(rolling[padded_indices[positions < sizes[rows]]])
    offsets = sizes_to_offsets(sizes)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], sizes_to_offsets(row_sums(is_new, offsets))


@dataclass(frozen=True)
class Prefixes:
    """Generates prefix-filter signatures for sets whose tokens have known document frequencies."""

    ratio: Fraction
    class_bounds: tuple[int, ...]

    @classmethod
    def of(cls, threshold: float, class_bounds: tuple[int, ...]) -> "Prefixes":
        return cls(Fraction(threshold).limit_denominator(1_000_000), class_bounds)

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-size * self.ratio.numerator // self.ratio.denominator)

    def profile(
        self,
        block: pa.Table,
        tokens: np.ndarray,
        offsets: np.ndarray,
        doc_freqs: np.ndarray,
    ) -> pa.Table:
        """Return each set's size and, if it can match, its shared tokens and signatures.

        A token unique to one document cannot be in any intersection. Most sets have only such
        tokens in their prefix and are ruled out as candidates here.
        """
        sizes, is_shared = np.diff(offsets), doc_freqs > 1
        can_match = row_sums(is_shared, offsets) >= np.maximum(
            self.least_overlap(sizes), 1
        )
        shared, indexed, probed = ([None] * len(sizes) for _ in range(3))
        for row in np.flatnonzero(can_match):
            indices = offsets[row] + np.flatnonzero(
                is_shared[offsets[row] : offsets[row + 1]]
            )
            shared[row] = tokens[indices].tobytes()
            indices = indices[np.argsort(doc_freqs[indices], kind="stable")]
            indexed[row], probed[row] = self.signatures(
                tokens[indices], doc_freqs[indices], int(sizes[row])
            )
        return pa.table(
            {
                "row_key": pa.StructArray.from_arrays(
                    block["row_key"].combine_chunks().flatten(),
                    block["row_key"].type.names,
                ),
                "n_shingles": sizes,
                "shared": pa.array(shared, pa.binary()),
                "indexed": pa.array(indexed, pa.list_(pa.int64())),
                "probed": pa.array(probed, pa.list_(pa.int64())),
            }
        )

    def signatures(
        self, shared_tokens: np.ndarray, doc_freqs: np.ndarray, size: int
    ) -> tuple[list[int], list[int]]:
        """Return a set's index signatures and its additional probe signatures.

        Index signatures cover matches of equal or larger size. Each signature is scoped to a
        level, the bit length of the indexed set's size.
        """
        arities = 1 + np.searchsorted(self.class_bounds, doc_freqs)
        tokens_and_arities = (shared_tokens >> 8).tolist(), arities.tolist()
        numerator, denominator = self.ratio.as_integer_ratio()
        index_overlap = -(-2 * numerator * size // (numerator + denominator))
        probe_overlap = self.least_overlap(size)
        indexed = set(
            self._combinations(*tokens_and_arities, index_overlap, size.bit_length())
        )
        probed = set()
        for level in range(probe_overlap.bit_length(), size.bit_length() + 1):
            probed.update(self._combinations(*tokens_and_arities, probe_overlap, level))
        return list(indexed), list(probed - indexed)

    def _combinations(
        self, tokens: list[int], arities: list[int], min_overlap: int, level: int
    ) -> Iterator[int]:
        """Yield the combinations of the shortest prefix that guarantees a hit at `min_overlap`.

        Tokens are combined only within a partition of their frequency class. A partition of n
        tokens with arity k retains a combination unless n - k + 1 are missing. The prefix ends once
        the sum of these values exceeds the number of tokens a matching set may lack. Larger sets
        use more partitions, which keeps the combination count linear in the prefix length. Sets too
        small for an extended prefix fall back to single tokens.
        """
        min_size = 1 << (level - 1)
        level_overlap = self.least_overlap(min_size)
        extension_per_partition = max(sum(range(len(self.class_bounds) + 1)), 1)
        num_partitions = min(
            (min_size - level_overlap) // 2 + 1,
            (level_overlap - 1) // extension_per_partition,
        )
        allowed_misses = len(tokens) - min_overlap
        partitions = defaultdict(list)
        for token, arity in zip(tokens, arities, strict=True):
            if allowed_misses < 0:
                return
            if arity == 1 or not num_partitions:
                allowed_misses -= 1
                yield token + level
                continue
            partition = partitions[arity, token % num_partitions]
            allowed_misses -= len(partition) >= arity - 1
            yield from (
                sum(others, token + level)
                for others in combinations(partition, arity - 1)
            )
            partition.append(token)


def _verify_candidates(candidates: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched set's minimum reachable id and matched row count per comparison group."""
    candidates = candidates.sort_by(
        [(name, "ascending") for name in ("meeting", "n_shingles", "id")]
    )
    group_ids, ids, sizes, row_counts, is_index_side, is_probe_side = (
        candidates[name].to_numpy()
        for name in ("meeting", "id", "n_shingles", "copies", "is_host", "is_guest")
    )
    tokens, offsets = unpacked(candidates["shared"], np.uint64)
    roots = ids.copy()
    match_counts = np.zeros(len(ids), np.int64)
    for start, end in pairwise([*np.unique(group_ids, return_index=True)[1], len(ids)]):
        group = slice(start, end)
        overlap = _intersection_sizes(
            tokens[offsets[start] : offsets[end]], np.diff(offsets[start : end + 1])
        )
        union = sizes[group, None] + sizes[group] - overlap
        is_similar = overlap * threshold.denominator >= union * threshold.numerator
        # Count a pair only in the group where its smaller set is on the index side.
        adjacency = np.triu(
            is_similar & is_index_side[group, None] & is_probe_side[group], 1
        )
        adjacency |= adjacency.T
        match_counts[group] = adjacency @ row_counts[group]
        roots[group] = _min_reachable_ids(adjacency, ids[group])
    return pa.table({"id": ids, "root": roots, "linked_rows": match_counts}).filter(
        match_counts > 0
    )


def _intersection_sizes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    order = np.argsort(tokens)
    tokens = tokens[order]
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    columns = sizes_to_offsets(tokens[1:] != tokens[:-1])
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for start_col in range(0, columns[-1] + 1, _MATRIX_COLUMNS):
        chunk = slice(
            *np.searchsorted(columns, [start_col, start_col + _MATRIX_COLUMNS])
        )
        incidence = np.zeros(
            (len(sizes), columns[chunk][-1] - start_col + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start_col] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
