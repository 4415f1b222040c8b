"""Exact top-k maximum inner product search, using one KD-tree per vector shard.

The vectors are shuffled once, and each shard's tree is built once and materialized. Queries are
then broadcast in blocks of bounded size. Each block first searches a single shard to get a lower
bound on each query's k-th best score. The search across all shards uses that bound to prune
bounding boxes from the start and to filter out lower scores before the final shuffle.

Vector components are integers stored as doubles. Products at risk of floating-point rounding are
recomputed with integer arithmetic, so every score is exact.
"""

import heapq
from collections.abc import Iterator
from itertools import count
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from pricemill.llm.arrays import ragged_indices
from pricemill.llm.documents import salt_duplicates
from pricemill.operators.staging import ScratchSpace
from pricemill.sources.folders import ScratchFolder

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_TREE_SCHEMA = "shard long, ids binary, points binary, nodes binary, corners binary"
_MIN_SHARD_ROWS = 2048

_NO_SCORE = -(2**63) + 1
# Sentinel for scores too low for 64 bits. It only causes an error if it appears in the results.
_UNDERFLOW_SCORE = _NO_SCORE + 1
_FLOAT64_EXACT_LIMIT = 2.0**52


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each valid `embedding` as floor(scale * x), returning `vec_id` and `vector`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _FLOAT64_EXACT_LIMIT, floor(scaled)).otherwise(
            scaled
        )

    is_valid = col("vec_id").isNotNull() & forall(
        "embedding", lambda x: F.abs(x) < np.inf
    )
    vector = transform("embedding", quantize).alias("vector")
    return embeddings.where(is_valid).select(col("vec_id").cast("long"), vector)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 32_768,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs must have the format produced by `quantize_embeddings`; other columns are ignored.
    Ties are broken by the smaller id, and a query's own id is excluded. Shorter vectors are
    zero-padded. Duplicate rows count as separate queries and candidates. The result is empty if
    either input is empty. An error is raised if a result's score does not fit in 64 bits.
    """
    spark = vectors.sparkSession
    results_path = ScratchFolder(vectors.sparkSession).path
    with ScratchSpace() as scratch:
        trees = scratch.materialize(build_shard_trees(vectors, shard_rows, leaf_rows))
        seed_shard = trees.where(col("shard") == trees.agg(F.min("shard")).first()[0])
        numbered = queries.selectExpr(
            "vec_id", "vector", "monotonically_increasing_id() AS query"
        )
        num_blocks = queries.count() // block_rows + 1
        query_blocks = numbered.withColumn(
            "block", pmod(xxhash64("query"), lit(num_blocks))
        )
        query_blocks = scratch.materialize(query_blocks.sortWithinPartitions("block"))
        for block_id in range(num_blocks):
            block = _Block.of(query_blocks.where(col("block") == block_id).toArrow())
            kth_results = (
                _search(seed_shard, block, k).where(col("rank") == k).toArrow()
            )
            block.floors[kth_results["query"].to_numpy()] = kth_results[
                "score"
            ].to_numpy()
            _validate_scores(_search(trees, block, k)).write.mode("append").parquet(
                results_path
            )
    return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)


def build_shard_trees(vectors: DataFrame, shard_rows: int, leaf_rows: int) -> DataFrame:
    """Return one row with a serialized KD-tree for each shard of about `shard_rows` vectors."""
    hashed = vectors.selectExpr("vec_id", "vector", "xxhash64(vec_id, vector) AS hash")
    hashed, vector_count = salt_duplicates(hashed, "hash", lit(1), shard_rows // 4)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        vector_count // shard_rows + 1,
        min(parallelism, vector_count // _MIN_SHARD_ROWS),
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = Tree.of(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), leaf_rows
        )
        serialized = {name: [array.tobytes()] for name, array in tree._asdict().items()}
        return pa.table({"shard": shard["shard"][:1], **serialized})

    sharded = hashed.withColumn("shard", pmod("hash", lit(num_shards))).repartition(
        num_shards, "shard"
    )
    return sharded.groupBy("shard").applyInArrow(build_tree, _TREE_SCHEMA)


class Tree(NamedTuple):
    """A KD-tree with its `points` stored in leaf order.

    Each row of `nodes` holds a range of points and the index of the first of its two children, or
    0 for a leaf. `corners` holds the minimum bounding box of each node's points.
    """

    ids: np.ndarray
    points: np.ndarray
    nodes: np.ndarray
    corners: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> "Tree":
        """Build a tree by median splits on the widest dimension until leaves fit `leaf_rows`."""
        order = np.arange(len(points))
        nodes = [[0, len(points), 0]]
        corners = []
        for node in nodes:
            start, end, _ = node
            node_points = points[order[start:end]]
            corners.append(
                (low := node_points.min(axis=0), high := node_points.max(axis=0))
            )
            if len(node_points) > leaf_rows:
                middle = len(node_points) // 2
                split_values = node_points[:, np.argmax(high - low)]
                order[start:end] = order[start:end][
                    np.argpartition(split_values, middle)
                ]
                node[2] = len(nodes)
                nodes += [[start, start + middle, 0], [start + middle, end, 0]]
        return cls(ids[order], points[order], np.array(nodes), np.array(corners))

    @classmethod
    def unpacked(
        cls, ids: bytes, points: bytes, nodes: bytes, corners: bytes
    ) -> "Tree":
        """Deserialize a tree from the raw bytes of its arrays."""
        num_dims = len(points) // len(ids)
        dtypes = [np.int64, (float, (num_dims,)), (np.int64, 3), (float, (2, num_dims))]
        return cls(*map(np.frombuffer, (ids, points, nodes, corners), dtypes))

    def promising_leaves(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each leaf's point slice and unpruned query indices, highest upper bound first.

        `min_scores` is each query's pruning threshold. The caller increases it in place between
        leaves.
        """
        # Expand each bounding box by more than the rounding error so the upper bounds stay valid.
        tolerance = 4 * (queries.shape[1] + 1) * np.finfo(float).eps
        signed_parts = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        tiebreaker, frontier = count(), []

        def push_node(node: int, active: np.ndarray) -> None:
            low, high = self.corners[node]
            bounds = signed_parts[active] @ np.append(
                low - tolerance * abs(low), high + tolerance * abs(high)
            )
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

        push_node(0, np.arange(len(queries)))
        while frontier:
            *_, node, active, bounds = heapq.heappop(frontier)
            (start, end, left_child), active = (
                self.nodes[node],
                active[bounds >= min_scores[active]],
            )
            if len(active) and left_child:
                push_node(left_child, active)
                push_node(left_child + 1, active)
            elif len(active):
                yield slice(start, end), active


class _Block(NamedTuple):
    """A block of queries, each with a lower bound on its k-th best score (`floors`)."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        return cls(
            rows["vec_id"].to_numpy(),
            _to_matrix(rows["vector"]),
            np.full(len(rows), _UNDERFLOW_SCORE),
        )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[ragged_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search(trees: DataFrame, block: _Block, k: int) -> DataFrame:
    """Return the top `k` results per query. Spark broadcasts the block as part of the closure."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized in (row for batch in batches for row in batch.to_struct_array()):
            if len(block.ids):
                yield _search_tree(Tree.unpacked(**serialized.as_py()), block, k)

    schema = "query long, query_id long, vec_id long, score long"
    candidates = trees.drop("shard").mapInArrow(search_partition, schema)
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


def _validate_scores(ranked: DataFrame) -> DataFrame:
    score = f"IF(score = {_UNDERFLOW_SCORE}, raise_error('a score does not fit 64 bits'), score) AS score"
    return ranked.selectExpr("query_id", "rank", "vec_id", score)


def _inner_products(
    queries: np.ndarray, points: np.ndarray, is_self_match: np.ndarray
) -> np.ndarray:
    """Compute the exact inner product of each query and point. Self-matches get `_NO_SCORE`."""
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(points, axis=1)
    )
    is_exact = norm_products < _FLOAT64_EXACT_LIMIT
    scores = np.where(is_exact, queries @ points.T, 0).astype(np.int64)
    for row, column in np.argwhere(~is_exact & ~is_self_match):
        score = sum(map(mul, map(int, queries[row]), map(int, points[column])))
        if score >= 2**63:
            raise OverflowError(f"a score does not fit 64 bits: {score}")
        scores[row, column] = max(score, _UNDERFLOW_SCORE)
    scores[is_self_match] = _NO_SCORE
    return scores


def _search_tree(tree: Tree, block: _Block, k: int) -> pa.RecordBatch:
    num_dims = tree.points.shape[1]
    min_scores = block.floors.copy()
    queries = block.vectors[:, :num_dims]
    queries = np.pad(queries, [(0, 0), (0, num_dims - queries.shape[1])])
    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    for leaf, active in tree.promising_leaves(queries, min_scores):
        ids = tree.ids[leaf]
        scores = _inner_products(
            queries[active], tree.points[leaf], block.ids[active, None] == ids
        )
        can_improve = scores.max(axis=1) >= min_scores[active]
        active = active[can_improve]
        scores = scores[can_improve]
        candidate_ids = np.hstack(
            [best_ids[active], np.broadcast_to(ids, scores.shape)]
        )
        scores = np.hstack([best_scores[active], scores])
        order = np.lexsort((candidate_ids, -scores))[:, :k]
        best_scores[active] = np.take_along_axis(scores, order, axis=1)
        best_ids[active] = np.take_along_axis(candidate_ids, order, axis=1)
        min_scores[active] = np.maximum(min_scores[active], best_scores[active, -1])

    rows, positions = np.nonzero(best_scores >= min_scores[:, None])
    return pa.record_batch(
        {
            "query": rows,
            "query_id": block.ids[rows],
            "vec_id": best_ids[rows, positions],
            "score": best_scores[rows, positions],
        }
    )
