"""Assign node ids in a trie that is too large for a single task.

The words are range-partitioned and sorted, and each task traverses its partition with only the path
to the current word in memory. Any nodes a partition shares with earlier partitions lie on the path
to its first word. These are remapped to their earlier ids, which requires only the first and last
word of each partition.
"""

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from pricemill.functions.binding import with_pushdown_barrier
from pricemill.operators.staging import ScratchSpace

ROOT = 0

# A node id is its partition id, followed by this many bits for its position in the partition.
_POSITION_BITS = 40
_PATH_TYPE = pa.list_(pa.int64())


def trie_paths(words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each `word` with the `nodes` of all its prefixes. Words must be unique and non-empty.

    Each path starts at the root. Two nodes have the same id if and only if their prefixes are
    equal, and terminal node ids increase in word sort order.
    """
    sorted_words = (
        words.select("word").repartitionByRange("word").sortWithinPartitions("word")
    )
    local_paths = scratch.materialize(
        sorted_words.withColumn("piece", spark_partition_id()).mapInArrow(
            _build_local_paths,
            "word string, piece int, nodes array<long>, is_end boolean",
        )
    )
    inherited = broadcast(_inherited_paths(local_paths.where("is_end")))
    # On the path to a partition's first word, a node's position equals its depth.
    position = f"node & {(1 << _POSITION_BITS) - 1}"
    node_id = f"IF({position} < size(inherited), inherited[int({position})], node)"
    joined = local_paths.where("NOT is_end").join(inherited, "piece")
    return joined.select(
        "word",
        with_pushdown_barrier(expr(f"transform(nodes, node -> {node_id})")).alias(
            "nodes"
        ),
    )


def _build_local_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partition-local trie paths, then repeat the first and last rows with `is_end` set."""
    previous, path, n_nodes, boundaries = "", [ROOT], 0, []
    for batch in filter(len, batches):
        paths = []
        base = (batch["piece"][0].as_py() << _POSITION_BITS) + 1
        for word in batch["word"].to_pylist():
            n_shared = len(commonprefix((previous, word)))
            new_ids = range(base + n_nodes, base + n_nodes + len(word) - n_shared)
            previous = word
            path = [*path[: n_shared + 1], *new_ids]
            n_nodes = n_nodes + len(new_ids)
            paths.append(path)
        rows = batch.append_column("nodes", pa.array(paths, _PATH_TYPE))
        boundaries = [
            boundaries[0] if boundaries else rows.slice(0, 1),
            rows.slice(len(rows) - 1),
        ]
        yield rows.append_column("is_end", pa.repeat(False, len(rows)))
    yield from (row.append_column("is_end", pa.array([True])) for row in boundaries)


def _inherited_paths(boundaries: DataFrame) -> DataFrame:
    """Return, per `piece`, the prefix of its first word's path assigned by earlier partitions."""
    rows = sorted(boundaries.select("piece", "word", "nodes").collect())
    inherited, previous, path = {}, "", [ROOT]
    for first, last in zip(rows[::2], rows[1::2], strict=True):
        prefix = inherited[first.piece] = path[
            : len(commonprefix((previous, first.word))) + 1
        ]
        n_shared = min(len(prefix), len(commonprefix((first.word, last.word))) + 1)
        previous = last.word
        path = prefix[:n_shared] + last.nodes[n_shared:]
    partitions = pa.array(list(inherited), pa.int32())
    paths = pa.array(inherited.values(), _PATH_TYPE)
    return boundaries.sparkSession.createDataFrame(
        pa.table({"piece": partitions, "inherited": paths})
    )
