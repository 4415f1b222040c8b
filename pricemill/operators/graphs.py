"""Graph algorithms over an edge list with `source` and `target` columns.

Both algorithms contract long chains geometrically instead of traversing them edge by edge, and run
to convergence with no iteration limit. Each iteration is materialized to the shared directory and
released as soon as it is superseded. Neighbours are only ever aggregated, so a high-degree node is
not confined to a single task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, array_size, col, expr, when

from pricemill.operators.keyed import earliest, lookup_join, union_all
from pricemill.operators.staging import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with its `component`, identified by an arbitrary member.

    Edges are treated as undirected, and a self-loop only adds its node to the graph.

    Each iteration contracts every node into its minimum neighbour, until no edges remain. Odd
    iterations order the nodes by a reseeded hash, which leaves at most three quarters of them in
    expectation (Bögeholz, Brand and Todor, 2020). Even iterations use the natural node order, which
    contracts a star centred on its lowest node in one step.
    """
    symmetrize_expr = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    with ScratchSpace() as scratch:
        edges = scratch.materialize(edges.selectExpr(symmetrize_expr))
        mappings = []
        for seed in count():
            mappings.append(
                mapping := scratch.materialize(_min_neighbours(edges, seed))
            )
            contracted = (
                edges.join(mapping.toDF("source", "new_source"), "source")
                .join(mapping.toDF("target", "new_target"), "target")
                .selectExpr("new_source AS source", "new_target AS target")
            )
            edges = scratch.materialize(
                contracted.where("source <> target").distinct(), edges
            )
            if edges.isEmpty():
                break

        components = mappings.pop()
        for mapping in reversed(mappings):
            joined_df = mapping.join(
                components.toDF("component", "final"), "component", "left"
            )
            components = joined_df.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(components)


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` the minimum of itself and its neighbours as its `component`."""
    candidates = edges.selectExpr(
        "source AS node", "explode(array(source, target)) AS component"
    )
    min_expr = (
        f"min_by(component, xxhash64(component, {seed}))"
        if seed % 2
        else "min(component)"
    )
    return candidates.groupBy("node").agg(expr(min_expr).alias("component"))


def shortest_hops(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable over directed `edges` from any `node` in `start_nodes`.

    Start nodes are excluded. `hops` is the shortest distance from any start node, and `via` is the
    lowest predecessor on a shortest path.

    The edges are preprocessed once and never rewritten. Each iteration writes only its frontier:
    the nodes whose distance just decreased. A chain without branches, whether unidirectional or
    bidirectional, is traversed in a single iteration.
    """
    start_nodes = (
        start_nodes.where("node IS NOT NULL")
        .selectExpr("node", "0L AS hops")
        .distinct()
    )
    edges = edges.where("source <> target").select("source", "target").distinct()
    edges = lookup_join(
        edges, start_nodes.selectExpr("node AS target"), ["target"], "left_anti"
    )
    with ScratchSpace() as scratch:
        paths = _compress_chains(scratch.materialize(edges), scratch)
        frontier = scratch.materialize(start_nodes)
        visited = [frontier]
        for iteration in count(1):
            candidates = (
                _expand_frontier(paths, frontier)
                .groupBy("node")
                .agg(F.min("hops").alias("hops"))
            )
            frontier = scratch.materialize(
                _filter_shorter_paths(candidates, union_all(visited))
            )
            if frontier.isEmpty():
                break
            # Binary-counter compaction keeps O(log n) tables and rewrites each node O(log n) times.
            if (num_to_compact := (iteration & -iteration).bit_length()) > 1:
                to_compact, visited = (
                    visited[-num_to_compact:],
                    visited[:-num_to_compact],
                )
                visited.append(
                    scratch.materialize(union_all(to_compact).hint("rebalance"))
                )
                scratch.release(*to_compact)
            visited.append(frontier)
        shortest = earliest(
            _expand_frontier(paths, union_all(visited)), ["node"], ["hops", "via"]
        )
        return materialize(shortest.selectExpr("node", "int(hops) AS hops", "via"))


def _expand_frontier(paths: DataFrame, frontier: DataFrame) -> DataFrame:
    joined_df = paths.join(frontier.withColumnRenamed("node", "origin"), "origin")
    return joined_df.selectExpr(
        "target AS node", "hops + length AS hops", "source AS via"
    )


def _filter_shorter_paths(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    is_not_shorter = expr("node = known_node AND hops >= known_hops")
    return candidates.join(
        visited.toDF("known_node", "known_hops"), is_not_shorter, "left_anti"
    )


def _compress_chains(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add the `origin` and `length` of the chain that every shortest path follows to each edge.

    A shortest path never backtracks, so an edge whose source has exactly one predecessor other than
    its target can be extended backwards through that predecessor. Each iteration doubles these
    extensions (pointer jumping). A chain longer than the edge count is a cycle with no entry point.
    """
    max_iterations = edges.count().bit_length()
    paths = scratch.materialize(_with_unique_predecessor(edges), replacing=edges)
    for _ in range(max_iterations):
        if paths.where("before IS NOT NULL").isEmpty():
            break
        paths = scratch.materialize(_extend_paths(paths), replacing=paths)
    return paths


def _with_unique_predecessor(edges: DataFrame) -> DataFrame:
    """Convert each edge to a path of length 1, with its unique predecessor (if any) in `before`."""
    in_neighbours = edges.groupBy(col("target").alias("source")).agg(
        expr("IF(count(*) <= 2, array(min(source), max(source)), NULL) AS ways_in")
    )
    predecessors = array_except("ways_in", array("target"))
    unique_predecessor = when(array_size(predecessors) == 1, predecessors[0])
    return (
        lookup_join(edges, in_neighbours, ["source"])
        .withColumn("before", unique_predecessor)
        .selectExpr("source", "target", "source AS origin", "1L AS length", "before")
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    prefixes = paths.selectExpr(
        "source AS before",
        "target AS origin",
        "struct(origin, length, before) AS earlier",
    )
    return lookup_join(paths, prefixes, ["before", "origin"]).selectExpr(
        "source",
        "target",
        "coalesce(earlier.origin, origin) AS origin",
        "length + zeroifnull(earlier.length) AS length",
        "earlier.before",
    )
