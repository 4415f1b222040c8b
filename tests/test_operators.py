"""Compare operators with brute-force reference implementations on skewed data."""

import random
import statistics
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from pricemill.operators import graphs, keyed, staging
from pricemill.operators.bloom import bloom_prefilter
from pricemill.operators.linear import solve_symmetric
from pricemill.operators.medians import exact_medians
from pricemill.operators.ordered import (
    Sequences,
    max_before,
    min_after,
    with_row_number,
    sum_after,
    sum_before,
)
from pricemill.operators.pairwise import aggregate_pairs
from tests.support import get_executed_plan, get_physical_plan, settings, values


@pytest.fixture(scope="module")
def skewed():
    """Return (group, place, value) rows. About a third have a hot key and a third a null key."""
    rng = random.Random(2)
    return [
        (
            rng.choice(["hot", None, f"cold {rng.randrange(300)}"]),
            rng.randrange(-(2**63), 2**63),
            rng.randrange(50) if rng.random() < 0.02 else None,
        )
        for _ in range(3000)
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, "grp string, place bigint, value bigint")


def collect_groups(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def largest_partition_fraction(df):
    sizes = values(
        df.groupBy(spark_partition_id()).agg(F.count("n").alias("size")), "size"
    )
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive_in_key_order_with_nulls_first(spark, skewed):
    result = with_row_number(frame(spark, skewed), ["grp", "place"], "n", start=2**40)
    sorted_rows = sorted(skewed, key=lambda row: (row[0] or "", row[1]))
    assert values(result, "n", "place") == [
        (n, row[1]) for n, row in enumerate(sorted_rows, 2**40)
    ]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_row_number_handles_empty_and_small_inputs(spark, count):
    assert values(with_row_number(spark.range(count), ["id"], "n"), "n") == list(
        range(1, count + 1)
    )


def test_running_aggregates_span_partitions_of_skewed_groups(spark, skewed):
    position_col = expr("IF(value IS NULL, NULL, place)")
    result = Sequences.of(frame(spark, skewed), ["grp"], ["place"]).with_running(
        a=sum_before("value"),
        b=sum_after("value"),
        c=max_before(position_col),
        d=min_after(position_col),
    )
    expected = []
    for rows in collect_groups(skewed).values():
        for position, _ in rows:
            preceding = {p: v for p, v in rows if v is not None and p < position}
            following = {p: v for p, v in rows if v is not None and p > position}
            nearest = max(preceding, default=None), min(following, default=None)
            expected.append(
                (position, sum(preceding.values()), sum(following.values()), *nearest)
            )
    assert values(result.rows, "place", "a", "b", "c", "d") == sorted(expected)


def test_long_sequences_are_distributed_across_partitions(spark):
    df = spark.range(50_000).selectExpr("id", "id DIV 50000 AS grp")
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        running_df = (
            Sequences.of(df, ["grp"], ["id"]).with_running(n=max_before("id")).rows
        )
        assert largest_partition_fraction(running_df) < 0.1
        assert largest_partition_fraction(with_row_number(df, ["id"], "n")) < 0.1


def test_exact_medians(spark, skewed):
    rows = [
        (group, 0, position % 1000 if position % 7 else None)
        for group, position, _ in skewed
    ]
    values_by_group = collect_groups(
        (group, value) for group, _, value in rows if value is not None
    )
    expected = {
        group: statistics.median(v for (v,) in entries)
        for group, entries in values_by_group.items()
    }
    assert (
        dict(values(exact_medians(frame(spark, rows), ["grp"], "value", "median")))
        == expected
    )


def test_keyed_aggregations_and_lookups_are_null_safe(spark):
    df = frame(
        spark, [("a", 1, 5), ("a", 2, None), (None, 3, 7), (None, 4, 6), ("b", 5, 0)]
    )
    assert values(keyed.latest(df, ["grp"], ["place"]))[:2] == [
        (None, 4, 6),
        ("a", 2, None),
    ]
    assert values(keyed.earliest(df, ["grp"], ["place"]))[:2] == [
        (None, 3, 7),
        ("a", 1, 5),
    ]
    presence_df = keyed.keys_with_presence(
        df, df.where("place IN (1, 3)"), ["grp"], "found"
    )
    assert values(presence_df) == [(None, True), ("a", True), ("b", False)]
    assert values(keyed.with_group_size(df, "grp", "n"), "n") == [1, 2, 2, 2, 2]


def test_bloom_prefilter_is_null_safe(spark):
    df = frame(spark, [("a", 1, 0), (None, 2, 0), ("b", 3, 0)])
    assert values(bloom_prefilter(df, df.where("place < 3"), ["grp"]), "place") == [
        1,
        2,
    ]
    assert bloom_prefilter(df, df.limit(0), ["grp"]).isEmpty()


@pytest.mark.parametrize("max_blocks", [1 << 16, 1 << 15])
def test_bloom_prefilter_stays_selective_at_scale_with_or_without_broadcast(
    spark, max_blocks
):
    keys_df = spark.range(2_700_000)
    filtered_df = bloom_prefilter(
        spark.range(3_700_000), keys_df, ["id"], max_broadcast_blocks=max_blocks
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert ("Broadcast" in get_physical_plan(filtered_df)) == (
            max_blocks == 1 << 16
        )
        true_positives, false_positives = filtered_df.selectExpr(
            "count_if(id < 2700000)", "count_if(id >= 2700000)"
        ).first()
    assert true_positives == 2_700_000 and false_positives < 5_000


def test_lookup_join_allows_aqe_skew_join_against_aggregated_table(spark):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(100_000).groupBy(expr("id DIV 2 AS key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            keyed.lookup_join(skewed_df, lookup_df, ["key"])
        )


def test_connected_components_of_path_star_and_isolated_node(spark):
    rng = random.Random(3)
    path_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(300, leaf) for leaf in range(301, 900)]
    edges_df = spark.createDataFrame(
        [*path_edges, *star_edges, *star_edges, (900, 900)], "source int, target int"
    )
    components = collect_groups(
        values(graphs.connected_components(edges_df), "component", "node")
    )
    actual = sorted([node for (node,) in nodes] for nodes in components.values())
    assert actual == [list(range(300)), list(range(300, 900)), [900]]


def test_shortest_hops_matches_breadth_first_search(spark):
    rng = random.Random(4)
    edges = []
    for first_node in range(10_000, 13_000, 10):
        nodes = [0, *range(first_node, first_node + 10)]
        random_edges = [
            tuple(rng.choices(nodes, k=2)) for _ in range(rng.randint(8, 20))
        ]
        edges += random_edges + [edge[::-1] for edge in random_edges[:4]]
    edges += [
        *pairwise([1, *range(1000, 1600), 1200]),
        (1100, 1300),
        (None, 5),
        (1, None),
    ]
    bidirectional_path = [1599, *rng.sample(range(3000, 3400), 400)]
    edges += [*pairwise(bidirectional_path), *pairwise(reversed(bidirectional_path))]
    edges += [*pairwise([4000, 4001, 4002, 4000]), (4001, 1500)]

    expected, frontier, visited, hops = [], {0, 1}, {0, 1, None}, 0
    while frontier:
        hops += 1
        predecessors = collect_groups(
            (dst, src) for src, dst in edges if src in frontier and dst not in visited
        )
        expected += [
            (node, hops, *min(sources)) for node, sources in predecessors.items()
        ]
        frontier = set(predecessors)
        visited |= frontier

    start_nodes_df = spark.createDataFrame([(0,), (1,), (1,), (None,)], "node int")
    result = graphs.shortest_hops(
        spark.createDataFrame(edges, "source int, target int"), start_nodes_df
    )
    assert values(result) == sorted(expected)


def test_shortest_hops_on_ladder_graph_writes_frontiers_not_edges_per_hop(
    spark, monkeypatch
):
    depth = 50
    original_store = staging._stored
    writes = []

    def store_spy(df, directory):
        stored_df = original_store(df, directory)
        writes.append((stored_df.columns, stored_df.count()))
        return stored_df

    monkeypatch.setattr(staging, "_stored", store_spy)
    edges_df = spark.range(4 * depth).selectExpr(
        "id DIV 2 AS source", "id DIV 4 * 2 + 2 + id % 2 AS target"
    )
    result = graphs.shortest_hops(edges_df, spark.range(2).toDF("node"))
    assert values(result) == [
        (n, n // 2, n // 2 * 2 - 2) for n in range(2, 2 * depth + 2)
    ]
    assert sum("target" in columns for columns, _ in writes) == 2
    distance_row_counts = [
        count for columns, count in writes if columns == ["node", "hops"]
    ]
    assert distance_row_counts.count(2) == depth + 1
    assert sum(distance_row_counts) <= 2 * depth * depth.bit_length()


def test_aggregate_pairs_matches_brute_force(spark):
    rng = random.Random(5)
    members = [-(2**62), *range(12), 2**62]
    rows = [
        (str(group), member, rng.randrange(4))
        for group in range(200)
        for member in rng.sample(members, rng.randint(1, len(members)))
    ]
    expected = defaultdict(lambda: np.zeros(5))
    for entries in collect_groups(rows).values():
        for (a, value_a), (b, value_b) in combinations(sorted(entries), 2):
            expected[a, b] += [
                1,
                value_a < value_b,
                value_b < value_a,
                value_a - value_b,
                1 / len(entries),
            ]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        totals = values(aggregate_pairs(frame(spark, rows), ["grp"], "place", "value"))
    assert [row[:2] for row in totals] == sorted(expected)
    for a, b, *metrics in totals:
        assert np.allclose(np.array(metrics, dtype=float), expected[a, b])


def solve_dense_system(spark, matrix, target):
    """Solve a dense linear system, assigning descending, non-contiguous IDs to the unknowns."""
    matrix, ids = np.array(matrix, dtype=float), range(7 * len(target), 0, -7)
    equations = list(zip(ids, matrix.diagonal().tolist(), map(float, target)))
    off_diagonal = [
        (ids[a], ids[b], matrix.item(a, b))
        for a, b in zip(*np.triu(matrix, 1).nonzero())
    ]
    solution_df = solve_symmetric(
        spark.createDataFrame(equations, "id bigint, diagonal double, target double"),
        spark.createDataFrame(off_diagonal, "a bigint, b bigint, entry double"),
    )
    assert values(solution_df, "id") == sorted(ids)
    return [value for _, value in reversed(values(solution_df))]


def test_solver_matches_numpy(spark):
    matrix = [[4, -1, 0, -2], [-1, 3, -1, 0], [0, -1, 2, 0], [-2, 0, 0, 9]]
    target = [1, -2, 0.5, 0]
    assert solve_dense_system(spark, matrix, target) == pytest.approx(
        np.linalg.solve(matrix, target)
    )


def test_solver_converges_on_ill_conditioned_system(spark):
    rng = np.random.default_rng(0)
    weights = np.triu(rng.random((30, 30)) * 1e4, 1)
    weights[0] = 0
    weights += weights.T
    matrix = np.diag(1 + weights.sum(axis=0)) - weights
    target = rng.normal(size=30)
    assert solve_dense_system(spark, matrix, target) == pytest.approx(
        np.linalg.solve(matrix, target), rel=1e-8
    )


def test_solver_handles_empty_system_and_zero_target(spark):
    assert solve_dense_system(spark, np.eye(0), []) == []
    assert solve_dense_system(spark, [[2, 1], [1, 2]], [0, 0]) == [0, 0]


@pytest.mark.parametrize(("coupling", "target"), [(3, -1), (0.5, np.nan)])
def test_solver_raises_on_indefinite_matrix_or_nan_target(spark, coupling, target):
    with pytest.raises(ArithmeticError, match="positive definite"):
        solve_dense_system(spark, [[1, coupling], [coupling, 1]], [1, target])
