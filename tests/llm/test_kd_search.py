"""Tests for the k-d tree top-k search against a brute-force reference."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import PySparkException

from pricemill.llm import kd_search
from pricemill.llm.kd_search import Tree, quantize_embeddings, top_inner_products
from tests.llm import corpus
from tests.support import get_physical_plan, values

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in (row for row in vectors if row[0] % 10 == 0):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def run_top_k_search(spark, rows, **kwargs):
    vectors = quantize_embeddings(
        corpus.with_clashing_columns(corpus.table(spark, rows, SCHEMA))
    )
    return values(
        top_inner_products(vectors.where("vec_id % 10 = 0"), vectors, 5, **kwargs)
    )


@pytest.mark.parametrize(
    ("dimensions", "levels"), [(2, 3), (24, 400)], ids=["ties", "distinct"]
)
def test_sharded_block_search_matches_brute_force(spark, dimensions, levels):
    points = np.random.default_rng(1).integers(-levels, levels, (500, dimensions)) / 512
    rows = list(enumerate(points.tolist(), -100))
    with patch.object(kd_search, "_search", wraps=kd_search._search) as search_spy:
        assert run_top_k_search(
            spark, rows, shard_rows=90, block_rows=20, leaf_rows=4
        ) == brute_force_top_k(rows, 5)
    plans = [get_physical_plan(call.args[0]) for call in search_spy.mock_calls]
    assert len(plans) == 2 * 3
    assert not any("Exchange" in plan or "Arrow" in plan for plan in plans)


def test_handles_heavily_duplicated_row(spark):
    points = np.random.default_rng(3).integers(-50, 50, (200, 4)) / 256
    rows = [*enumerate(points.tolist()), *[(7, [0.25] * 4)] * 100]
    assert run_top_k_search(
        spark, rows, shard_rows=40, leaf_rows=4
    ) == brute_force_top_k(rows, 5)


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    large = 2.0**21 + 1
    valid_rows = [
        (0, [large, 1.0]),
        (1, [large, 1 / 256]),
        (2, [-1.0]),
        (2, [-1.0]),
        (10, []),
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    rows = [*valid_rows, (None, [1.0]), *zip(range(20, 80, 10), invalid_vectors)]
    assert run_top_k_search(spark, rows, shard_rows=2) == brute_force_top_k(
        valid_rows, 5
    )


def test_large_components_raise_only_when_result_overflows_int64(spark):
    points = np.random.default_rng(4).integers(1, 400, (60, 64)) / 512
    points[[50, 3], 7] = 1e6
    rows = [*enumerate(points.tolist()), (61, [-(2.0**100)])]
    assert run_top_k_search(
        spark, rows, shard_rows=25, leaf_rows=4
    ) == brute_force_top_k(rows, 5)
    for sign in (1, -1):
        with pytest.raises(PySparkException, match="does not fit 64 bits"):
            run_top_k_search(spark, [(0, [1.0]), (1, [sign * 1e30])])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_top_k_search(spark, rows) == []


def test_score_lower_bound_prunes_most_leaves_in_low_dimensions():
    points = np.random.default_rng(2).integers(-1000, 1000, (4096, 3))
    query = np.array([[3, -2, 1]])
    fifth_best_score = np.sort(points @ query[0])[-5:-4]
    leaves = list(
        Tree.of(np.arange(4096), points, 16).promising_leaves(query, fifth_best_score)
    )
    assert 0 < len(leaves) < 16
