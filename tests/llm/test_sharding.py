"""Tests for hash sharding against a recursive bucket-splitting reference."""

import re

import pytest

from pricemill.llm.sharding import HASH_BITS, assign_shards, write_shards
from tests.llm import corpus
from tests.support import get_physical_plan, values


def split(rows, max_bytes, depth=0):
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len(rows) == 1:
        return [
            (hash_path, size, hash_path >> HASH_BITS - depth, depth, total_bytes)
            for hash_path, size in rows
        ]
    child_buckets = [
        [row for row in rows if row[0] >> HASH_BITS - depth - 1 & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        assignment
        for bucket in child_buckets
        for assignment in split(bucket, max_bytes, depth + 1)
    ]


@pytest.mark.parametrize("limit", [700, 20_000, 10**9])
def test_only_oversized_buckets_are_split(spark, limit):
    rows = [
        (n, corpus.generate_text(n if n % 3 else 0)) for n in range(400)
    ] + corpus.edge_case_rows()
    docs = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    assigned = assign_shards(docs, limit)
    assert values(assigned, "doc_id", "text") == values(docs, "doc_id", "text")
    hashed_rows = values(assigned, "hash_path", "text")
    sizes = [(hash_path, len((text or "").encode())) for hash_path, text in hashed_rows]
    result = assigned.select(
        "hash_path", "n_bytes", "shard_id", "shard_depth", "shard_bytes"
    )
    assert values(result) == sorted(split(sizes, limit))
    assert assigned.columns[:-5] == docs.columns
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(assigned))


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    texts = [corpus.generate_text(n) for n in range(200)]
    before, after = (
        values(
            assign_shards(corpus.create_documents_df(spark, snapshot), 9_000),
            "doc_id",
            "shard_id",
        )
        for snapshot in (texts[:60], texts)
    )
    assert before != after[:60]
    assert all(
        bin(new).startswith(bin(old)) for (_, old), (_, new) in zip(before, after)
    )


def test_duplicate_rows_are_split_across_shards_to_meet_size_limit(spark):
    rows = [(n, corpus.generate_text(n)) for n in range(200)] + [
        (7, corpus.generate_text(7))
    ] * 100
    docs = corpus.create_documents_df(spark, rows)
    assigned = assign_shards(docs, 5_000)
    assert values(assigned, *docs.columns) == values(docs)
    assert (
        max(size for _, size in values(assigned.groupBy("shard_id").sum("n_bytes")))
        <= 5_000
    )


def test_bucket_at_size_limit_is_not_split(spark):
    docs = corpus.create_documents_df(spark, ["é" * 3, "abcd"])
    assert values(assign_shards(docs, 10), "shard_bytes") == [10, 10]
    assert values(assign_shards(docs, 9), "shard_bytes") == [4, 6]


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs = corpus.create_documents_df(
        spark, [corpus.generate_text(n) for n in range(100)]
    )
    written = write_shards(docs, str(tmp_path / "shards"), 10_000)
    assert values(written, *docs.columns) == values(docs)
    shard_sizes = values(written.groupBy("shard_id").sum("n_bytes"))
    assert max(size for _, size in shard_sizes) <= 10_000
    assert (
        len(list(tmp_path.glob("shards/shard_id=*/*.parquet"))) == len(shard_sizes) > 5
    )


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        values(
            write_shards(
                corpus.create_documents_df(spark, []), str(tmp_path / "shards")
            )
        )
        == []
    )
