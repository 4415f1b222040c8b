"""Tests for assigning documents to blocks of bounded size."""

from collections import Counter

import pytest

from pricemill.llm.documents import assign_blocks, sanitized_text
from tests.llm import corpus
from tests.support import values

ROWS = [(n, corpus.generate_text(n)) for n in range(600)]


def assign_doc_blocks(docs_df):
    blocks_df, _ = assign_blocks(
        docs_df.select("doc_id", sanitized_text()), block_bytes=16_000
    )
    return blocks_df.select("doc_id", "text", "block")


@pytest.mark.parametrize(
    "hot", [(5, corpus.generate_text(5)), (None, "")], ids=["text", "empty"]
)
def test_blocks_stay_balanced_with_heavily_duplicated_row(spark, hot):
    rows = ROWS + [hot] * 300
    blocks_df = assign_doc_blocks(corpus.create_documents_df(spark, rows))
    assignments = values(blocks_df)
    assert [row[:2] for row in assignments] == corpus.sort_nulls_first(rows)
    block_sizes = Counter(block for *_, block in assignments)
    assert max(block_sizes.values()) < 2 * len(rows) / len(block_sizes)
    assert values(blocks_df.repartition(5)) == assignments


def test_block_assignment_is_independent_of_input_partitioning(spark):
    docs_df = corpus.create_documents_df(spark, ROWS + corpus.edge_case_rows())
    assert values(assign_doc_blocks(docs_df)) == values(
        assign_doc_blocks(docs_df.repartition(7))
    )


def test_empty_input_produces_one_empty_block(spark):
    blocks_df, num_blocks = assign_blocks(
        corpus.create_documents_df(spark, []), block_bytes=16_000
    )
    assert (values(blocks_df), num_blocks) == ([], 1)
