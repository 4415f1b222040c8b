"""Tests for the queries on the sample tables, using reference SQL and held-out rows."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import avg, expr
from tokenizers import Tokenizer

from pricemill import crosscheck
from pricemill.llm import queries
from pricemill.llm.vocabulary import Vocabulary, tokenizer_file
from tests.support import (
    assert_same_records,
    read_landed_records,
    records,
    query_records,
    values,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, "near_duplicate_components"),
        (queries.nearest_embeddings, "nearest_embeddings"),
        (queries.quality_verdicts, "quality_counts"),
        (queries.language_model_scores, "unigram_scores"),
    ],
)
def test_query_matches_reference_sql_on_shared_columns(
    spark, sample_dir, query, statement
):
    conn = duckdb.connect()
    for name in ("documents", "embeddings"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{Path(sample_dir) / name}.parquet'")
    expected = query_records(conn, crosscheck.load_sql(statement))
    assert_same_records(
        records(query(spark, sample_dir).select(*expected[0])), expected
    )


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def test_language_id_is_accurate_on_held_out_rows(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions = queries.predicted_languages(spark, sample_dir).join(docs, "doc_id")
    assert fraction_matching(predictions.where("held_out"), "lang_pred = lang") >= 0.98


def test_held_out_toxicity_accuracy_beats_all_negative_baseline(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, sample_dir)
        .join(labels, "doc_id")
        .where("held_out")
    )
    assert fraction_matching(predictions, "predicted = toxic") > fraction_matching(
        predictions, "toxic = 0"
    )


def test_quality_verdicts_match_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    result = queries.quality_verdicts(spark, sample_dir).join(labels, "doc_id")
    assert (
        fraction_matching(result.where("NOT base_failed"), "kept = (quality = 1)")
        >= 0.98
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_landed_records(sample_dir, "documents")
    }


def test_token_digests_match_hashes_of_tiktoken_ids_and_source_text(
    spark, sample_dir, texts
):
    vocabulary = Vocabulary.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

    def compute_digests(text):
        token_ids = np.array(encoding.encode_ordinary(text), "<u4")
        return len(token_ids), *(
            hashlib.sha256(data).hexdigest() for data in (token_ids, text.encode())
        )

    expected = sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in texts.items()
    )
    assert values(queries.token_digests(spark, sample_dir)) == expected


def test_packed_piece_checksums_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    layout = queries.packing_layout(spark, sample_dir)
    pieces = values(layout, "doc_id", "start", "length", "ids_crc32")
    assert sum(length for _, _, length, _ in pieces) == sum(
        map(len, token_ids.values())
    )
    for doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])


def test_shard_manifest_matches_written_shards(spark, sample_dir, texts, tmp_path):
    manifest = values(
        queries.shard_manifest(spark, sample_dir, tmp_path), "doc_id", "shard_id"
    )
    assert [doc_id for doc_id, _ in manifest] == sorted(texts)
    assert (
        values(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard_id")
        == manifest
    )
