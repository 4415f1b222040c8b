"""Baseline unigram language model with add-one smoothing and exact word counts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from pricemill.llm.arrays import row_sums, hash_words
from pricemill.llm.documents import sanitized_text
from pricemill.llm.tally import BLOCK_BYTES, map_with_counts
from pricemill.operators.staging import materialize

_END_TOKEN = 0
_SUMS_SCHEMA = "n_tokens long, n_known long, log_counts double, vocabulary_share double"


def unigram_scores(
    docs: DataFrame,
    is_training: Column,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `extra_cols`, `n_tokens`, `n_known`, `train_tokens`, `base_score` per row.

    A text's tokens are its words, with A-Z lowercased and identified by 64-bit hashes, plus one end
    token. Null or empty text has only the end token. Given N training tokens and vocabulary size V,
    a token with training count c scores log10((c + 1) / (N + V + 1)). Duplicate rows are each
    counted, and rows where `is_training` is null are excluded from the counts.
    """
    counted = coalesce(is_training, lit(False)).alias("counted")
    texts = docs.select("doc_id", *extra_cols, counted, sanitized_text())
    passthrough_schema = texts.drop("text").schema

    def sum_counts(
        block: pa.Table, _: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        sums = {
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(counts > 0, offsets),
            "log_counts": row_sums(np.log10(counts + 1), offsets, float),
            # Each of a word's c occurrences contributes 1/c, so the training rows sum to V.
            "vocabulary_share": row_sums(1 / np.maximum(counts, 1), offsets, float),
        }
        return pa.table({name: block[name] for name in passthrough_schema.names} | sums)

    schema = StructType([*passthrough_schema, *StructType.fromDDL(_SUMS_SCHEMA)])
    sums = materialize(
        map_with_counts(texts, _tokenize, sum_counts, schema, block_bytes=block_bytes)
    )
    totals = (
        sums.where("counted").agg(F.sum("n_tokens"), F.sum("vocabulary_share")).first()
    )
    train_tokens, vocab_size = (round(total or 0) for total in totals)
    score = col("log_counts") - col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    scored = sums.withColumns(
        {"train_tokens": lit(train_tokens).cast("long"), "base_score": score}
    )
    return scored.drop("counted", "log_counts", "vocabulary_share")


def _tokenize(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = hash_words(texts)
    return np.insert(words, offsets[1:], _END_TOKEN), offsets + np.arange(len(offsets))
