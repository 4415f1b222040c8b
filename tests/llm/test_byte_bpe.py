"""Tests for encoder parity with `tiktoken` and round-trip decoding."""

import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from pricemill.llm.bulk_encoding import encode_in_bulk
from pricemill.llm.byte_bpe import (
    Encoder,
    decode_ids,
    encode_texts,
    merge_by_heap,
    merge_by_scan,
)
from pricemill.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm import corpus
from tests.support import read_landed_records, values

TEXT_FRAGMENTS = [
    "'",
    "re",
    "s",
    "ll",
    " ",
    "  ",
    "\n",
    " ",
    "the",
    "é",
    "漢",
    "🙂",
    "12",
    "!",
    "\x1c",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def generate_edge_case_texts(count):
    rng = random.Random(4)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(120))) for _ in range(count)
    ]


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(1, 0), (7, 3), (40, 16)])
def test_chunked_encoding_matches_tiktoken(
    spark, vocabulary, library_ids, chunk_chars, overlap_chars
):
    texts = [
        *generate_edge_case_texts(60),
        "a" * 300 + " b",
        " " * 300 + "x",
        "'s" * 99,
        "<|endoftext|>",
    ]
    docs_df = corpus.create_documents_df(spark, texts)
    encoded_df = encode_texts(
        docs_df, vocabulary, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    assert values(encoded_df, "doc_id", "ids") == list(
        enumerate(map(library_ids, texts))
    )


def test_multi_chunk_sample_documents_match_tiktoken(
    vocabulary, library_ids, sample_dir
):
    encoder = Encoder(vocabulary)
    texts = [row["text"] for row in read_landed_records(sample_dir, "documents")]
    assert sum(len(list(encoder.chunks(text))) > 1 for text in texts) > 0.75 * len(
        texts
    )
    assert list(map(encoder.text_ids, texts)) == list(map(library_ids, texts))


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    rows = [*corpus.edge_case_rows(), (1, "ab" * 40_000)]
    docs_df = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    expected = [
        (doc_id, library_ids(text), len(library_ids(text)) // 4, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    encoded_df = encode_texts(docs_df, vocabulary, round_trip=True)
    assert values(
        encoded_df, "doc_id", "ids", "n_tokens", "decoded"
    ) == corpus.sort_nulls_first(expected)


def test_assigned_unicode_characters_match_tiktoken(vocabulary, library_ids):
    characters = [
        c
        for c in map(chr, range(0x1F000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    text = "".join(f"{character}'s" for character in characters) + "  \x1c  \x85  ᠎"
    assert Encoder(vocabulary).text_ids(text) == library_ids(text)


def test_bulk_encoding_matches_tiktoken(vocabulary, library_ids):
    texts = [*generate_edge_case_texts(500), "", "! !", "!! ! !! ", " !"]
    assert encode_in_bulk(pa.array(texts), vocabulary).to_pylist() == list(
        map(library_ids, texts)
    )


def test_heap_merge_matches_scan_merge(vocabulary):
    for data in map(str.encode, [*generate_edge_case_texts(200), "a" * 37]):
        assert merge_by_heap(data, vocabulary.ranks) == merge_by_scan(
            data, vocabulary.ranks
        )


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, vocabulary):
    ids = np.array([vocabulary.ranks[b"\xc3"], 2**32 - 1], "<u4").tobytes()
    df = corpus.table(spark, [(None,), (ids,)], "ids binary")
    assert values(df.select(decode_ids("ids", vocabulary))) == [(b"",), (b"\xc3",)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert values(encode_texts(corpus.create_documents_df(spark, []), vocabulary)) == []
