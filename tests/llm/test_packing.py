"""Tests for sequence packing: round trips against `tokenizers`, and a naive greedy reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricemill.llm.packing import (
    assemble_sequences,
    pack_balanced,
    pack_documents,
    piece_cost,
)
from pricemill.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm import corpus
from tests.support import records, values

END, PAD = 1, 7


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tokenizer_json(tokenizer_file("byte_bpe_50k.json"))


def test_packs_every_token_exactly_once_and_fills_sequences(spark, vocabulary):
    rows = [
        (n, corpus.generate_text(n, 3 * n)) for n in range(120)
    ] + corpus.edge_case_rows()
    rows.append((999, "It's  <|endoftext|> we'll\r\n\n  go 12,345"))
    docs = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    pieces = records(pack_documents(docs, vocabulary, END, 512, group_bytes=100_000))

    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        expected += [
            (doc_id, len(token_ids), pos, token_id)
            for pos, token_id in enumerate(token_ids)
        ]
    actual, sequence_lengths = [], defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        token_ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(token_ids) == piece["length"] > 0
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += len(token_ids)
        actual += [
            (piece["doc_id"], piece["doc_tokens"], *indexed_token)
            for indexed_token in enumerate(token_ids, piece["start"])
        ]
    assert corpus.sort_nulls_first(actual) == corpus.sort_nulls_first(expected)
    assert max(sequence_lengths.values()) == 512
    assert len(expected) > 0.99 * 512 * len(sequence_lengths)


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    lengths = [int(random.Random(n).lognormvariate(3, 1)) + 1 for n in range(300)]
    n_sequences = -(-sum(lengths) // 128)
    used_tokens = [0] * n_sequences
    costs = [0.0] * n_sequences
    prev_remaining = max(lengths)
    for piece in pack_balanced(lengths, 128, 0.01):
        remaining = lengths[piece.document] - piece.start
        assert remaining <= prev_remaining
        if candidates := [
            s for s in range(n_sequences) if used_tokens[s] + remaining <= 128
        ]:
            assert (piece.length, piece.sequence) == (
                remaining,
                min(candidates, key=costs.__getitem__),
            )
        else:
            assert (
                piece.length
                == 128 - min(used_tokens)
                == 128 - used_tokens[piece.sequence]
            )
        used_tokens[piece.sequence] += piece.length
        costs[piece.sequence] += piece_cost(piece.length, 0.01)
        prev_remaining = remaining
    assert sum(used_tokens) == sum(lengths)


def test_attention_weight_makes_long_piece_costlier_than_more_tokens_in_short_pieces():
    def get_last_piece_sequence(attention_weight):
        return list(pack_balanced([7, 4, 4, 1], 10, attention_weight))[-1].sequence

    assert (get_last_piece_sequence(0.0), get_last_piece_sequence(1.0)) == (0, 1)


@pytest.mark.parametrize(("texts", "padding"), [(3, 5), (4, 0)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, texts, padding
):
    pieces = pack_documents(
        corpus.create_documents_df(spark, [""] * texts), vocabulary, END, 8
    )
    [(token_bytes, lengths)] = values(
        assemble_sequences(pieces, PAD, 8), "ids", "lengths"
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [END] * texts + [PAD] * padding
    assert lengths == [1] * texts
    assert values(pieces, "offset", "doc_id") == [(n, n) for n in range(texts)]


def test_packs_very_long_whitespace_run(spark, vocabulary):
    pieces = pack_documents(
        corpus.create_documents_df(spark, [" " * 1_100_000 + "x"]), vocabulary, END
    )
    assert sum(values(pieces, "length")) == 1_100_001


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert (
        values(pack_documents(corpus.create_documents_df(spark, []), vocabulary, END))
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_json(tokenizer_file("word_bpe_49k.json"))
