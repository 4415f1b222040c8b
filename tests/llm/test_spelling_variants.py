"""Tests for spelling variant grouping against a brute-force reference, using synthetic words."""

import random
from collections import Counter

import pytest

from pricemill.llm.spelling_variants import group_spellings, word_occurrences
from pricemill.llm.trie_nodes import trie_paths
from pricemill.operators.staging import ScratchSpace
from tests.llm import corpus
from tests.support import settings, values


@pytest.fixture
def in_many_pieces(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def create_words_df(spark, words):
    return corpus.table(spark, [(word,) for word in words], "word string")


def is_one_deletion_apart(word, other):
    if len(word) == len(other):
        return sum(map(str.__ne__, word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def brute_force_variants(counts, ratio):
    neighbours = {
        word: [other for other in counts if is_one_deletion_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if counts[parent] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def random_words(seed, count, stem=""):
    rng = random.Random(seed)
    return {
        stem + "".join(rng.choices("aé🙂\uffee", k=rng.randint(1, 6)))
        for _ in range(count)
    }


@pytest.mark.parametrize("stem", ["", "sharedbyallpieces"])
def test_trie_node_ids_map_one_to_one_to_prefixes(spark, in_many_pieces, stem):
    words = random_words(1, 1500, stem)
    with ScratchSpace() as scratch:
        paths = values(trie_paths(create_words_df(spark, words), scratch))
    assert [word for word, _ in paths] == sorted(words)
    assert all(len(nodes) == len(word) + 1 for word, nodes in paths)
    prefix_node_pairs = {
        (word[:depth], node)
        for word, nodes in paths
        for depth, node in enumerate(nodes)
    }
    prefixes, node_ids = map(set, zip(*prefix_node_pairs, strict=True))
    assert len(prefix_node_pairs) == len(prefixes) == len(node_ids)
    terminal_ids = [nodes[-1] for _, nodes in paths]
    assert terminal_ids == sorted(terminal_ids)
    assert terminal_ids[-1] > len(node_ids), "all words were in one piece"


def test_spelling_groups_match_brute_force(spark, in_many_pieces):
    rng = random.Random(2)
    words = sorted(random_words(3, 900))
    counts = Counter({word: 2 ** rng.randrange(8 - len(word)) for word in words})
    result = group_spellings(create_words_df(spark, counts.elements()), 1, 1, ratio=2)
    assert values(result) == brute_force_variants(counts, ratio=2)


def test_handles_thresholds_ties_repeated_letters_and_transitive_variants(spark):
    counts = {
        "kitten": 125,
        "mitten": 125,
        "bitten": 25,
        "bittten": 5,
        "bitter": 4,
        "itten": 900,
    }
    assert values(
        group_spellings(create_words_df(spark, [None, *Counter(counts).elements()]))
    ) == [
        ("bitten", "kitten", "kitten", 25, 3, 125),
        ("bittten", "bitten", "kitten", 5, 1, 25),
        ("kitten", None, "kitten", 125, 2, None),
        ("mitten", None, "mitten", 125, 2, None),
    ]


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = corpus.create_documents_df(
        spark, ["ÄRGERLICH, short-LETTERS9×÷abcdĀefghij", None, ""]
    )
    assert values(word_occurrences(docs), "word") == [
        "efghij",
        "letters",
        "Ärgerlich",
        "×÷abcd",
    ]


def test_handles_edge_case_rows_very_long_words_and_column_name_collisions(spark):
    long_word = "ab" * 20_000
    rows = [*corpus.edge_case_rows(), *[(1, f"{long_word} " * 5 + long_word[1:])] * 5]
    words = word_occurrences(
        corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    )
    result = group_spellings(corpus.with_clashing_columns(words))
    assert values(result.where("length(word) > 8")) == [
        (long_word, None, long_word, 25, 1, None),
        (long_word[1:], long_word, long_word, 5, 1, 25),
    ]


def test_empty_input_returns_no_groups_and_ratio_must_exceed_one(spark):
    words = word_occurrences(corpus.create_documents_df(spark, []))
    assert values(group_spellings(words)) == []
    with pytest.raises(ValueError, match="more frequent"):
        group_spellings(words, ratio=1)
