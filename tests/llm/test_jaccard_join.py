"""Tests for the shingle-based Jaccard join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pricemill.llm.jaccard_join import JaccardJoin, Prefixes
from tests.llm import corpus
from tests.support import values


def brute_force_jaccard_join(rows, shingle_size, threshold):
    shingle_sets = []
    for _, text, *_ in rows:
        words = corpus.reference_tokenize(text)
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= Fraction(str(threshold)) * (
            len(a) + len(b) - len(a & b)
        ):
            degrees[i] += 1
            degrees[j] += 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = [
        min({rows[j][0] for j in members} - {None}, default=None)
        for members in components
    ]
    return corpus.sort_nulls_first(
        zip([row[0] for row in rows], map(len, shingle_sets), component_ids, degrees)
    )


def generate_near_duplicate_texts(seed):
    """Generate near-duplicate clusters by copying earlier texts with up to two word edits."""
    rng, texts = random.Random(seed), []
    for n_words, cluster_size in [
        (1, 4),
        (3, 6),
        (9, 10),
        (32, 25),
        (66, 90),
        (130, 20),
        (700, 8),
    ]:
        cluster = [corpus.words((seed + n_words) * 7, n_words, syllables="a b c")]
        while len(cluster) < cluster_size:
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 1)] = corpus.words(
                    rng.random(), rng.randint(0, 1)
                )
            cluster.append(variant)
        texts += [rng.choice([" ", "\n", "\t "]).join(words) for words in cluster]
    rng.shuffle(texts)
    return [
        (doc_id, text.upper() if doc_id % 3 else text)
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(5, 0.8, class_bounds=(3, 20), cell_tokens=1000, block_bytes=20_000),
    ],
    ids=["one cell", "many cells and blocks"],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = generate_near_duplicate_texts(1) + corpus.edge_case_rows()
    result = join.components(
        corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    )
    assert values(result) == brute_force_jaccard_join(
        rows, join.shingle_words, join.threshold
    )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = [" ".join(map(str, range(n_words))) for n_words in (10, 9, 11, 8)]
    result = JaccardJoin(1, 0.9).components(corpus.create_documents_df(spark, texts))
    assert values(result) == [(0, 10, 0, 2), (1, 9, 0, 1), (2, 11, 0, 1), (3, 8, 3, 0)]


def test_template_variants_link_directly_transitively_or_not_at_all(spark):
    def make_variants(prefix, n_words):
        base = " ".join(f"{prefix}{i}" for i in range(n_words))
        return [f"{base} own-{prefix}{i}" for i in range(3)], base

    (direct, _), (transitive, base), (unlinked, _) = (
        make_variants("a", 18),
        make_variants("b", 17),
        make_variants("c", 17),
    )
    rows = list(enumerate([*direct, *transitive, base, *unlinked]))
    result = JaccardJoin(1, 0.9).components(corpus.create_documents_df(spark, rows))
    assert values(result) == brute_force_jaccard_join(rows, 1, 0.9)
    assert values(result, "component_id") == [0, 0, 0, 3, 3, 3, 3, 7, 8, 9]


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text = corpus.generate_text(1, 200)
    rows = [
        (7, text),
        (5, text + " more"),
        (5, text + " more"),
        (None, text),
        (8, None),
        (9, ""),
    ]
    docs = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    deduplicated = JaccardJoin().drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [5, 8, 9]


def test_empty_input_returns_no_components(spark):
    assert values(JaccardJoin().components(corpus.create_documents_df(spark, []))) == []


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_sets_at_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    prefixes = Prefixes.of(threshold, (2, 3))
    for _ in range(1500):
        union_size = int(rng.integers(1, 90))
        n_unshared = union_size - prefixes.least_overlap(union_size)
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        counts = np.sort(rng.choice([2, 3, 4], union_size, p=rng.dirichlet([0.3] * 3)))
        # Put unshared tokens early in the sort order, the worst case for prefix filtering.
        unshared_indices = rng.permutation(min(union_size, 2 * n_unshared))[:n_unshared]
        missing_per_set = np.split(unshared_indices, [rng.integers(n_unshared + 1)])
        indices_per_set = [
            np.delete(np.arange(union_size), missing) for missing in missing_per_set
        ]
        small, large = (
            prefixes.signatures(tokens[indices], counts[indices], len(indices))
            for indices in sorted(indices_per_set, key=len)
        )
        assert set(small[0]) & {*large[0], *large[1]}


def test_single_shared_frequent_token_yields_no_candidate_pair():
    prefixes = Prefixes.of(0.8, (2,))
    counts = np.full(100, 1000)
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 100), np.uint64)
    right[0] = left[0]
    signatures = [
        sum(prefixes.signatures(tokens, counts, 100), []) for tokens in (left, right)
    ]
    assert not set(signatures[0]) & set(signatures[1])
