"""Tests for toxicity scoring on held-out texts. All texts and insults are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pricemill.llm import toxicity
from pricemill.llm.toxicity import fit_toxicity
from pricemill.llm.toxicity_features import (
    FEATURES,
    LOOKALIKES,
    SECOND_PERSON,
    Lexicon,
    Words,
    text_features,
)
from tests.llm import corpus
from tests.support import values

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                corpus.generate_toxic_text(n)
                if n % 6 == 0
                else corpus.generate_text(n, 60 + n % 200)
            ),
        )
        for n in range(480)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(480)]
    labels += [(0, 0), (1, None), (None, 1), (901, 0), (905, 0), (12_345, 1)]
    docs_df = corpus.with_clashing_columns(
        corpus.create_documents_df(spark, rows + corpus.edge_case_rows())
    )
    return fit_toxicity(
        docs_df, corpus.table(spark, labels, LABEL_SCHEMA), max_training_rows=400
    )


def test_classifies_held_out_texts_including_obfuscated_insults(spark, model):
    clean = [
        corpus.generate_text(n, random.Random(n).randrange(20, 900))
        for n in range(1000, 1100)
    ]
    toxic = [corpus.generate_toxic_text(n) for n in range(1100, 1130)]
    obfuscated = [
        text.replace("zorgblat", "Z0RGBL@T").replace("quex", "quuuex") for text in toxic
    ]
    predictions = values(
        model.score(corpus.create_documents_df(spark, clean + toxic + obfuscated)),
        "doc_id",
        "predicted",
    )
    assert [predicted for _, predicted in predictions] == [0] * 100 + [1] * 60


def test_edge_case_rows_score_low_and_are_not_dropped(spark, model):
    rows = [*corpus.edge_case_rows(), (1, corpus.generate_toxic_text("unseen"))]
    docs_df = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    predictions = values(model.score(docs_df), "score", "predicted")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in predictions
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "text") == corpus.sort_nulls_first(
        row[:2] for row in rows[:-1]
    )
    assert values(model.score(docs_df.limit(0))) == []


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [
        ([], [], 0.25),
        (["a", "b"], [(0, 0), (1, 0)], 0.125),
        (["a", "b"], [(0, 1), (1, 1)], 0.625),
    ],
)
def test_empty_or_single_class_training_set_gives_constant_score(
    spark, texts, labels, score
):
    fitted_model = fit_toxicity(
        corpus.create_documents_df(spark, texts),
        corpus.table(spark, labels, LABEL_SCHEMA),
    )
    assert (
        values(
            fitted_model.score(corpus.create_documents_df(spark, ["x", None])), "score"
        )
        == [score] * 2
    )


def test_features_are_computed_per_text():
    lexicon = Lexicon(Words.of(pa.array(["zorg"])).whole, np.array([[1.0]]))
    texts = ["You Z0RG!!", "you a b c d zooorg", "you", "zorg", ""]
    rows = text_features(pa.array(texts), pa.array([0] * 5), lexicon).to_pylist()
    uppercase, distant, _, next_text, empty = (dict(zip(FEATURES, row)) for row in rows)
    assert uppercase["word_density"] == uppercase["second_person_rate"] == 0.5
    assert uppercase["second_person_proximity"] == 1
    rates = [
        uppercase[f"{feature}_rate"]
        for feature in ("capital", "exclamation", "lookalike")
    ]
    assert rates == [4 / 11, 2 / 11, 1 / 11]
    assert distant["strongest_term"] == 1 and distant["stretching_rate"] > 0
    assert (
        distant["second_person_proximity"] == next_text["second_person_proximity"] == 0
    )
    assert not any(empty.values())


def reference_features(text, term_weights):
    """Compute the expected features of an ASCII text for a whole-word lexicon."""
    normalized = text.lower().translate(str.maketrans(LOOKALIKES))
    words = [
        re.sub(r"(.)\1+", r"\1", word) for word in re.findall("[a-z0-9]+", normalized)
    ]
    weights = [term_weights.get(word, 0) for word in words]
    is_second_person = [word in SECOND_PERSON.split() for word in words]

    def window_sum(series, center, radius):
        return sum(series[max(center - radius, 0) : center + radius + 1])

    squared_weights = [round(100 * weight**2) / 100 for weight in weights]
    match_indices = np.flatnonzero(weights)
    word_count = max(len(words), 1)
    length = len(text) + 1
    return {
        "word_density": sum(weights) / word_count,
        "stem_density": 0,
        "lexicon_density": sum(weight**2 for weight in weights) / word_count,
        "strong_density": sum(weight >= 0.7 for weight in weights) / word_count,
        "lexicon_peak": max(
            (window_sum(squared_weights, i, 50) for i in match_indices), default=0
        ),
        "strongest_term": max(weights, default=0),
        "second_person_rate": sum(is_second_person) / word_count,
        "second_person_proximity": max(
            [
                0,
                *(
                    weights[i]
                    for i in match_indices
                    if window_sum(is_second_person, i, 3)
                ),
            ]
        ),
        "capital_rate": sum(map(str.isupper, text)) / length,
        "exclamation_rate": len(re.findall("[!?]", text)) / length,
        "punctuation_rate": len(re.findall("[-.,]", text)) / length,
        "lookalike_rate": len(re.findall(r"(?i)(?<=[a-z])[^a-z\s](?=[a-z])", text))
        / length,
        "stretching_rate": len(re.findall(r"(?=([a-z])\1\1)", normalized)) / length,
    }


def test_features_match_reference_implementation():
    rng = random.Random(3)
    term_weights = {"zorg": 0.9, "blat": 0.4}
    tokens = (
        "zorg Z0RG blaaat bl@t you YOUR plain-word x2y 99 ! ?! . ,".split()
        + ["other"] * 30
    )
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(300))) for _ in range(60)] + [
        ""
    ]
    lexicon = Lexicon(
        Words.of(pa.array([*term_weights])).whole,
        np.array([[w] for w in term_weights.values()]),
    )
    actual = text_features(
        pa.array(texts), pa.array([0] * len(texts)), lexicon
    ).to_pylist()
    for text, features in zip(texts, actual, strict=True):
        assert dict(zip(FEATURES, features)) == pytest.approx(
            reference_features(text, term_weights)
        )


def test_calibration_matches_reference_isotonic_regression(spark):
    rng = random.Random(4)
    rows = [
        (raw, int(rng.random() < raw**2)) for raw in (rng.random() for _ in range(40))
    ]
    scored_df = corpus.table(spark, rows, "raw double, label int")
    points = sorted(
        [*((*row, 1) for row in rows), *((raw, raw, 0.5) for raw in (0, 0.5, 1))]
    )
    _, labels, weights = np.array(points).T

    def compute_isotonic_fit(index):
        return max(
            min(
                np.average(labels[start:end], weights=weights[start:end])
                for end in range(index + 1, 44)
            )
            for start in range(index + 1)
        )

    actual = values(toxicity._calibrate(scored_df).transform(scored_df), "raw", "score")
    expected = [compute_isotonic_fit(index) for index in np.flatnonzero(weights == 1)]
    assert [score for _, score in actual] == pytest.approx(expected)
