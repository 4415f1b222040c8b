"""Tests for cross-parsing against naive substring search, and accuracy on synthetic languages."""

import random

import pyarrow as pa
import pytest

from pricemill.llm.language_id import Automaton, LanguageModel
from tests.llm import corpus
from tests.support import values

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo pe du",
    "bb": "ak ol im en us at ir ov ep ud",
    "cc": "жа ло ми не 山 川 の",
}


def reference_phrases(text, exemplar):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in exemplar:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@pytest.mark.parametrize(
    "exemplar", ["", "a", "aaaaaaa", "abcabé ababcc", corpus.generate_text(1, 300)]
)
def test_phrase_counts_match_greedy_longest_match_reference(exemplar):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcé k", k=rng.randrange(900))) for _ in range(20)]
    texts += ["", "a" * 5000, exemplar * 3, corpus.generate_text(2, 500), ""]
    phrase_counts = Automaton.of(exemplar.encode()).count_phrases(pa.array(texts))
    assert phrase_counts.tolist() == [
        reference_phrases(text.encode(), exemplar.encode()) for text in texts
    ]


def test_counts_phrases_in_long_periodic_text_when_lanes_never_converge():
    assert Automaton.of(b"aaa").count_phrases(pa.array(["a" * 3_000_000])).tolist() == [
        1_000_000
    ]


def make_labelled_rows(doc_ids):
    languages = ["aa"] * 6 + ["bb", "cc"]
    labels = [(n, languages[n % 8]) for n in doc_ids]
    return [
        (n, corpus.generate_text(n, 30, syllables=SYLLABLES[lang]), lang)
        for n, lang in labels
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (doc_id, text, "aa" if not rest else None)
        for doc_id, text, *rest in corpus.edge_case_rows()
    ]
    docs = corpus.create_documents_df(
        spark, [*make_labelled_rows(range(200)), *edge_cases, (999, "123", "dd")]
    )
    return LanguageModel.fit(
        corpus.with_clashing_columns(docs), documents_per_language=40
    )


def test_predicts_language_of_unseen_texts_regardless_of_input_label(spark, model):
    rows = make_labelled_rows(range(1000, 1080))
    docs = corpus.create_documents_df(
        spark, [(n, text.upper().replace(" ", "!! "), "bb") for n, text, _ in rows]
    )
    assert values(model.automata.select("lang").distinct(), "lang") == [
        "aa",
        "bb",
        "cc",
    ]
    assert values(model.predict(docs), "doc_id", "lang_pred") == [
        (n, lang) for n, _, lang in rows
    ]


def test_handles_edge_case_rows(spark, model):
    docs = corpus.with_clashing_columns(
        corpus.create_documents_df(spark, [*corpus.edge_case_rows(), (1, "12 #")])
    )
    predictions = values(model.predict(docs), "text", "lang_pred", "score")
    assert len(predictions) == len(corpus.edge_case_rows()) + 1
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert values(model.predict(docs.limit(0))) == []


def test_breaks_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        corpus.create_documents_df(spark, [(1, "same", "y"), (2, "same", "x")])
    )
    predictions = tied_model.predict(corpus.create_documents_df(spark, ["same"]))
    assert values(predictions, "lang_pred", "score") == [("x", 0)]


def test_predicts_undetermined_without_training_data(spark):
    untrained = LanguageModel.fit(corpus.create_documents_df(spark, []))
    assert values(
        untrained.predict(corpus.create_documents_df(spark, ["text"])), "lang_pred"
    ) == ["und"]


def test_predictions_for_300_languages_are_independent_of_group_size(spark):
    def make_text(language, seed):
        letters = random.Random(language).choices("abcdefghijklmnopqrstuvwxyz", k=12)
        return corpus.generate_text(
            seed, 30, syllables=" ".join(map(str.__add__, letters, letters[6:]))
        )

    rows = [(n, make_text(n, 1), f"{n}") for n in range(300)]
    model = LanguageModel.fit(corpus.create_documents_df(spark, rows))
    docs = corpus.create_documents_df(spark, [make_text(n, 2) for n in range(300)])
    predictions = values(model.predict(docs), "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == [f"{n}" for n in range(300)]
    assert (
        values(model.predict(docs, group_bytes=20_000), "doc_id", "lang_pred", "score")
        == predictions
    )


def test_fit_limits_sample_by_row_count_without_truncating_texts(spark):
    texts = [" ".join(corpus.words(seed, 3000))[:15_000] for seed in range(9)]
    docs = corpus.create_documents_df(spark, texts)
    model = LanguageModel.fit(docs, documents_per_language=4, exemplar_bytes=10_000)
    sizes = values(model.automata, "exemplar_bytes")
    assert len(sizes) == 6 and 60_000 <= sum(sizes) < 61_000
