"""Tests for quality filtering, with metrics checked against plain Python and sketches against NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pricemill.llm import quantile_sketch
from pricemill.llm.quality_rules import RULES, drop_low_quality, evaluate_quality
from tests.llm import corpus
from tests.support import get_physical_plan, values

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_and_base_rule_match_reference(spark):
    rng = random.Random(3)
    fragments = ["a", "A", "b", "é🙂", "#|", " ", " ", "\n", "\r\n", "\x0b", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(80)]
    unique_words = [f"w{n}" for n in range(60)]
    texts += [
        " ".join(words)
        for words in (unique_words[:49], unique_words[:50], "aaaa", "ababa")
    ]
    texts += [" ".join(unique_words[:size] + unique_words[:15]) for size in (44, 45)]
    rows = [*enumerate(texts), *corpus.edge_case_rows()]
    result = evaluate_quality(
        corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    )
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text, *_ in rows]
    assert values(result, "doc_id", *METRIC_COLUMNS) == corpus.sort_nulls_first(
        expected
    )
    assert result.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def make_markup_text(seed):
        return corpus.generate_text(seed).replace("a ", "a* ").replace("o ", "o* ")

    rows = [(n, corpus.generate_text(n), "en", "web") for n in range(200)]
    rows += [(n, make_markup_text(n), "en", "wiki") for n in range(200, 250)]
    rows += [(n, make_markup_text(n), None, None) for n in range(250, 255)]
    rows += [
        (300, corpus.generate_text(300), "en", "small"),
        (301, make_markup_text(301), "en", "web"),
        (302, make_markup_text(302), "en", "small"),
        (303, corpus.generate_text(303).upper(), "en", "wiki"),
        (304, re.sub("(?<=[aoe]) ", "", corpus.generate_text(304, 400)), "en", "web"),
        (305, "\nhome\n".join(corpus.generate_text(305, 120).split("\n")), "en", "web"),
    ]
    docs = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    assert values(
        evaluate_quality(docs).where("NOT kept"), "doc_id", "failed_rules"
    ) == [
        (301, ["symbols"]),
        (302, ["symbols"]),
        (303, ["capitals"]),
        (304, ["word_length"]),
        (305, ["duplicate_lines"]),
    ]
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert values(filtered, "doc_id") == [*range(255), 300]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(filtered))


def test_zero_iqr_thresholds_use_tail_quantiles_and_still_reject_outliers(spark):
    # Synthetic defects: a third of the lines duplicated, 40% of the words repeated, and symbol noise.
    def make_text_with_duplicate_lines(seed):
        return corpus.generate_text(seed).replace("\n", "\nhome\n", 5)

    repetitive_text = " ".join(corpus.words(0, 80) + corpus.words(0, 20))
    rows = [(n, corpus.generate_text(n), "en" if n < 300 else "de") for n in range(400)]
    rows += [(n, make_text_with_duplicate_lines(n), "de") for n in range(400, 410)]
    rows += [
        (500, make_text_with_duplicate_lines(500), "en"),
        (501, repetitive_text, "en"),
    ]
    rows += [
        (n, corpus.generate_text(n).replace(" ", "# ", 30), "en")
        for n in range(600, 640)
    ]
    rejected = evaluate_quality(corpus.create_documents_df(spark, rows)).where(
        "NOT kept"
    )
    assert values(rejected, "doc_id", "failed_rules") == [
        (500, ["duplicate_lines"]),
        (501, ["repeated_words"]),
        *[(n, ["symbols"]) for n in range(600, 640)],
    ]


def test_upper_fences_adapt_to_source_and_are_stable_across_similar_sample_sizes(spark):
    def make_atypical_text(seed):
        lines = corpus.generate_text(
            seed, 96, syllables="Kaal* loom mii nee& Suun taa"
        ).split("\n")
        return "\n".join(lines + lines[: seed % 3])

    source_sizes = [49, 51, 300]
    rows = [(n, corpus.generate_text(n), "en", "plain") for n in range(3000)]
    rows += [
        (n, make_atypical_text(n), "en", f"unusual {size}")
        for size in source_sizes
        for n in range(size)
    ]
    result = evaluate_quality(corpus.create_documents_df(spark, rows))
    fences = values(result.selectExpr("source", "inline(fences)").distinct())
    for rule_name in RULES:
        upper_fences = {
            source: fence for source, rule, _, fence in fences if rule == rule_name
        }
        assert upper_fences["plain"] < upper_fences["unusual 300"], rule_name
        assert upper_fences["unusual 49"] == pytest.approx(
            upper_fences["unusual 51"], rel=0.1
        ), rule_name


def test_empty_input_returns_no_rows(spark):
    assert values(evaluate_quality(corpus.create_documents_df(spark, []))) == []


def test_merged_sketches_match_sketch_of_all_values(spark):
    samples = np.append(np.random.default_rng(0).lognormal(0, 3, 800), np.zeros(200))
    rows = [(i % 7, value) for i, value in enumerate([*samples.tolist(), None])]
    df = corpus.table(spark, rows, "part int, value double").selectExpr(
        "*", "0 AS whole"
    )
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["whole", "part"], "value"), ["whole"]
    )
    assert values(merged) == values(
        quantile_sketch.build_sketch(df, ["whole"], "value")
    )

    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    [(_, count, *estimates)] = values(
        quantile_sketch.quantiles(merged, ["whole"], probabilities)
    )
    exact = np.quantile(samples, list(probabilities.values()), method="inverted_cdf")
    assert count == 1000
    assert estimates == pytest.approx(
        exact.tolist(), rel=quantile_sketch.RELATIVE_ERROR
    )
