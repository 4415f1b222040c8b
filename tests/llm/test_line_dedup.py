"""Tests for fuzzy line deduplication against an all-pairs Levenshtein reference."""

import random
import string
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from pricemill.llm import line_dedup
from pricemill.llm.edit_distance import within_edit_distance
from pricemill.llm.line_dedup import dedup_lines
from pricemill.llm.segments import SegmentIndex, code_points
from tests.llm import corpus
from tests.support import values


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(rng, line, edits):
    for _ in range(edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def generate_similar_pairs(edits, min_length):
    rng = random.Random(edits)
    for _ in range(1200):
        line = "".join(rng.choices("abé", k=rng.randrange(min_length, min_length + 24)))
        yield sorted(
            [line, apply_random_edits(rng, line, rng.randint(0, edits + 3))],
            key=len,
            reverse=True,
        )


@pytest.mark.parametrize("edits", [0, 1, 2, 5, 30])
def test_banded_edit_distance_matches_levenshtein(edits):
    pairs = list(generate_similar_pairs(edits, 0))
    codes, offsets = code_points(pa.array([line for pair in pairs for line in pair]))
    starts, lengths = offsets[:-1], np.diff(offsets)
    result = within_edit_distance(
        codes, starts[::2], lengths[::2], starts[1::2], lengths[1::2], edits
    )
    assert result.tolist() == [levenshtein(*pair) <= edits for pair in pairs]


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_near_duplicate_probe_matches_a_segment_of_the_shorter_line(edits):
    pairs = [
        pair
        for pair in generate_similar_pairs(edits, 12)
        if levenshtein(*pair) <= edits
    ]
    longer, shorter = map(pa.array, zip(*pairs))
    probes = SegmentIndex(edits).signatures(longer, probing=True)
    index = SegmentIndex(edits).signatures(shorter, probing=False)
    assert (probes[:, :, None] == index[:, None, :]).any(axis=(1, 2)).all()


@pytest.mark.parametrize(("edits", "cell_chars"), [(2, 1 << 21), (3, 300)])
def test_removes_near_duplicates_of_any_earlier_line(spark, edits, cell_chars):
    rng = random.Random(5)
    base_lines = [
        "",
        " ",
        "ok",
        *(" ".join(corpus.words(n, 2 + n % 4)) for n in range(12)),
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
            for _ in range(n_lines)
        )
        for n_lines in rng.choices(range(9), k=70)
    ]

    def is_near_duplicate(a, b):
        fuzzy_eligible = min(len(a), len(b)) >= 12 and abs(len(a) - len(b)) <= edits
        return a == b or (fuzzy_eligible and levenshtein(a, b) <= edits)

    expected, seen_lines = [], []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.append(line)
        n_nonblank = sum(bool(line.strip()) for line in lines)
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                n_nonblank,
                len(lines) - len(retained_lines),
            )
        )
    result = dedup_lines(
        corpus.create_documents_df(spark, texts), edits, 12, cell_chars=cell_chars
    )
    assert values(result, "doc_id", "text", "n_lines", "n_lines_removed") == expected


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_near_duplicate_probe_matches_shorter_line_for_any_segment_boundaries(edits):
    rng = random.Random(1)
    pairs = [p for p in generate_similar_pairs(edits, 6) if levenshtein(*p) <= edits]
    boundaries = [
        [0, *sorted(rng.choices(range(len(s) + 1), k=edits)), len(s)] for _, s in pairs
    ]

    def build_postings(side, indexed):
        rows = [
            {
                "id": n,
                "line": pair[side],
                "signature": n,
                "indexed": indexed,
                "cuts": boundaries[n],
            }
            for n, pair in enumerate(pairs)
        ]
        [batch] = SegmentIndex(edits).finer_postings([pa.RecordBatch.from_pylist(rows)])
        return {
            (p["id"], p["signature"])
            for p in batch.to_pylist()
            if p["indexed"] == indexed
        }

    assert {n for n, _ in build_postings(0, False) & build_postings(1, True)} == set(
        range(len(pairs))
    )


def test_lines_with_common_prefix_are_resegmented_without_losing_matches(spark):
    rng = random.Random(6)
    prefix = "https://made-up.example/archive/items/"
    subpaths = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(16)]
    lines = [
        prefix + rng.choice(subpaths) + "".join(rng.choices("abcd", k=9))
        for _ in range(500)
    ]
    lines += [
        apply_random_edits(rng, rng.choice(lines), rng.randint(1, 3))
        for _ in range(140)
    ]
    rng.shuffle(lines)
    codes, offsets = code_points(pa.array(lines))
    starts, lengths = offsets[:-1], np.diff(offsets)
    later, earlier = np.tril_indices(len(lines), -1)
    longer, shorter = np.where(
        lengths[later] >= lengths[earlier], [later, earlier], [earlier, later]
    )
    is_match = within_edit_distance(
        codes, starts[longer], lengths[longer], starts[shorter], lengths[shorter], 2
    )

    with patch.object(
        line_dedup, "_own_meetings", wraps=line_dedup._own_meetings
    ) as grouping_spy:
        result = dedup_lines(
            corpus.create_documents_df(spark, lines), heavy_postings=12
        )
    assert (
        values(result.where("text = ''"), "doc_id")
        == np.unique(later[is_match]).tolist()
    )
    assert grouping_spy.call_count > 1


def test_preserves_edge_case_rows_and_deduplicates_very_long_line(spark):
    long_line = corpus.generate_text("one line", 40_000).replace("\n", " ")
    rows = [
        *corpus.edge_case_rows(),
        (1, long_line),
        (None, long_line[:999] + "x" + long_line[999:] + "\nrest"),
    ]
    docs = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    result = dedup_lines(docs)
    expected = [row[:2] for row in rows[:-1]] + [(None, "rest")]
    assert values(result, "doc_id", "text") == corpus.sort_nulls_first(expected)
    assert result.columns == [*docs.columns, "n_lines_removed"]


def test_footer_with_counter_is_kept_only_in_first_document(spark):
    footer_expr = "concat('this page of the archive was seen by visitor ', id) AS text"
    result = dedup_lines(
        spark.range(10_000, 20_000).selectExpr("id AS doc_id", footer_expr)
    )
    assert values(result.where("text <> ''"), "doc_id") == [10_000]


def test_empty_input_returns_no_rows(spark):
    assert values(dedup_lines(corpus.create_documents_df(spark, []))) == []
