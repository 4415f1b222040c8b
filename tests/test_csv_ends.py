"""Test that merged byte-range summaries match the whole-file summary, using synthetic CSV data."""

import random
from functools import reduce
from itertools import pairwise

import pyarrow as pa

from pricemill.sources import csv_ends
from tests.support import values


def random_text(rng, num_tokens):
    return "".join(
        rng.choices(["a", "é", ",", '"', '""', "\n", "\n", "\r\n"], k=num_tokens)
    )


def summarize_lines(lines):
    columns = {
        "file_id": [1] * len(lines),
        "folder": ["f"] * len(lines),
        "block": [0] * len(lines),
    }
    return csv_ends.Summary.of(pa.record_batch({**columns, "line": lines}))


def test_merged_summaries_match_whole_file_for_any_split():
    rng = random.Random(1)
    for _ in range(300):
        lines = random_text(rng, 40).encode().split(b"\n")
        split_points = sorted({0, len(lines), *rng.choices(range(len(lines)), k=4)})
        summaries = [
            summarize_lines(lines[start:end]) for start, end in pairwise(split_points)
        ]
        right_fold = reduce(lambda acc, summary: summary.then(acc), reversed(summaries))
        assert (
            reduce(csv_ends.Summary.then, summaries)
            == right_fold
            == summarize_lines(lines)
        )
