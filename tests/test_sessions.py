"""Test session responses, line numbers and anchors against a Python reference on synthetic data."""

import random
from itertools import pairwise

import pytest

from pricemill.operators.ordered import MIN_BUCKET_ROWS_SETTING
from pricemill.operators.staging import materialize
from pricemill.phases import PRICES
from pricemill.plans.harvest.session import Session, turns_for
from pricemill.plans.harvest.work_lists import work_list
from tests import builders as make
from tests.support import JobWorkspace, sort_by_line_number, settings, values


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Return a workspace and (qty, pharmacy IDs) for each attempted quantity, in work list order.

    Pharmacy IDs come from the latest successful response, or are None if every attempt failed.
    The data covers duplicate, unattempted and unlisted quantities, and responses with no rows.
    """
    rng = random.Random(3)
    captures = []
    latest_by_qty = {}
    listed_qtys = rng.choices(range(1, 300), k=400)
    for seq, qty in enumerate(rng.choices(range(1, 320), k=600)):
        if rng.random() < 0.3:
            captures.append(make.failed_capture(seq, "prices", ["a", 1, qty]))
            latest_by_qty.setdefault(qty, None)
        else:
            latest_by_qty[qty] = rng.sample(
                range(1, 9), rng.choice([0, 1, 1, 2, 2, 3, 3, 4])
            )
            results = [
                make.result(9),
                *(make.result(pharmacy, CASH=1) for pharmacy in latest_by_qty[qty]),
            ]
            captures.append(
                make.capture(seq, "prices", ["a", 1, qty], make.prices_body(*results))
            )
    combos = [
        make.combo_row("a", 1, str(listed_qtys[start : start + 4]))
        for start in range(0, 400, 4)
    ]
    site = JobWorkspace(spark, tmp_path_factory.mktemp("crawl"))
    site.land(combo_rows=make.with_line_numbers(*combos), captures=captures[::-1]).land(
        captures=captures[:50]
    )
    qtys_by_last_occurrence = reversed(dict.fromkeys(reversed(listed_qtys)))
    return site, [
        (qty, latest_by_qty[qty])
        for qty in qtys_by_last_occurrence
        if qty in latest_by_qty
    ]


def build_session(site, min_bucket_rows):
    with settings(site.spark, {MIN_BUCKET_ROWS_SETTING: str(min_bucket_rows)}):
        turns_df = turns_for(
            work_list(site.workspace, PRICES), site.table("captures"), PRICES
        )
    return Session(materialize(turns_df), PRICES)


@pytest.mark.parametrize("piece_rows", [1, 100, 1000])
def test_rows_and_anchors_match_sequential_reference(crawl, piece_rows):
    site, requests = crawl
    expected_rows, expected_failures = [], []
    for position, (qty, pharmacies) in enumerate(requests, 1):
        if pharmacies is None:
            expected_failures.append(
                (position, qty, *(expected_rows[-1] if expected_rows else (None, None)))
            )
        expected_rows += [(qty, pharmacy) for pharmacy in pharmacies or ()]

    session = build_session(site, piece_rows)
    assert (
        sort_by_line_number(session.stored_rows(0), "qty", "pharmacy_id")
        == expected_rows
    )
    queued_df = session.queue_rows(1, session.turns.turn).selectExpr(
        "failure_id",
        "qty AS failed_qty",
        "last_success_row.qty",
        "last_success_row.pharmacy_id",
    )
    assert values(queued_df) == expected_failures


def test_anchors_include_only_rows_preceding_a_gap(crawl):
    site, requests = crawl
    has_rows = [bool(pharmacies) for _, pharmacies in requests]
    expected_count = sum(
        current and not following for current, following in pairwise([*has_rows, False])
    )
    assert (
        build_session(site, 1000).anchors().count()
        == expected_count
        < sum(has_rows) / 3
    )
