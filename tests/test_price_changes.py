"""Test change detection between newly crawled and stored prices."""

from decimal import Decimal

from pricemill.plans.pricing.changes import fresh_price_changes
from tests import builders as make
from tests.builders import capture, price_row, prices_body, result
from tests.support import values


def test_compares_last_valid_prices_of_latest_stored_and_captured_responses(site):
    stored_rows = [
        price_row(1, "9"),
        price_row(1, "2"),
        price_row(1, "$7"),
        price_row(2, "4.995"),
        price_row(3, "3"),
    ]
    stored_rows += [price_row(4, "6"), price_row(5, "8", day=-1)]
    new_prices = [
        (1, 1),
        (1, 2.5),
        (1, 0.004),
        (2, 5),
        (4, 5.5),
        (5, 8),
        (0, 1),
        (None, 1),
    ]
    body = prices_body(
        *(result(pharmacy_id, COUPON=amount) for pharmacy_id, amount in new_prices)
    )
    captures = [
        capture(1, "prices", ["Abc", 1, 30], prices_body(result(9, COUPON=1))),
        capture(2, "prices", [None, 1, 30], body),
        make.failed_capture(3, "prices", ["Abc", 1, 30]),
    ]
    site.land(price_rows=make.with_line_numbers(*stored_rows), captures=captures * 2)
    assert values(site.run(fresh_price_changes).drop("drug_id", "qty", "type")) == [
        (1, "RAISED", 2, Decimal("2.5"), Decimal("0.5"), 2),
        (3, "DROPPED", 3, None, None, 2),
        (4, "LOWERED", 6, Decimal("5.5"), Decimal("-0.5"), 2),
        (5, "ADDED", None, 8, None, 2),
    ]


def test_compares_empty_responses_on_either_side_but_skips_uncaptured_requests(site):
    stored_rows = [price_row(1, "2", qty=qty) for qty in (1, 2, 3)]
    stored_rows.append(price_row(None, "No Price Found", qty=2, day=1))
    captures = [
        capture(1, "prices", ["Abc", 1, 1], prices_body()),
        capture(2, "prices", ["Abc", 1, 2], prices_body(result(1, COUPON=2))),
        capture(3, "prices", ["Abc", 1, 4], prices_body(result(1, CASH=2))),
    ]
    site.land(price_rows=make.with_line_numbers(*stored_rows), captures=captures)
    changes = values(site.run(fresh_price_changes), "qty", "change")
    assert changes == [(1, "DROPPED"), (2, "ADDED"), (4, "ADDED")]
