"""Test price reports on small, hand-computed cases covering ties, nulls and boundary values."""

from datetime import date
from decimal import Decimal

import pytest

from pricemill.plans.pricing import catalog, comparisons, history, pharmacies
from tests import builders as make
from tests.builders import with_line_numbers, price_row
from tests.support import values


def day_timestamp(day_offset):
    return make.to_naive(make.timestamp_at(days=day_offset))


def make_route(pharmacy_id, group_id, bin_number="000123", pcn="P", qty=30):
    routing_ids = {"group_id": group_id, "bin": bin_number, "pcn": pcn}
    return {**make.request("any name", 1, qty, pharmacy_id), **routing_ids}


def test_catalog_uses_latest_valid_price_and_last_drug_attributes(site):
    site.land(
        price_rows=with_line_numbers(
            *[
                price_row(1, "1", day=1),
                price_row(1, "2.005", day=1),
                price_row(1, "3"),
            ],
            *[
                price_row(1, "0.004", day=2),
                price_row(0, "4"),
                price_row(None, "4"),
                price_row(2, "$4"),
            ],
            price_row(1, "5", drug_id=2),
        ),
        combo_rows=with_line_numbers(
            make.combo_row("old", 1, "[]"), make.combo_row("new", 1, "[]", form="vial")
        ),
        info_rows=with_line_numbers(
            {"drug_name": "new", "drug_class": "x"},
            {"drug_name": "new", "drug_class": "y"},
            {"drug_name": None, "drug_class": "z"},
        ),
    )
    columns = ["drug_id", "price", "drug_name", "form", "drug_class"]
    assert values(site.run(catalog.price_catalog), *columns) == [
        (1, Decimal("2.01"), "new", "vial", "y"),
        (2, 5, None, None, None),
    ]


def test_class_summary_distinguishes_null_class_from_rollup_total(site):
    site.land(
        price_rows=with_line_numbers(
            price_row(1, "1"), price_row(2, "4"), price_row(1, "9", drug_id=2)
        ),
        combo_rows=with_line_numbers(make.combo_row("a", 1, "[]")),
        info_rows=with_line_numbers({"drug_name": "a", "drug_class": "x"}),
    )
    assert values(site.run(catalog.class_price_summary)) == [
        ("COUPON", False, None, 1, 1, 9, 9.0, 9),
        ("COUPON", False, "x", 2, 1, 1, 2.5, 4),
        ("COUPON", True, None, 3, 2, 1, 4.0, 9),
    ]


def test_brand_is_compared_with_cheapest_generic_of_same_form_and_dosage(site):
    products = [
        (1, "Brand", "brand", "5mg", "4"),
        (2, "GEN", "generic", "5mg", "6"),
        (3, "gen", "generic", "5mg", "6"),
        (4, "gen ", "generic", "5mg", "1"),
        (5, "gen", "generic", None, "1"),
        (6, "Brand", "brand", None, "9"),
    ]
    site.land(
        price_rows=with_line_numbers(
            *(price_row(1, price, drug_id=drug_id) for drug_id, *_, price in products),
            price_row(2, "5"),
        ),
        combo_rows=with_line_numbers(
            *(
                make.combo_row(
                    name,
                    drug_id,
                    "[]",
                    generic_status=status,
                    form="vial",
                    dosage=dosage,
                )
                for drug_id, name, status, dosage, _ in products
            )
        ),
        info_rows=with_line_numbers({"drug_name": "Brand", "sub_name": "Gen"}),
    )
    assert values(site.run(catalog.generic_savings)) == [(1, 30, 4, 2, 6, -2)]


def test_price_ranking_breaks_ties_by_pharmacy_id(site):
    site.land(
        price_rows=with_line_numbers(
            price_row(9, "1"),
            price_row(4, "2"),
            price_row(3, "2"),
            price_row(2, "2"),
            price_row(1, "7"),
        )
    )
    columns = ["place", "pharmacy_id", "pharmacy_count", "saving"]
    actual = values(site.run(comparisons.cheapest_pharmacies), *columns)
    assert actual == [(1, 9, 5, 6), (2, 2, 5, 5), (3, 3, 5, 5)]


def test_best_type_prefers_cash_then_coupon_on_ties(site):
    offers = {
        1: {"CASH": "4", "COUPON": "4"},
        2: {"COUPON": "3", "GOLD": "3"},
        4: {"other": "1"},
    }
    offers[3] = {"CASH": "4", "COUPON": "5", "GOLD": "1"}
    rows = [
        price_row(pharmacy_id, price, price_type)
        for pharmacy_id, prices in offers.items()
        for price_type, price in prices.items()
    ]
    columns = ["pharmacy_id", "best_type", "coupon_saving", "saving_share"]
    assert values(
        site.land(price_rows=with_line_numbers(*rows)).run(comparisons.coupon_savings),
        *columns,
    ) == [
        (1, "CASH", 0, 0.0),
        (2, "COUPON", None, None),
        (3, "GOLD", -1, -0.25),
    ]


def test_coupon_card_requires_all_ids_in_last_routing_row(site):
    site.land(
        price_rows=with_line_numbers(
            price_row(1, "1"), price_row(2, "5"), price_row(3, "5"), price_row(4, "5")
        ),
        adj_rows=with_line_numbers(
            make_route(1, "old"),
            make_route(1, "new", pcn=None),
            make_route(4, "D"),
            make_route(3, "C"),
        ),
    )
    assert values(site.run(comparisons.best_coupon_cards)) == [
        (1, 30, 3, 5, "C", "000123", "P", 1)
    ]


def test_outliers_differ_from_median_by_over_5x_and_require_at_least_three_prices(site):
    prices = ["0.99", "1", "4", "6", "25", "25.01"]
    small_group_rows = [price_row(1, "0.01", qty=1), price_row(2, "99", qty=1)]
    site.land(
        price_rows=with_line_numbers(
            *(price_row(n, price) for n, price in enumerate(prices, 1)),
            *small_group_rows,
        )
    )
    columns = ["pharmacy_id", "line_no", "median_price", "pharmacy_count", "direction"]
    actual = values(site.run(comparisons.price_outliers), *columns)
    assert actual == [(1, 10, 5.0, 6, "LOW"), (6, 60, 5.0, 6, "HIGH")]


def test_reverted_price_starts_new_validity_period(site):
    observations = [(3, "1"), (0, "1"), (1, "9"), (1, "1.004"), (2, "2")]
    site.land(
        price_rows=with_line_numbers(
            *(price_row(1, price, day=day) for day, price in observations)
        )
    )
    columns = ["valid_from", "valid_to", "price", "previous_price", "observations"]
    assert values(site.run(history.price_history), *columns) == [
        (day_timestamp(0), day_timestamp(2), 1, None, 2),
        (day_timestamp(2), day_timestamp(3), 2, 1, 1),
        (day_timestamp(3), None, 1, 2, 1),
    ]


def test_week_starts_on_monday_and_is_compared_with_previous_observed_week(site):
    observations = {
        1: [(0, "9"), (6, "1"), (7, "4"), (28, "4")],
        2: [(0, "8"), (13, "2")],
    }
    rows = [
        price_row(pharmacy_id, price, day=day)
        for pharmacy_id, prices in observations.items()
        for day, price in prices
    ]
    assert values(
        site.land(price_rows=with_line_numbers(*rows)).run(history.weekly_price_moves)
    ) == [
        (date(2024, 4, 8), "COUPON", 2, 1, 1, pytest.approx(1)),
        (date(2024, 4, 29), "COUPON", 1, 0, 0, pytest.approx(1)),
    ]


def test_request_is_stale_after_more_than_thirty_days(site):
    stored_rows = [
        price_row(None, "No Price Found", qty=qty, day=-0.5) for qty in (1, 2, 3)
    ]
    capture_kwargs = {"captured_at": make.timestamp_at(days=30)}
    site.land(
        price_rows=with_line_numbers(
            *stored_rows, price_row(1, "1", qty=4), price_row(1, "1", qty=None, day=99)
        ),
        captures=[
            make.capture(
                1, "prices", ["Abc", 1, 2], make.prices_body(), **capture_kwargs
            ),
            make.failed_capture(2, "prices", ["Abc", 1, 3], **capture_kwargs),
        ],
    )
    assert values(site.run(history.stale_price_requests), "qty", "age_days") == [
        (1, 30),
        (3, 30),
    ]


def test_pharmacy_directory_uses_latest_non_null_name(site):
    rows = [
        price_row(1, None, day=1, pharmacy_name="shop"),
        price_row(1, "1", "GOLD", day=1, pharmacy_name="Shop"),
        price_row(1, "1", qty=None, day=2),
        price_row(2, "1", "gold"),
        price_row(0, "1"),
    ]
    assert values(
        site.land(price_rows=with_line_numbers(*rows)).run(
            pharmacies.pharmacy_directory
        )
    ) == [
        (1, "Shop", 2, 1, True, day_timestamp(1), day_timestamp(2)),
        (2, None, 0, 1, False, day_timestamp(0), day_timestamp(0)),
    ]


def test_main_route_breaks_ties_in_ascending_order_with_nulls_last(site):
    rows = [
        make_route(1, None, qty=1),
        make_route(1, "G", "123", qty=2),
        make_route(1, "A", qty=3),
    ]
    site.land(
        adj_rows=with_line_numbers(
            *rows, make_route(1, None, None, None, qty=3), make_route(0, "G")
        )
    )
    assert values(site.run(pharmacies.routing_by_pharmacy)) == [
        (1, None, "000123", "P", 1, 0.5, False, True),
        (1, "G", "123", "P", 1, 0.5, True, False),
    ]


def test_head_to_head_ties_count_for_neither_pharmacy(site):
    prices_by_qty = {1: ("1", "3"), 2: ("5", "5"), 3: ("2.50", "2"), 4: ("1", None)}
    rows = [
        price_row(pharmacy_id, price, qty=qty)
        for qty, prices in prices_by_qty.items()
        for pharmacy_id, price in enumerate(prices, 1)
    ]
    site.land(
        price_rows=with_line_numbers(*rows, *rows, price_row(3, "1", "CASH", qty=1))
    )
    assert values(site.run(pharmacies.pharmacy_head_to_head)) == [
        (1, 2, 3, 1, 1, Decimal("-1.5"))
    ]
