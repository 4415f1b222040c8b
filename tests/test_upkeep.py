"""Tests for the cleaning, image and merge jobs. The malformed values are synthetic."""

from decimal import Decimal

from pricemill.plans.upkeep import formatting, images, merging
from tests import builders as make
from tests.builders import capture
from tests.support import stop_before_writing, values


def test_info_table_rewrites_are_cumulative(site):
    stored_row = {
        "description": "<b>a</b> < b",
        "image_url": "https://h.example/p/a.png?w=1",
    }
    site.land(info_rows=make.with_line_numbers(stored_row, {}))
    with stop_before_writing("info_rows"):
        site.run(formatting.format_drug_info)
    assert values(site.table("info_rows"), "description") == [None, "<b>a</b> < b"]

    site.run(formatting.format_drug_info)
    for _ in range(2):
        site.run(images.localize_image_urls)
    cleaned_rows = values(site.table("info_rows"), "description", "image_url")
    assert cleaned_rows == [(None, None), ("a < b", "/images/a.png")]


def test_every_combo_is_exploded_or_quarantined(site):
    raw_qty_lists = ["[60,30, 30]", "[]", None, "[None]", "[30"]
    site.land(
        combo_rows=make.with_line_numbers(
            *(make.combo_row(None, None, qtys) for qtys in raw_qty_lists)
        )
    )
    site.run(formatting.format_drug_combos)
    site.run(formatting.format_drug_combos)
    exploded_rows = values(site.table("exploded_combos"), "line_no", "pos", "qty")
    assert exploded_rows == [
        (10, 1, 60),
        (10, 2, 30),
        (10, 3, 30),
        (20, 1, None),
        (30, 1, None),
    ]
    assert values(site.table("exploded_combos_quarantine"), "qtys") == ["[30", "[None]"]


def test_restores_leading_zeros_only_when_full_bin_is_known(site):
    bins = ["000123", "123", "0123", "456", "1234567", "", "x", None]
    site.land(
        adj_rows=make.with_line_numbers(*({"bin": bin_value} for bin_value in bins))
    )
    site.run(formatting.restore_bin_zeros)
    restored_bins = [
        bin_value for _, bin_value in values(site.table("adj_rows"), "line_no", "bin")
    ]
    assert restored_bins == ["000123"] * 3 + bins[3:]


def test_image_download_attempts_are_parsed_from_log(site):
    messages = [
        "An error occurred while downloading http://h.example/a b: no: route",
        "Downloaded image from http://h.example/a b",
        "An error occurred while downloading http://h.example/a b: ",
        "An error occurred while downloading http://h.example/b - 1: refused: twice",
        "An error occurred while downloading http://h.example/c",
        "Retry failed - Downloaded image from http://h.example/c",
    ]
    urls = [f"http://h.example/{name}" for name in ("a b", "b - 1", "c", "c")]
    site.land(
        image_log=make.with_line_numbers(
            *({"line": f"time - root - LEVEL - {message}"} for message in messages)
        ),
        info_rows=make.with_line_numbers(*({"image_url": url} for url in urls)),
    )
    assert values(site.run(images.image_retry_failures)) == [
        (urls[0], 3, 2, 30, None, True),
        (urls[1], 1, 1, 40, "refused: twice", False),
    ]
    pending = values(site.run(images.pending_image_downloads), "image_url", "failures")
    assert pending == [(urls[1], 1), (urls[2], 0)]

    site.run(images.plan_image_downloads)
    assert values(site.table("image_downloads"), "drug_count") == [0, 0, 0]
    assert site.report("image_downloads") == [{"distinct_urls": 3}]


def test_regenerated_combo_quantities_are_compared_as_lists(site):
    entry = make.equivalents_entry(
        None, tablet={"1mg": (2, [30, 60]), "2mg": (None, None)}
    )
    stored_rows = [
        *[
            make.combo_row("a", 2, qtys, dosage="1mg")
            for qtys in ("[30,60]", "[30, 60]", "[60, 30]")
        ],
        *[
            make.combo_row("a", None, qtys, dosage="2mg")
            for qtys in (None, "[]", "[None]")
        ],
    ]
    site.land(
        info_rows=make.with_line_numbers(make.request("a", 1)),
        combo_rows=make.with_line_numbers(
            *({**row, "form": "tablet"} for row in stored_rows)
        ),
        captures=[capture(1, "combos", ["a", 1], make.combos_body({"a": entry}))],
    )
    remaining_df = site.run(merging.remove_regenerated_combos)
    assert values(remaining_df, "qtys") == ["[60, 30]", "[None]", "[]"]


def test_upsert_prices_inserts_updates_and_deletes(site):
    stored_rows = [
        *[make.price_row(1, "5"), make.price_row(2, "6")],
        *[
            make.price_row(0, "1", qty=60, day=2),
            make.price_row(None, "$2", qty=60, day=2),
        ],
        *[make.price_row(7, "3", qty=60, day=1), make.price_row(1, "4", name=None)],
    ]
    new_response = make.prices_body(make.result(1, COUPON=8), make.result(0, COUPON=9))
    site.land(
        price_rows=make.with_line_numbers(*stored_rows),
        combo_rows=make.with_line_numbers(make.combo_row("Abc", 1, "[30, 60]")),
        captures=[capture(1, "prices", ["Abc", 1, 30], new_response)],
    )
    for _ in range(2):
        site.run(merging.upsert_prices)
        assert values(
            site.table("current_prices"), "qty", "pharmacy_id", "price", "origin"
        ) == [
            (30, None, Decimal(9), "fresh"),
            (30, 1, Decimal(8), "fresh"),
            (60, None, None, "stored"),
        ]


def test_upsert_drug_info_reports_changes_and_is_idempotent(site):
    stored_rows = [
        make.request("same", 0),
        make.request("same", 1),
        {**make.request("changed", 9), "description": "old"},
        make.request("refused", 3),
    ]
    captures = [
        capture(1, "info", ["same"], make.info_body(1)),
        capture(2, "info", ["changed"], make.info_body(2)),
        capture(3, "info", ["refused"], {"errors": [{}]}),
        capture(4, "info", ["new"], make.info_body(4)),
    ]
    drug_names = make.names("same", "changed", "refused", "new")
    site.land(
        drug_names=drug_names,
        info_rows=make.with_line_numbers(*stored_rows),
        captures=captures,
    )
    columns = ["drug_id", "description", "change", "changed_columns"]
    for _ in range(2):
        assert values(site.run(merging.upsert_drug_info), *columns) == [
            (1, None, "UNCHANGED", ""),
            (2, None, "UPDATED", "drug_id,description"),
            (3, None, "KEPT", ""),
            (4, None, "INSERTED", ""),
        ]


def test_upsert_rerun_includes_newly_stored_rows(site):
    site.land(
        price_rows=make.with_line_numbers(make.price_row(1, "5")),
        info_rows=make.with_line_numbers(make.request("a", 1)),
    )
    site.land(drug_names=[], combo_rows=[], captures=[])
    site.run(merging.upsert_prices)
    site.run(merging.upsert_drug_info)
    site.land(
        price_rows=[
            make.price_row(1, "7", day=1, line_no=20),
            make.price_row(1, "9", qty=60, line_no=30),
        ],
        info_rows=make.with_line_numbers(
            {}, make.request("a", 2), make.request("b", 3)
        )[1:],
    )
    assert values(site.run(merging.upsert_prices), "qty", "price") == [(30, 7), (60, 9)]
    assert values(site.run(merging.upsert_drug_info), "drug_id") == [2, 3]


def test_stored_prices_are_rounded_once_and_invalid_values_are_flagged(site):
    raw_prices = [
        "4.125",
        "4.1249999",
        "0",
        None,
        "No Price Found",
        "$4.10",
        "-1",
        "1234567890",
    ]
    site.land(
        price_rows=make.with_line_numbers(
            *(make.price_row(n, price) for n, price in enumerate(raw_prices))
        )
    )
    columns = ["pharmacy_id", "price", "price_status", "invalid_text"]
    assert values(site.run(formatting.clean_price_rows), *columns) == [
        (None, Decimal("4.13"), "OK", None),
        (1, Decimal("4.12"), "OK", None),
        (2, 0, "OK", None),
        (3, None, "NO_PRICE", None),
        (4, None, "NO_PRICE", None),
        (5, None, "INVALID", "$4.10"),
        (6, None, "INVALID", "-1"),
        (7, None, "INVALID", "1234567890"),
    ]


def test_image_name_collisions_require_distinct_urls(site):
    paths = ["1/a.png", "2/a.png", "3/a.png?w=1", "4/A.png", "b.png", "b.png"]
    urls = [f"http://h.example/{path}" for path in paths]
    site.land(
        info_rows=make.with_line_numbers({}, *({"image_url": url} for url in urls))
    )
    assert values(site.run(images.image_name_collisions)) == [
        (urls[0], "a.png", "a.png", 2, 3),
        (urls[1], "a.png", "a.png", 2, 3),
        (urls[2], "a.png?w=1", "a.png", 1, 3),
    ]
