"""Test the resume and repair jobs. The truncated log lines are synthetic."""

import json

import pytest

from pricemill.plans.recovery import anchors, backlog, repair, resume
from tests import builders as make
from tests.builders import capture, failure_row, log_row, request_log_message
from tests.support import sort_by_line_number, stop_before_writing, values


@pytest.mark.parametrize(
    ("messages", "stored", "rest", "source", "is_listed"),
    [
        (
            [
                request_log_message("a"),
                request_log_message("b"),
                request_log_message("c")[:-1],
            ],
            ["c"],
            ["c", "b", "d"],
            "log",
            True,
        ),
        (
            [request_log_message("a"), make.COMPLETED],
            ["a", "c"],
            ["b", "d"],
            "results",
            True,
        ),
        (
            [request_log_message("c"), make.COMPLETED, "one more line"],
            ["a"],
            ["b", "d"],
            "log",
            True,
        ),
        ([request_log_message("gone")], ["a"], [], "log", False),
        (None, ["a", None], [], "results", False),
        ([request_log_message("c")], None, ["a", "b", "c", "b", "d"], "none", False),
    ],
)
def test_info_harvest_resume_position(site, messages, stored, rest, source, is_listed):
    site.land(drug_names=make.names("a", "b", None, "c", "b", "d"))
    if messages:
        latest_session_rows = [
            log_row(seq, "info", message, session_id=2)
            for seq, message in enumerate(messages)
        ]
        site.land(
            run_log=[
                *latest_session_rows,
                log_row(99, "info", request_log_message("d"), session_id=1),
            ]
        )
    if stored:
        site.land(info_rows=make.names(*stored))
    site.run(resume.resume_info_harvest)
    assert values(site.table("info_batches"), "position", "drug_name") == list(
        enumerate(rest, 1)
    )
    [report] = site.report("info_restart")
    assert (report["source"], report["on_work_list"]) == (source, is_listed)


def test_price_harvest_resumes_after_last_match_in_batches_of_100(site):
    combos = [
        make.combo_row("a", 1, "[7, 8]"),
        make.combo_row("a", 1, str([9, 7, *range(100, 301)])),
    ]
    site.land(
        combo_rows=make.with_line_numbers(*combos),
        price_rows=make.with_line_numbers(make.price_row(1, "1")),
        run_log=[log_row(1, "prices", request_log_message("a", 1.0, 7.0))],
    )
    batches = values(
        site.run(resume.resume_price_harvest), "position", "batch_no", "qty"
    )
    assert batches == [(n + 1, n // 100 + 1, n + 100) for n in range(201)]


def test_checkpoint_match_is_null_safe_on_pharmacy_id_and_requires_full_key(site):
    prices = [
        make.price_row(None, "1"),
        make.price_row(0, "1"),
        make.price_row(5, "1", qty=60),
    ]
    checkpoints = [
        request_log_message("Abc", 1, 30, 5),
        request_log_message("Abc", None, 30, 0),
        request_log_message("Abc", 1, 30, None),
    ]
    site.land(
        price_rows=make.with_line_numbers(
            *prices, make.price_row(0, "1", drug_id=None)
        ),
        adj_rows=make.with_line_numbers({}),
        run_log=[
            log_row(n, "adj", message, session_id=n)
            for n, message in enumerate(checkpoints)
        ],
    )
    assert values(site.run(resume.resume_adj_harvest), "line_no") == [20, 30]
    actual = values(site.run(resume.verify_checkpoints), "session_id", "found")
    assert actual == [(0, False), (1, False), (2, True)]


def test_manifest_is_json_partitioned_by_phase_with_explicit_nulls(site):
    site.land(
        drug_names=make.names("b (c)", "B", "😀", "￮", "done"),
        info_rows=make.with_line_numbers(make.request("done", 1)),
        price_rows=make.with_line_numbers(make.price_row(None, "1")),
    )
    manifest_df = site.run(backlog.request_manifest)
    slugs = values(manifest_df.where("phase = 'info'"), "position", "var_drug")
    assert slugs == [(1, "B"), (2, "b-c"), (3, "￮"), (4, "😀")]
    assert manifest_df.where("phase = 'adj'").isEmpty()
    [file] = site.out_dir.glob("request_manifest/*/*/phase=combos/*.json")
    variables = {
        "var_drug": None,
        "var_drug_id": 1,
        "var_quantity": 30,
        "var_pharmacy_id": 3,
    }
    entry_fields = {"position": 1, "batch_no": 1, "drug_name": "done"}
    assert json.loads(file.read_text()) == entry_fields | variables


@pytest.fixture
def gappy_site(site):
    stored_rows = [
        make.price_row(1, "9.20"),
        make.price_row(2, "1"),
        make.price_row(2, "1"),
        make.price_row(0, "3"),
    ]
    failures = [
        failure_row(1, "prices", ["unanchored", 1, 1], make.price_row(2, "1")),
        failure_row(3, "prices", ["second", 1, 1], make.price_row(1, "09.2")),
        failure_row(2, "prices", ["first", 1, 1], make.price_row(1, "9.200")),
        failure_row(4, "prices", ["first", 1, 1]),
        failure_row(5, "prices", ["unanswered", 1, 1], make.price_row(0, "3")),
        failure_row(6, "info", ["first"], {}),
    ]
    body = make.prices_body(make.result(7, COUPON=1.5, CASH=None))
    captures = [
        capture(1, "prices", ["first", 1, 1], body),
        capture(2, "prices", ["second", 1, 1], make.prices_body()),
        capture(3, "prices", ["unanchored", 1, 1], make.prices_body()),
        make.failed_capture(4, "prices", ["unanswered", 1, 1]),
    ]
    return site.land(
        price_rows=make.with_line_numbers(*stored_rows),
        failed_requests=failures,
        captures=captures,
    )


def test_anchor_match_statuses(gappy_site):
    gappy_site.land(info_rows=make.with_line_numbers({}))
    assert values(gappy_site.run(anchors.match_anchors).drop("phase")) == [
        (1, 2, "AMBIGUOUS", None),
        (2, 1, "UNIQUE", 10),
        (3, 1, "UNIQUE", 10),
        (4, 0, "NO_ANCHOR", None),
        (5, 0, "NOT_FOUND", None),
        (6, 1, "UNIQUE", 10),
    ]


def check_repair(site):
    repaired_df = site.run(repair.repair_prices)
    assert values(repaired_df, "position", "line_no", "failure_id", "price") == [
        (1, 10, None, "9.20"),
        (2, None, 2, "1.50"),
        (3, None, 2, "No Price Found"),
        (4, None, 3, "No Price Found"),
        (5, 20, None, "1"),
        (6, 30, None, "1"),
        (7, 40, None, "3"),
        (8, None, 1, "No Price Found"),
    ]
    stored_df = site.table("price_rows").where("fetched_at IS NOT NULL")
    assert len(sort_by_line_number(stored_df, "qty")) == 8
    assert values(site.table("failed_requests"), "failure_id") == [5, 6]


def test_repair_inserts_rows_after_anchors_and_is_idempotent(gappy_site):
    check_repair(gappy_site)
    assert [
        row["failure_id"] for row in gappy_site.report("prices_unanchored_repairs")
    ] == [1]
    check_repair(gappy_site)
    assert len(list(gappy_site.out_dir.glob("price_rows/version=*/write_id=*"))) == 1


@pytest.mark.parametrize("table", ["price_rows", "failed_requests"])
def test_retrying_interrupted_repair_inserts_no_duplicates(gappy_site, table):
    with stop_before_writing(table):
        gappy_site.run(repair.repair_prices)
    check_repair(gappy_site)


def test_null_anchor_is_grouped_separately_from_anchor_with_all_null_fields(site):
    failures = [
        failure_row(n, "info", [f"drug {n}"], None if n % 2 else {})
        for n in range(200, 0, -1)
    ]
    groups = values(site.land(failed_requests=failures).run(anchors.failed_groups))
    assert [group[:4] for group in groups] == [
        (1, "info", False, 100),
        (2, "info", True, 100),
    ]
    assert [request["drug_name"] for request in groups[0][4][:2]] == [
        "drug 1",
        "drug 3",
    ]
    members = values(site.run(anchors.failed_group_members), "failure_id", "place")
    assert members == [(n, (n + 1) // 2) for n in range(1, 201)]


def test_remaining_work_matches_by_key_and_treats_placeholders_as_complete(site):
    site.land(
        drug_names=make.names("a", "A", "A", None, "b"),
        info_rows=make.with_line_numbers(
            make.request("a", 1), make.request("b"), make.request("c", 3)
        ),
        combo_rows=make.with_line_numbers(
            make.combo_row("a", 7, "[30, 60, 60]"), make.combo_row("a", 8, "[1.5]")
        ),
        price_rows=make.with_line_numbers(
            *(
                make.price_row(pharmacy_id, None, name="a", drug_id=7)
                for pharmacy_id in (None, 0, 5)
            ),
            make.price_row(6, "1", "CASH", name="a", drug_id=7),
        ),
        adj_rows=make.with_line_numbers(
            make.request("a", 7, 30, None), make.request("a", 7, 30, 5)
        ),
        captures=[
            make.failed_capture(1, "info", ["A"]),
            make.failed_capture(2, "info", ["A"], status=429),
            capture(3, "prices", ["a", 7, 60], make.prices_body()),
            make.failed_capture(4, "prices", ["a", 7, 60]),
        ],
    )
    assert values(site.run(backlog.remaining_work)) == [
        ("adj", "a", 7, 30, 0),
        ("combos", "c", 3, None, None),
        ("info", "A", None, None, None),
        ("prices", "a", 7, 60, None),
    ]
    assert values(site.run(backlog.unanswered_requests), "phase", "seq", "reason") == [
        ("adj", None, None),
        ("combos", None, None),
        ("info", 2, "HTTP status 429"),
    ]


def test_request_positions_skip_rows_not_on_work_list(site):
    prices = [
        make.price_row(None, "1"),
        make.price_row(1, "1", "CASH"),
        make.price_row(1, "1"),
    ]
    site.land(
        drug_names=make.names("a", "b", "a", None, "c"),
        price_rows=make.with_line_numbers(*prices, *prices[:2]),
    )
    assert values(site.run(resume.request_positions)) == [
        ("adj", "Abc", 1, 30, None, 2, 10, 40, None),
        ("adj", "Abc", 1, 30, 1, 1, 30, 30, 40),
        ("info", "a", None, None, None, 2, 10, 30, 50),
        ("info", "b", None, None, None, 1, 20, 20, 30),
        ("info", "c", None, None, None, 1, 50, 50, None),
    ]


def test_combo_harvest_resumes_after_first_name_match_ignoring_drug_id(site):
    drugs = [("a", 1), ("b", None), ("x", 9), ("b", 2), ("c", None), ("b", 3), ("d", 4)]
    site.land(
        info_rows=make.with_line_numbers(*(make.request(*drug) for drug in drugs)),
        combo_rows=make.with_line_numbers(make.combo_row("a", 1, "[]")),
        run_log=[log_row(1, "combos", request_log_message("b", 3))],
    )
    assert values(site.run(resume.resume_combo_harvest)) == [
        (1, 1, 60, "b", 3),
        (2, 1, 70, "d", 4),
    ]


def test_combo_repair_anchors_on_exact_qtys_string_and_recovers_from_interruption(site):
    entry = make.equivalents_entry(
        vial={"1": (5, [30, 60]), "2": (6, []), "3": (7, None)}
    )
    site.land(
        combo_rows=make.with_line_numbers(
            make.combo_row("a", 1, "[1, 2]"), make.combo_row("z", 9, "[9]")
        ),
        failed_requests=[
            failure_row(1, "combos", ["b", 2], make.combo_row("a", 1, "[1,2]")),
            failure_row(2, "combos", ["c", None], make.combo_row("a", 1, "[1, 2]")),
            failure_row(3, "combos", ["c", 3], make.combo_row("a", 1, "[1, 2]")),
        ],
        captures=[
            capture(
                1,
                "combos",
                ["b", 2],
                make.combos_body({"b": make.equivalents_entry(vial={"1": (4, [4])})}),
            ),
            capture(2, "combos", ["c", 3], make.combos_body({"c": entry})),
        ],
    )
    with stop_before_writing("failed_requests"):
        site.run(repair.repair_drug_combos)
    assert values(
        site.run(repair.repair_drug_combos), "position", "failure_id", "qtys"
    ) == [
        (1, None, "[1, 2]"),
        (2, 3, "[30, 60]"),
        (3, 3, "[]"),
        (4, 3, None),
        (5, None, "[9]"),
        (6, 1, "[4]"),
    ]
