"""Tests for jobs that run all four phases: resume by key or position, or re-harvest with repair."""

import json

import pytest

from pricemill.functions.log_lines import FAILURE_NAME_LABEL, FAILURE_PREFIX
from pricemill.phases import PRICES
from pricemill.plans.harvest.continuation import continue_stored_harvest
from pricemill.plans.harvest.stored_rows import LINE_STEP
from pricemill.plans.harvest.two_passes import (
    SECTION,
    early_answers,
    harvest_with_repair,
)
from pricemill.plans.monitoring.run_logs import logged_failures, parse_lines
from pricemill.plans.recovery.backlog import remaining_work
from pricemill.plans.recovery.finishing import finish_stopped_runs
from tests import builders as make
from tests.builders import capture, failed_capture
from tests.support import (
    sort_by_line_number,
    get_physical_plan,
    stop_before_writing,
    values,
)

ERROR_RESPONSE = {"errors": [{"message": "no such drug"}]}


def land(site, **tables):
    """Write the given input tables, defaulting the other work lists to empty tables."""
    empty_tables = dict.fromkeys(
        ["drug_names", "info_rows", "combo_rows", "price_rows"], ()
    )
    return site.land(**{**empty_tables, **tables})


def make_price_capture(seq, qty, pharmacy_id=5):
    body = make.prices_body(make.result(pharmacy_id, CASH=2, GOLD=1))
    return capture(seq, "prices", ["a", 1, qty], body)


def test_continue_harvest_chains_phases_and_is_idempotent(site):
    captures = [
        capture(1, "info", ["a"], make.info_body(1)),
        capture(
            2,
            "combos",
            ["a", 1],
            make.combos_body({"a": make.equivalents_entry(gel={"5": (2, [3, 6])})}),
        ),
        capture(3, "prices", ["a", 2, 3], make.prices_body()),
        failed_capture(4, "prices", ["a", 2, 6]),
        capture(5, "info", ["refused"], ERROR_RESPONSE),
        capture(
            6,
            "combos",
            ["b", 7],
            make.combos_body({"b": make.equivalents_entry(vial={"5": (9, [])})}),
        ),
    ]
    stored_rows = make.with_line_numbers(make.request("b", 7), make.request("b", 8))
    land(
        site,
        drug_names=make.names("a", "b", "refused"),
        info_rows=stored_rows,
        captures=captures * 2,
    )
    assert values(site.run(continue_stored_harvest)) == [
        ("adj", "a", 2, 3, None, 1, None, True, False),
        ("combos", "a", 1, None, None, 1, 2, True, False),
        ("combos", "b", 7, None, None, 1, 6, False, False),
        ("combos", "b", 8, None, None, 0, None, False, False),
        ("info", "a", None, None, None, 1, 1, False, False),
        ("info", "refused", None, None, None, 0, None, False, True),
        ("prices", "a", 2, 3, None, 1, 3, True, False),
        ("prices", "a", 2, 6, None, 0, None, True, True),
    ]
    stored_rows = values(site.table("info_rows"), "line_no", "drug_id")
    assert stored_rows == [(10, 7), (20, 8), (LINE_STEP, 1)]
    assert values(site.table("price_rows"), "price") == ["No Price Found"]
    assert values(site.table("failed_requests"), "phase", "qty") == [("prices", 6)]
    assert values(site.run(remaining_work), "phase") == ["info", "prices"]

    files_before = set(site.out_dir.rglob("*"))
    assert values(site.run(continue_stored_harvest), "rows_added") == [0, 0]
    assert set(site.out_dir.rglob("*")) == files_before | set(
        site.out_dir.glob("keys/**/*")
    )


def test_continue_single_phase_recovers_from_interruption_and_ingests_new_response(
    site,
):
    captures = [
        capture(1, "info", ["a"], make.info_body(1)),
        capture(2, "info", ["b"], ERROR_RESPONSE),
    ]
    land(site, drug_names=make.names("a", "b"), captures=captures)
    with stop_before_writing("run_log"):
        site.run(continue_stored_harvest, phase="info")
    site.land(captures=[capture(3, "info", ["b"], make.info_body(2))])
    assert values(
        site.run(continue_stored_harvest, phase="info"), "drug_name", "seq"
    ) == [("b", 3)]
    assert sort_by_line_number(site.table("info_rows"), "drug_name") == ["a", "b"]
    assert values(site.table("run_log"), "session_id") == [1, 1, 1, 2, 2]
    with pytest.raises(ValueError, match="unknown phase"):
        site.run(continue_stored_harvest, phase="names")


def test_finish_stopped_runs_preserves_work_list_order_after_interruption(site):
    # This synthetic description mimics the field labels of a failure log line.
    description = "x for Drug: y. Error: z"
    land(
        site,
        drug_names=make.names(
            "done", "early", "b", "untried", "refused", "a", "b", "late"
        ),
        info_rows=make.with_line_numbers(make.request("done")),
        run_log=[
            make.log_row(70, "info", make.request_log_message("done"), session_id=8)
        ],
        captures=[
            capture(1, "info", ["a"], make.info_body(1)),
            capture(2, "info", ["b"], make.info_body(2, description=description)),
            capture(3, "info", ["refused"], ERROR_RESPONSE),
            failed_capture(4, "info", ["late"]),
            failed_capture(5, "info", ["early"]),
            capture(6, "combos", ["a", 1], make.combos_body({})),
        ],
    )
    with stop_before_writing("run_log", skip=1):
        site.run(finish_stopped_runs)
    assert values(
        site.run(finish_stopped_runs).drop("drug_id", "qty", "pharmacy_id")
    ) == [
        ("adj", 1, "COMPLETED", None, None, 0, None),
        ("combos", 1, "COMPLETED", None, None, 0, None),
        ("info", 1, "FAILURE", 1, "early", 0, False),
        ("info", 2, "REQUEST", 1, "b", 1, None),
        ("info", 3, "REQUEST", 1, "refused", 0, None),
        ("info", 4, "REQUEST", 1, "a", 1, None),
        ("info", 5, "REQUEST", 1, "b", 1, None),
        ("info", 6, "FAILURE", 1, "late", 0, True),
        ("info", 7, "COMPLETED", None, None, 0, None),
        ("prices", 1, "COMPLETED", None, None, 0, None),
    ]
    assert sort_by_line_number(site.table("info_rows"), "drug_name") == [
        "done",
        "b",
        "a",
        "b",
    ]
    assert values(site.table("run_log"), "seq") == list(range(70, 81))
    failures = values(
        site.run(logged_failures), "session_id", "drug_name", "had_success"
    )
    assert failures == [(9, "early", False), (9, "late", True)]
    [line] = values(site.table("run_log").where("seq = 76"), "line")
    row_json = line.partition(FAILURE_PREFIX)[2].partition(FAILURE_NAME_LABEL)[0]
    assert json.loads(row_json)["description"] == description

    site.land(
        run_log=[make.log_row(90, "info", make.request_log_message("a"), session_id=10)]
    )
    site.run(finish_stopped_runs)
    assert values(site.table("run_log").where("seq > 90"), "phase") == ["info"] * 3


@pytest.mark.parametrize("table, skip", [("failed_requests", 0), ("run_log", 1)])
def test_repairs_repeated_failures_in_position_when_either_pass_is_interrupted(
    site, table, skip
):
    def make_failures(qty, *seqs):
        return [failed_capture(seq, "prices", ["a", 1, qty]) for seq in seqs]

    captures = [
        *make_failures(1, 1, 2),
        *make_failures(2, 3, 3),
        make_price_capture(4, qty=2),
        *make_failures(3, 5, 8),
        *make_failures(4, 6, 7),
        make_price_capture(9, qty=5, pharmacy_id=0),
        *make_failures(6, 10, 11),
        make_price_capture(12, qty=7),
        *make_failures(8, 13),
        *(
            make_price_capture(seq, qty)
            for seq, qty in enumerate([6, 3, 3, 4, 2, 1], 20)
        ),
    ]
    combos = make.with_line_numbers(make.combo_row("a", 1, "[1, 2, 3, 4, 5, 6, 7, 8]"))
    land(
        site,
        combo_rows=combos,
        price_rows=make.with_line_numbers(make.price_row(None, None)),
        captures=captures,
    )
    with stop_before_writing(table, skip):
        site.run(harvest_with_repair)
    result_df = site.run(harvest_with_repair).where("pos = 1")
    assert values(result_df, "phase", "position", "qty", "seq", "failed_seq") == [
        ("adj", 1, 30, None, None),
        ("prices", 1, 2, 4, None),
        ("prices", 3, 4, 23, 7),
        ("prices", 5, 3, 22, 8),
        ("prices", 7, 5, 9, None),
        ("prices", 9, 7, 12, None),
        ("prices", 11, 1, 25, 2),
        ("prices", 13, 6, 20, 11),
    ]
    read_table = site.workspace.section(SECTION).read
    assert values(read_table("price_rows"), "line_no") == list(range(1, 15))
    assert values(read_table("failed_requests"), "qty", "last_success_row.price") == [
        (8, "1.00")
    ]
    lines = values(parse_lines(read_table("run_log")), "seq", "phase", "kind")
    assert len({seq for seq, *_ in lines}) == len(lines)
    assert (
        "".join(kind[0] for _, phase, kind in lines if phase == "prices")
        == "FRFFRFRFRRRRC"
    )


def test_earliest_attempts_are_selected_before_shuffle(site):
    responses_df = early_answers(
        site.land(captures=[make_price_capture(1, 1)]).table("captures"), PRICES
    )
    assert (
        "WindowGroupLimit" in get_physical_plan(responses_df).partition("Exchange")[2]
    )
