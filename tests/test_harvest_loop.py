"""Tests that each response is stored once, in the correct position, regardless of job order."""

import random
from unittest.mock import patch

import pyarrow as pa
import pytest

from pricemill.phases import INFO
from pricemill.plans.harvest.continuation import continue_stored_harvest
from pricemill.plans.harvest.single_stages import harvest_drug_info, harvest_prices
from pricemill.plans.harvest.stored_rows import LINE_STEP
from pricemill.plans.harvest.top_up import top_up_prices_and_adjudications
from pricemill.plans.monitoring import run_logs
from pricemill.plans.recovery.finishing import finish_stopped_runs
from pricemill.plans.recovery.missed import queue_missed_requests
from pricemill.plans.recovery.repair import repair_drug_info, repair_prices
from pricemill.plans.recovery.resume import resume_info_harvest, resume_price_harvest
from pricemill.plans.upkeep.formatting import format_drug_info
from pricemill.sources.tables import Table
from tests import builders as make
from tests.builders import capture, failure_row, log_row
from tests.support import (
    arrow_schema,
    list_data_files,
    sort_by_line_number,
    get_physical_plan,
    stop_before_writing,
    values,
)


def land(site, **tables):
    """Land the given tables, defaulting any omitted work lists to empty tables."""
    defaults = dict.fromkeys(
        ["drug_names", "info_rows", "combo_rows", "price_rows"], ()
    )
    return site.land(**{**defaults, **tables})


def make_price_capture(seq, qty):
    return capture(
        seq, "prices", ["a", 1, qty], make.prices_body(make.result(5, CASH=2))
    )


def make_info_capture(seq, name, **concept_fields):
    return capture(seq, "info", [name], make.info_body(1, **concept_fields))


@pytest.mark.parametrize(
    "job",
    [
        top_up_prices_and_adjudications,
        repair_prices,
        finish_stopped_runs,
        continue_stored_harvest,
    ],
)
def test_harvest_does_not_duplicate_rows_written_by_another_job(site, job):
    land(
        site,
        combo_rows=make.with_line_numbers(make.combo_row("a", 1, "[1, 2]")),
        failed_requests=[failure_row(1, "prices", ["a", 1, 1])],
        captures=[make_price_capture(1, 1)],
    ).run(job)
    assert site.table("failed_requests").isEmpty()
    assert values(
        site.land(captures=[make_price_capture(2, 2)]).run(harvest_prices), "qty"
    ) == [1, 2]
    assert sort_by_line_number(site.table("price_rows"), "qty") == [1, 2]


def test_harvest_deduplicates_against_unformatted_landed_rows(site):
    landed_rows = [
        {**make.request(name, 1), "description": "<b>x</b>"} for name in "ab"
    ]
    captures = [
        make_info_capture(1, "a", description="<b>x</b>"),
        make_info_capture(2, "b", description="new"),
    ]
    site.land(
        drug_names=make.names("a", "b"),
        info_rows=make.with_line_numbers(*landed_rows),
        captures=captures,
    )
    site.run(format_drug_info)
    assert values(site.run(harvest_drug_info), "drug_name") == ["a", "b"]
    assert sort_by_line_number(site.table("info_rows"), "description") == [
        "x",
        "x",
        "new",
    ]


def test_recovery_after_completed_harvest_writes_no_duplicates(site):
    combo_rows = make.with_line_numbers(
        make.combo_row("a", 1, "[3, 1]"), make.combo_row("a", 1, "[2, 3, 4]")
    )
    captures = [
        make_price_capture(1, 3),
        make_price_capture(2, 2),
        make_price_capture(3, 1),
        make_info_capture(4, "y"),
        make_info_capture(5, "x"),
    ]
    land(
        site,
        drug_names=make.names("x", "y", "x"),
        combo_rows=combo_rows,
        captures=captures,
    )
    site.run(harvest_prices)
    site.run(harvest_drug_info)
    assert values(site.run(resume_price_harvest), "qty") == [4]
    assert values(
        site.run(finish_stopped_runs).where("rows_added > 0"), "drug_name"
    ) == ["x"]
    assert sort_by_line_number(site.table("price_rows"), "qty") == [1, 2, 3]
    assert sort_by_line_number(site.table("info_rows"), "drug_name") == ["x", "y"]


def test_harvest_with_only_failures_appends_to_queue_without_rewriting_it(site):
    land(
        site,
        drug_names=make.names("queued", "new"),
        failed_requests=[failure_row(7, "info", ["queued"])],
        captures=[
            make.failed_capture(len(name), "info", [name]) for name in ("queued", "new")
        ],
    )
    with stop_before_writing("run_log"):
        site.run(harvest_drug_info)
    site.run(harvest_drug_info)
    queued_requests = values(site.table("failed_requests"), "failure_id", "drug_name")
    assert queued_requests == [(7, "queued"), (9, "new")]
    assert site.workspace.table("failed_requests").version() == 0

    site.land(captures=[make_info_capture(10, "queued")]).run(harvest_drug_info)
    assert values(site.table("failed_requests"), "failure_id", "drug_name") == [
        (9, "new")
    ]


def run_recovery(site, first_id, anchors):
    """Queue each name as a failure with its anchor row, land its response and run the repair."""
    failure_rows = [
        failure_row(failure_id, "info", [name], anchor and make.request(anchor, 1))
        for failure_id, (name, anchor) in enumerate(anchors.items(), first_id)
    ]
    captures = [
        make_info_capture(seq, name) for seq, name in enumerate(anchors, first_id)
    ]
    arrow_table = pa.Table.from_pylist(failure_rows, arrow_schema("failed_requests"))
    site.workspace.table("failed_requests").append(
        site.spark.createDataFrame(arrow_table)
    )
    return site.land(captures=captures).run(repair_drug_info)


def test_repairs_avoid_shuffle_and_are_append_only_after_first_run(site):
    rng, expected_order = random.Random(4), [f"stored {n}" for n in range(6)]
    site.land(
        info_rows=make.with_line_numbers(
            *(make.request(name, 1) for name in expected_order)
        )
    )
    for first_id in (100, 200, 300):
        anchors = {
            f"new {first_id + n}": rng.choice([None, *expected_order])
            for n in range(20)
        }
        files_before = list_data_files(site.out_dir / "info_rows")
        with patch.object(
            Table, "_write", autospec=True, side_effect=Table._write
        ) as write_spy:
            repaired_df = run_recovery(site, first_id, anchors)
        [written_df] = [
            call.args[1]
            for call in write_spy.mock_calls
            if "info_rows" in call.args[0].path
        ]
        assert "Exchange" not in get_physical_plan(written_df)
        assert site.workspace.table("info_rows").version() == 1
        assert files_before < list_data_files(site.out_dir / "info_rows")

        anchor_groups = (
            [anchor, *(name for name in anchors if anchors[name] == anchor)]
            for anchor in [*expected_order, None]
        )
        expected_order = [name for group in anchor_groups for name in group if name]
        assert values(repaired_df, "position", "drug_name") == list(
            enumerate(expected_order, 1)
        )
        assert (
            sort_by_line_number(site.table("info_rows"), "drug_name") == expected_order
        )


@pytest.mark.parametrize(
    "rows",
    [
        [(-(2**63), None), (2**63 - 1, None)],
        [(-3, None), (-2, None)],
        [(LINE_STEP, None), (LINE_STEP + 2, 1)],
        [(LINE_STEP, None), (LINE_STEP + 3, 1)],
    ],
    ids=["too far apart to stretch", "negative", "room used up", "just enough room"],
)
def test_recovered_rows_are_ordered_correctly_for_edge_case_line_numbers(
    spark, site, rows
):
    info_rows = [(*row, name, 1) for row, name in zip(rows, "az", strict=True)]
    schema = "line_no long, failure_id long, drug_name string, drug_id long"
    site.workspace.table("info_rows").append(spark.createDataFrame(info_rows, schema))
    run_recovery(site, 10, {"end": None, "b": "a", "c": "a"})
    assert sort_by_line_number(site.table("info_rows"), "drug_name") == [
        "a",
        "b",
        "c",
        "z",
        "end",
    ]


def test_missed_requests_are_queued_once_and_inserted_at_correct_position(site):
    drug_names = [
        "first",
        "a",
        "lost",
        "failed",
        "queued",
        "z",
        "lost",
        "stop",
        "later",
        "twice",
    ]
    failure_message = "Request failed at row 1 for Drug: failed. Error: x"
    land(
        site,
        drug_names=make.names("twice", *drug_names),
        info_rows=make.with_line_numbers(
            *(make.request(name, 1) for name in ("a", "z", "stop"))
        ),
        combo_rows=make.with_line_numbers(make.combo_row("stop", 1, "[]")),
        failed_requests=[failure_row(7, "info", ["queued", 99])],
        run_log=[
            log_row(1, "info", make.request_log_message("lost")),
            log_row(2, "info", make.request_log_message("failed")),
            log_row(3, "info", failure_message, level="ERROR"),
            log_row(4, "info", make.request_log_message("stop")),
            log_row(5, "combos", make.request_log_message("a", 1)),
            log_row(6, "combos", make.COMPLETED),
        ],
        captures=[
            make_info_capture(seq, name)
            for seq, name in enumerate(["failed", "lost", "first"])
        ],
    )
    with stop_before_writing("failed_requests"):
        site.run(queue_missed_requests)
    assert values(site.run(queue_missed_requests).drop("qty", "pharmacy_id")) == [
        ("combos", "z", 1, "UNLOGGED", 20, None),
        ("info", "failed", None, "FAILED", 50, 10),
        ("info", "first", None, "UNLOGGED", 20, None),
        ("info", "lost", None, "ANSWERED", 40, 10),
    ]
    assert site.run(queue_missed_requests).isEmpty()
    queued_requests = values(site.table("failed_requests"), "failure_id", "drug_name")
    assert queued_requests == list(
        enumerate(["queued", "first", "lost", "failed", "z"], 7)
    )
    site.run(repair_drug_info)
    stored_names = sort_by_line_number(site.table("info_rows"), "drug_name")
    assert stored_names == ["a", "lost", "failed", "z", "stop", "first"]


def test_rotation_drops_old_sessions_for_all_readers_and_restart_prunes_partitions(
    site,
):
    sessions = [
        (phase, session_id) for phase in ("info", "adj") for session_id in (9, 10, 11)
    ]
    site.land(
        run_log=[
            log_row(seq, phase, make.request_log_message(f"{session_id}"), session_id)
            for seq, (phase, session_id) in enumerate(sessions)
        ],
        drug_names=make.names("9", "10", "11", "12"),
        info_rows=make.with_line_numbers(make.request("9")),
    )
    retained_rows = values(site.run(run_logs.rotate_run_logs))
    assert values(site.run(run_logs.session_checkpoints), "session_id") == [
        10,
        10,
        11,
        11,
    ]
    assert values(site.run(run_logs.rotate_run_logs)) == retained_rows
    assert values(site.run(resume_info_harvest), "drug_name") == ["12"]

    latest_session_df = run_logs.get_latest_session(
        site.workspace.table("run_log"), INFO
    )
    for path in site.out_dir.glob("run_log/**/*.parquet"):
        if "log_phase=info/slot=current/session_id=11" not in str(path):
            path.write_text("corrupted by the test, so that a scan of it fails")
    assert values(latest_session_df, "session_id", "seq") == [(11, 2)]


@pytest.mark.parametrize(
    "earlier", [[], [log_row(70, "info", make.request_log_message("a"), session_id=8)]]
)
def test_restart_resumes_from_written_request_log(site, earlier):
    site.land(
        drug_names=make.names(*"abcd"),
        info_rows=make.with_line_numbers(make.request("a")),
    )
    site.land(
        run_log=earlier,
        captures=[make_info_capture(1, "b"), make.failed_capture(2, "info", ["c"])],
    )
    site.run(run_logs.write_request_log)
    assert values(site.run(resume_info_harvest), "drug_name") == ["c", "d"]
    request_log_df = site.land(captures=[make_info_capture(3, "c")]).run(
        run_logs.write_request_log
    )
    assert values(request_log_df, "seq", "session_id") == [(1, 1), (2, 1), (3, 1)]
    assert values(site.run(resume_info_harvest), "drug_name") == ["d"]
    assert values(site.table("run_log"), "seq") == (
        [70, 71, 72, 73] if earlier else [1, 2, 3]
    )
