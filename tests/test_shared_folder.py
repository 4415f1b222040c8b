"""Test that jobs sharing an output directory build on each other's results."""

from pricemill.plans.harvest import single_stages
from pricemill.plans.monitoring.run_logs import logged_failures
from pricemill.plans.quality.reconciliation import stage_reconcile
from pricemill.plans.recovery import anchors, backlog, repair, resume
from pricemill.plans.upkeep import formatting, images, merging
from tests import builders as make
from tests.builders import capture, failed_capture, failure_row
from tests.support import sort_by_line_number, stop_before_writing, values


def test_stages_read_upstream_output_and_resume_uses_run_log(site):
    captures = [
        capture(1, "info", ["a"], make.info_body(1)),
        capture(
            2,
            "combos",
            ["a", 1],
            make.combos_body({"a": make.equivalents_entry(vial={"5": (2, [30])})}),
        ),
        capture(3, "prices", ["a", 2, 30], make.prices_body(make.result(5, COUPON=1))),
        capture(4, "adj", ["a", 2, 30, 5], make.adj_body()),
    ]
    interrupted_log_row = make.log_row(
        70, "info", make.request_log_message("gone"), session_id=8
    )
    site.land(
        drug_names=make.names("a"), captures=captures, run_log=[interrupted_log_row]
    )
    for job, remaining in [
        (single_stages.harvest_drug_info, [("combos", "a", 1, None, None)]),
        (single_stages.harvest_drug_combos, [("prices", "a", 2, 30, None)]),
        (single_stages.harvest_prices, [("adj", "a", 2, 30, 5)]),
        (single_stages.harvest_adjudications, []),
    ]:
        site.run(job)
        assert values(site.run(backlog.remaining_work)) == remaining

    assert values(site.run(stage_reconcile), "complete") == [True] * 4
    assert values(site.table("run_log"), "seq") == list(range(70, 79))
    site.land(drug_names=[{"line_no": 20, "drug_name": "b"}])
    assert values(site.run(resume.resume_info_harvest), "drug_name") == ["b"]


def test_repair_inserts_failed_harvest_requests_at_expected_positions(site):
    def make_success(seq, qty):
        return capture(
            seq,
            "prices",
            ["a", 1, qty],
            make.prices_body(make.result(5, CASH=2, GOLD=1)),
        )

    def make_failure(seq):
        return failed_capture(seq, "prices", ["a", 1, seq])

    captures = [
        make_failure(1),
        make_success(2, 2),
        make_failure(3),
        make_failure(4),
        make_failure(5),
        make_success(6, 6),
        make_failure(7),
    ]
    site.land(
        combo_rows=make.with_line_numbers(
            make.combo_row("a", 1, "[1, 2, 3, 4, 5, 6, 7]")
        ),
        captures=captures,
    )
    site.run(single_stages.harvest_prices)
    groups_df = site.run(anchors.failed_groups).selectExpr("requests.qty", "has_anchor")
    assert values(groups_df) == [([1], False), ([3, 4, 5], True), ([7], True)]
    assert values(site.run(logged_failures).where("NOT had_success"), "qty") == [1]

    site.land(captures=[make_success(8, 5)]).run(single_stages.harvest_prices)
    assert values(site.table("failed_requests"), "qty") == [1, 3, 4, 7]
    site.land(
        captures=[make_success(9, 4), make_success(10, 3), make_success(11, 1)]
    ).run(repair.repair_prices)
    stored_df = site.table("price_rows").where("type = 'GOLD'")
    assert sort_by_line_number(stored_df, "qty") == [2, 3, 4, 6, 5, 1]
    assert values(site.table("failed_requests"), "qty") == [7]


def test_requests_needing_no_capture_are_logged_individually(site):
    site.land(
        price_rows=make.with_line_numbers(
            *(make.price_row(None, None, qty=n) for n in (1, 2))
        ),
        captures=[],
    )
    site.run(single_stages.harvest_adjudications)
    assert values(site.table("run_log"), "seq") == [1, 2, 3]


def test_rerunning_interrupted_info_repair_after_cleaning_adds_no_duplicates(site):
    anchor_row = {**make.request("a", 1), "description": "<b>x</b>"}
    failures = [
        failure_row(1, "info", ["b"], anchor_row),
        failure_row(2, "info", ["refused"], anchor_row),
    ]
    captures = [
        capture(1, "info", ["b"], make.info_body(2)),
        capture(2, "info", ["refused"], {"errors": [{}]}),
    ]
    site.land(
        info_rows=make.with_line_numbers(anchor_row, make.request("c", 3)),
        captures=captures,
    )
    with stop_before_writing("failed_requests"):
        site.land(failed_requests=failures).run(repair.repair_drug_info)
    site.run(formatting.format_drug_info)
    repaired_df = site.run(repair.repair_drug_info)
    assert values(
        repaired_df, "position", "line_no", "failure_id", "drug_name", "description"
    ) == [
        (1, 10, None, "a", "x"),
        (2, None, 1, "b", None),
        (3, 20, None, "c", None),
    ]


def test_rerunning_interrupted_adj_repair_after_restoring_bins_adds_no_duplicates(site):
    stored_rows = [
        {**make.request("a", 1, 1, pharmacy), "bin": "000123"}
        for pharmacy in (0, 1, 2, 3)
    ]
    anchor_rows = [stored_rows[0], {**stored_rows[1], "bin": "123"}, stored_rows[2]]
    site.land(
        adj_rows=make.with_line_numbers(*stored_rows),
        failed_requests=[
            failure_row(n, "adj", ["a", 1, 1, n], row)
            for n, row in enumerate(anchor_rows, 7)
        ],
        captures=[
            capture(n, "adj", ["a", 1, 1, n], make.adj_body()) for n in (7, 8, 9)
        ],
    )
    with stop_before_writing("failed_requests"):
        site.run(repair.repair_adjudications)
    site.run(formatting.restore_bin_zeros)
    repaired_rows = values(
        site.run(repair.repair_adjudications), "position", "pharmacy_id"
    )
    assert repaired_rows == list(enumerate([0, 1, 2, 9, 3, 7, 8], 1))


def test_cleaning_does_not_affect_anchors_pending_images_or_upsert_status(site):
    url = "https://h.example/p/a.png"
    row = {**make.request("a", 1), "description": "<b>x</b>", "image_url": url}
    choice = {
        "id": 1,
        "display_info": {"has_images": True},
        "image_transparent": {"src": url},
    }
    body = make.info_body(1, description="<b>x</b>", choices=[choice])
    site.land(
        drug_names=make.names("a"),
        info_rows=make.with_line_numbers(row),
        failed_requests=[failure_row(1, "info", ["b"], row)],
        captures=[capture(1, "info", ["a"], body)],
    )
    site.run(formatting.format_drug_info)
    site.run(images.localize_image_urls)
    assert values(site.run(anchors.match_anchors), "verdict") == ["UNIQUE"]
    assert values(site.run(images.pending_image_downloads), "image_url") == [url]
    assert values(site.run(merging.upsert_drug_info), "change") == ["UNCHANGED"]
