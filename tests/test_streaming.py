"""Test that streaming jobs match the batch result regardless of input order or interruptions."""

import random
import shutil
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from pricemill.jobs import JOBS
from pricemill.operators.staging import ScratchSpace
from pricemill.sources.tables import MissingTableError
from pricemill.streaming import health, ingest, prices
from tests import builders as make
from tests.support import (
    JobWorkspace,
    assert_same_records,
    read_landed_records,
    records,
    get_source_relations,
    run_reference_query,
    stop_before_writing,
    values,
)


@pytest.mark.parametrize(
    ("name", "source", "last_written"),
    [
        ("stream_adj_backlog", "captures", "adj_backlog"),
        ("stream_failure_rates", "captures", "failure_rates"),
        ("stream_ingest_captures", "captures", "ingest_log"),
        ("stream_latest_prices", "captures", "latest_prices"),
        ("stream_open_failures", "captures", "open_failures"),
        ("stream_session_progress", "run_log", "session_progress"),
    ],
)
def test_handles_out_of_order_rows_duplicates_and_restart(
    site, sample_dir, name, source, last_written
):
    rows = read_landed_records(sample_dir, source)
    random.Random(8).shuffle(rows)
    site.land(**{source: rows[:1000]}).land(**{source: rows[800:1800]})
    with stop_before_writing(last_written, skip=1):
        site.run(JOBS[name])
    site.land(**{source: rows[1500:] + rows[:100]})
    expected = run_reference_query(sample_dir, name)
    assert_same_records(records(site.run(JOBS[name])), expected)

    table_name = "newest_answers" if last_written == "ingest_log" else last_written
    parquet_df = site.spark.read.parquet(str(site.out_dir / table_name))
    if table_name == "open_failures":
        assert parquet_df.count() == sum(row["open_failures"] for row in expected)
    else:
        assert_same_records(records(parquet_df.select(*expected[0])), expected)


@pytest.mark.parametrize(
    "name", ["stream_price_rows", "stream_failure_rates", "stream_ingest_captures"]
)
def test_replaying_uncommitted_batch_is_idempotent(site, name):
    body = make.prices_body(make.result(1, COUPON=1, CASH=2))
    first, second = (make.capture(seq, "prices", ["a", 1, 1], body) for seq in (1, 2))
    site.land(captures=[second]).run(JOBS[name])
    for commit_file in site.out_dir.glob("progress/*/commits/*"):
        commit_file.unlink()
    result_df = site.land(captures=[first, second]).run(JOBS[name])
    assert_same_records(records(result_df), run_reference_query(site.data_dir, name))


def test_single_file_is_processed_once_across_micro_batches(
    spark, sample_dir, tmp_path
):
    counts = [
        prices.stream_price_rows(spark, sample_dir, tmp_path).count() for _ in range(2)
    ]
    assert counts[0] == counts[1] > 0
    assert len(list(tmp_path.glob("progress/*/commits/[0-9]"))) == 3


def test_ingestion_separates_failures_and_writes_batch_log_last(site):
    captures = [
        make.capture(1, "info", ["a"], {}),
        make.failed_capture(2, "info", ["a"]),
        make.capture(3, "probe", ["a"], {}),
    ]
    site.land(captures=captures).land(captures=captures)
    with stop_before_writing("failed_captures"):
        site.run(ingest.stream_ingest_captures)
    assert not site.workspace.table("ingest_log").exists()

    assert values(site.run(ingest.stream_ingest_captures), "seq", "answers") == [(1, 1)]
    assert values(site.table("failed_captures"), "seq") == [2]
    assert values(site.table("quarantined_captures"), "seq") == [3]
    assert list(site.out_dir.glob("newest_answers/*/phase=info"))
    log_df = site.workspace.json_table("ingest_log").read()
    assert values(log_df, "batch_id", "answered", "failed", "unknown") == [
        (0, 1, 1, 1),
        (1, 0, 0, 0),
    ]


def test_ingestion_caches_batch_and_stages_only_rejected_rows(site):
    original_materialize = ScratchSpace.materialize
    materialize_calls = []

    def spy_materialize(scratch, df):
        staged_df = original_materialize(scratch, df)
        materialize_calls.append((get_source_relations(df), values(staged_df, "seq")))
        return staged_df

    mixed_batch = [
        make.capture(5, "info", [None], {}),
        make.capture(2, "info", [None], None),
        make.capture(3, "probe", [None], {}),
        make.capture(4, "info", [None], {}, status=None),
    ]
    success_batch = [
        make.capture(1, "info", [None], {}),
        make.capture(6, None, [None], {}),
    ]
    with patch.object(ScratchSpace, "materialize", spy_materialize):
        for captures in [mixed_batch * 2, success_batch, mixed_batch, []]:
            responses_df = site.land(captures=captures).run(
                ingest.stream_ingest_captures
            )
    assert values(responses_df, "phase", "seq", "answers") == [
        (None, 6, 1),
        ("info", 5, 2),
    ]
    assert values(site.table("failed_captures"), "seq") == [2, 4]
    assert values(site.table("quarantined_captures"), "seq") == [3]
    log_df = site.workspace.json_table("ingest_log").read()
    counts = values(log_df, "batch_id", "answered", "failed", "unknown")
    assert counts == [(0, 1, 2, 1), (1, 2, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0)]
    assert materialize_calls == [
        (["InMemoryRelation"], seqs) for seqs in ([2, 3, 4], [], [], [])
    ]


def test_open_failures_handles_out_of_order_failures_and_successes(site):
    def ingest_and_get_open_seqs(*captures):
        site.land(captures=captures).run(ingest.stream_open_failures)
        return values(site.table("open_failures"), "seq")

    def make_failure(seq):
        return make.failed_capture(seq, "info", [None])

    assert ingest_and_get_open_seqs(make_failure(1)) == [1]
    assert ingest_and_get_open_seqs(make.capture(3, "info", [None], {})) == []
    assert ingest_and_get_open_seqs(
        make_failure(2), make_failure(4), make_failure(4)
    ) == [4]


def test_overwritten_source_file_is_reprocessed(site):
    site.data_dir.mkdir()
    for count in (2, 5):
        source_site = JobWorkspace(
            site.spark, site.data_dir.parent / f"version-{count}"
        )
        source_site.land(
            run_log=[
                make.log_row(seq, "info", make.request_log_message("a"))
                for seq in range(count)
            ]
        )
        shutil.copy(
            next(source_site.data_dir.glob("*/*.parquet")),
            site.data_dir / "run_log.parquet",
        )
        assert values(site.run(health.stream_session_progress), "requests") == [count]


def make_price_capture(seq, hour, *results):
    body = make.prices_body(*results)
    return make.capture(
        seq, "prices", ["a", 1, 30], body, captured_at=make.timestamp_at(hours=hour)
    )


def test_responses_are_deduplicated_and_empty_response_yields_placeholder(site):
    populated = make_price_capture(
        64, 0, make.result(1, COUPON=1.005, OTHER=1, CASH=None)
    )
    empty = make_price_capture(-1, 0)
    site.land(captures=[populated, populated]).land(
        captures=[empty, populated, {**populated, "seq": 0, "status": 503}]
    )
    observations_df = site.run(prices.stream_price_rows)
    assert values(observations_df, "seq", "pos", "pharmacy_id", "type", "price") == [
        (-1, 1, None, "COUPON", None),
        (64, 1, 1, "COUPON", Decimal("1.01")),
        (64, 2, 1, "CASH", None),
    ]
    assert values(site.table("price_observations")) == values(observations_df)


def test_latest_prices_orders_late_data_by_event_time_and_writes_result(site):
    same_key_results = [make.result(1, CASH=8), make.result(1, CASH=9)]
    site.land(
        captures=[
            make_price_capture(1, 1, make.result(1, CASH=1, GOLD=5)),
            make_price_capture(3, 3, *same_key_results),
        ]
    )
    site.land(
        captures=[
            make_price_capture(9, 2, make.result(1, CASH=2)),
            make_price_capture(2, 3, make.result(1, CASH=7)),
        ]
    )
    result_df = site.run(prices.stream_latest_prices)
    columns = ["type", "price", "seq", "previous_price"]
    assert values(result_df, *columns) == [("CASH", 9, 3, 7), ("GOLD", 5, 1, None)]
    assert values(site.table("latest_prices"), *result_df.columns) == values(result_df)


def test_backlog_table_has_one_state_per_priced_coupon(site):
    def make_adj_capture(pharmacy, hour):
        key = ["a", 1, 30, pharmacy]
        return make.capture(
            pharmacy,
            "adj",
            key,
            make.adj_body(),
            captured_at=make.timestamp_at(hours=hour),
        )

    coupons = [make.result(pharmacy, COUPON=1) for pharmacy in (1, 2, 3)]
    site.land(captures=[make_adj_capture(2, 0), make_adj_capture(4, 0)])
    site.land(captures=[make_price_capture(9, 1, *coupons, make.result(5, CASH=1))])
    site.land(captures=[make_adj_capture(3, 1)])
    result_df = site.run(prices.stream_adj_backlog)
    states = values(result_df, "pharmacy_id", "state")
    assert states == [(1, "WAITING"), (2, "OUTDATED"), (3, "CURRENT")]
    assert values(site.table("adj_backlog")) == values(result_df)


def test_failure_rates_are_aggregated_by_event_hour(site):
    status_by_seq = {0: 200, 1: None, 2: 429, 3599: 503, 3600: 200}
    captures = [
        make.capture(seq, "info", ["a"], {}, status=s)
        for seq, s in status_by_seq.items()
    ]
    site.land(captures=captures[2:]).land(captures=captures[:4])
    assert values(site.run(health.stream_failure_rates)) == [
        ("info", make.to_naive(make.timestamp_at()), 4, 3, 1, 1, 0.75),
        ("info", make.to_naive(make.timestamp_at(hours=1)), 1, 0, 0, 0, 0.0),
    ]


def test_log_line_after_completion_reopens_session(site):
    lines = [
        make.log_row(1, "info", make.request_log_message("a")[:-3]),
        make.log_row(
            2, "info", "Request failed at row None for Drug: b. Error: x", level="ERROR"
        ),
        make.log_row(3, "info", make.COMPLETED),
        make.log_row(4, "info", make.COMPLETED, session_id=2),
    ]
    site.land(run_log=lines).land(
        run_log=[*lines, {**lines[0], "seq": 100, "line": ""}]
    )
    logged_at = datetime(2024, 1, 2, 3, 4, 5, 678_000)
    assert values(site.run(health.stream_session_progress)) == [
        ("info", 1, 1, 1, logged_at, logged_at, False),
        ("info", 2, 0, 0, logged_at, logged_at, True),
    ]


def test_missing_source_raises_missing_table_error(site):
    with pytest.raises(MissingTableError, match="captures"):
        site.run(prices.stream_price_rows)
