"""Tests for log, attempt and response monitoring. Malformed lines and bodies are synthetic."""

import json
import random
from collections import defaultdict

import pytest

from pricemill.plans.monitoring import attempts, responses, run_logs
from tests import builders as make
from tests.builders import capture, log_row
from tests.support import (
    assert_same_records,
    read_landed_records,
    records,
    run_reference_query,
    values,
)

REQUEST = ["drug_name", "drug_id", "qty", "pharmacy_id"]


def read_parsed_attempts(data_dir):
    """Yield each deduplicated attempt with its parsed body, or None if the attempt failed."""
    for attempt in {
        row["seq"]: row for row in read_landed_records(data_dir, "captures")
    }.values():
        try:
            yield attempt, (
                json.loads(attempt["body"] or "") if attempt["status"] == 200 else None
            )
        except json.JSONDecodeError:
            yield attempt, None


def test_log_lines_are_classified_by_kind(site):
    timestamp = "2024-01-02 03:04:05,678"
    kind_by_line = {
        f"{timestamp} - INFO - {make.request_log_message('a - b', 12.0)}": "REQUEST",
        f"{timestamp} - INFO - {make.request_log_message('a')} and more": "BROKEN_REQUEST",
        f"{timestamp} - INFO - said {make.request_log_message('a')}": "OTHER",
        f"{timestamp} - ERROR - Request failed at row None": "FAILURE",
        f"{timestamp} - INFO - {make.COMPLETED}": "COMPLETED",
        f"{timestamp} - INFO - {make.COMPLETED}\n": "OTHER",
        f"{timestamp} - INFO - ": "OTHER",
        f"{timestamp} - info - text": "UNPARSED",
        f"2024-13-02 03:04:05,678 - INFO - {make.request_log_message('a')}": "UNPARSED",
        "": "UNPARSED",
    }
    rows = [
        {**log_row(seq, "info", ""), "line": line}
        for seq, line in enumerate(kind_by_line)
    ]
    site.land(run_log=rows * 2).run(run_logs.parse_run_log)
    parsed_rows = records(site.table("parsed_log").orderBy("seq"))
    assert [row["kind"] for row in parsed_rows] == list(kind_by_line.values())
    assert [row["drug_id"] for row in parsed_rows if row["drug_name"]] == [12]
    for row, line in zip(parsed_rows, kind_by_line):
        assert row["message"] == (
            line if row["kind"] == "UNPARSED" else line.split(" - ", 2)[2]
        )


def test_failures_are_parsed_from_log_messages(site):
    suffixes = [
        "None for Drug: a, 'b'. c. Error: x. Error: y",
        "{} for Drug: a with ID: 1 with ID: 2. Error: ",
        "{} for Drug:  a with ID: 1, Qty: 9999999999, and Pharmacy ID: None. Error: two\nlines",
        "{} for Drug: a with ID: 1.0. Error: x",
        "{}. Error: x for Drug: cut off",
    ]
    messages = [f"Request failed at row {suffix}" for suffix in suffixes]
    site.land(
        run_log=[
            log_row(seq, "adj", message, level="ERROR")
            for seq, message in enumerate(messages)
        ]
    )
    assert values(site.run(run_logs.logged_failures).drop("phase", "session_id")) == [
        (0, "a, 'b'. c", None, None, None, "x. Error: y", False),
        (1, "a with ID: 1", 2, None, None, None, True),
        (2, " a", 1, None, None, "two\nlines", True),
        (3, "a with ID: 1.0", None, None, None, "x", True),
    ]


def test_rotation_preserves_arbitrary_phase_strings(site):
    sessions = [("a/b", 1), ("a/b", 3), ("a/b", 2), ("", 1), ("007", 1), ("ü ", 1)]
    site.land(
        run_log=[
            log_row(seq, phase, "", session_id)
            for seq, (phase, session_id) in enumerate(sessions)
        ]
    )
    assert values(
        site.run(run_logs.rotate_run_logs), "phase", "session_id", "slot"
    ) == [
        ("", 1, "current"),
        ("007", 1, "current"),
        ("a/b", 2, "previous"),
        ("a/b", 3, "current"),
        ("ü ", 1, "current"),
    ]


def test_request_log_round_trips_every_request(spark, sample_dir, site):
    request_log_df = run_logs.write_request_log(spark, sample_dir, site.out_dir)
    entries = {entry["seq"]: entry for entry in records(request_log_df)}
    assert request_log_df.count() == len(entries)
    field_counts = {"info": 1, "combos": 2, "prices": 3, "adj": 5}
    for attempt, body in read_parsed_attempts(sample_dir):
        if attempt["phase"] not in field_counts:
            continue
        entry, captured_at = entries.pop(attempt["seq"]), attempt["captured_at"]
        assert entry["logged_at"] == captured_at.replace(
            microsecond=captured_at.microsecond // 1000 * 1000
        )
        assert entry["level"] == ("ERROR" if body is None else "INFO")
        [message] = entry["message"].splitlines()
        if body is None:
            assert (
                message.startswith("Request failed")
                and str(attempt["drug_name"]) in message
            )
        else:
            request = {
                key: attempt[key]
                for key in [*REQUEST, "type"][: field_counts[attempt["phase"]]]
            }
            assert json.loads(message.removeprefix("Request parameters: ")) == request
    assert not entries

    run_log_df = site.workspace.table("run_log").read()
    lines_df = run_log_df.selectExpr(
        "capture_seq AS seq", "phase", "session_id", "line"
    )
    assert values(run_logs.parse_lines(lines_df), *request_log_df.columns) == values(
        request_log_df
    )


@pytest.mark.parametrize(
    "job", [attempts.dead_letters, attempts.failure_bursts, attempts.retry_rounds]
)
def test_attempt_jobs_match_reference_with_skewed_keys_and_long_outage(site, job):
    rng = random.Random(6)
    captures = [
        capture(
            n * 2**40 - 2**50,
            "info",
            [rng.choice(["polled", None, f"drug {n % 50}"])],
            None if 700 < n < 1400 or n > 1900 or rng.random() < 0.4 else {},
            session_id=rng.choice([1, 1, 1, n // 100]),
        )
        for n in range(2000)
    ]
    site.land(captures=captures[::-1]).land(captures=captures[::7])
    assert_same_records(
        records(site.run(job)), run_reference_query(site.data_dir, job.__name__)
    )


def test_dead_letters_reflect_late_arriving_successes_without_duplicates(site):
    site.land(captures=[make.failed_capture(5, "info", ["a"])]).run(
        attempts.dead_letters
    )
    site.land(captures=[capture(3, "info", ["b"], {})]).run(attempts.dead_letters)
    assert values(site.table("dead_letters"), "seq", "last_drug_name") == [(5, "b")]


def test_coverage_estimates_are_within_five_percent(site):
    captures = [
        capture(
            day * 10**6 + n,
            "prices",
            ["a", *key],
            {},
            captured_at=make.timestamp_at(days=day),
        )
        for day in range(3)
        for n in range(day * 10_000, day * 10_000 + 30_000)
        for key in [(n // 2, None) if n % 2 else (None, n // 2)]
    ]
    site.land(
        captures=[*captures, *captures[:999], make.failed_capture(-1, "info", ["a"])]
    )
    coverage = values(site.run(attempts.approx_daily_coverage))
    assert [row[1] for row in coverage] == [
        make.timestamp_at(days=day).date() for day in range(3)
    ]
    assert [row[2] for row in coverage] == pytest.approx([30_000] * 3, rel=0.05)
    assert [row[3] for row in coverage] == pytest.approx(
        [30_000, 40_000, 50_000], rel=0.05
    )


def test_raw_captures_are_partitioned_by_route(site):
    capture_by_route = {
        "accepted": capture(1, "info", ["a"], {"data": {}, "errors": []}),
        "errors": capture(2, "info", ["a"], {"data": {}, "errors": [None]}),
        "failed": capture(3, "info", ["a"], '{"data": {}} trailing'),
        "invalid": capture(4, "combos", ["a"], {"data": {}}),
    }
    site.land(captures=list(capture_by_route.values()) * 2).run(
        responses.route_captures
    )
    for route, attempt in capture_by_route.items():
        [partition_dir] = site.out_dir.glob(f"routed_captures/*/*/route={route}")
        partition_df = site.spark.read.parquet(str(partition_dir))
        assert values(partition_df, "drug_name", "body") == [("a", attempt["body"])]


def reference_field_drift(data_dir):
    def iter_fields(value, parent_keys=()):
        if isinstance(value, dict) and len(parent_keys) < 3:
            for key, child in value.items():
                yield ".".join((*parent_keys, key)), child
                yield from iter_fields(child, (*parent_keys, key))

    timestamps_by_field = defaultdict(dict)
    null_seqs = defaultdict(set)
    for attempt, body in read_parsed_attempts(data_dir):
        for path, value in iter_fields(body):
            timestamps_by_field[attempt["phase"], path][attempt["seq"]] = attempt[
                "captured_at"
            ]
            if value is None:
                null_seqs[attempt["phase"], path].add(attempt["seq"])
    return [
        (
            *key,
            len(timestamps),
            len(null_seqs[key]),
            min(timestamps.values()),
            max(timestamps.values()),
        )
        for key, timestamps in sorted(timestamps_by_field.items())
    ]


def test_field_drift_matches_python_reference(spark, sample_dir, site):
    drift_job = responses.response_field_drift
    assert values(drift_job(spark, sample_dir)) == reference_field_drift(sample_dir)

    bodies = [
        {"a": {"b": {"c": {"too deep": 1}}, "B": None}, "a.b": None, "": {"": "null"}},
        {"a": '{"inside": 1}', "list": [{"inside": 1}], "big": 10**60},
        {},
    ]
    site.land(
        captures=[capture(seq, "x", [], body) for seq, body in enumerate(bodies)] * 2
    )
    assert values(site.run(drift_job)) == reference_field_drift(site.data_dir)


def make_attempts(outcomes, name="a", first_seq=0, **overrides):
    """Build captures with gaps in `seq` from a string of `+` (success) and `-` (failure)."""
    return [
        capture(
            first_seq + 10 * index,
            "info",
            [name],
            {} if outcome == "+" else None,
            **overrides,
        )
        for index, outcome in enumerate(outcomes)
    ]


def test_burst_requires_three_consecutive_failures_in_one_session(site):
    captures = make_attempts("--+---+----") + make_attempts(
        "+-", first_seq=85, session_id=2
    )
    site.land(captures=captures + captures[:2])
    columns = ["first_seq", "last_seq", "failures", "recovered", "ended_at"]
    assert values(site.run(attempts.failure_bursts), *columns) == [
        (30, 50, 3, True, make.to_naive(make.timestamp_at(seconds=50))),
        (70, 100, 4, False, make.to_naive(make.timestamp_at(seconds=100))),
    ]


def test_retry_count_resets_after_each_success(site):
    captures = make_attempts("--+-") + make_attempts("-", None, 1)
    captures += make_attempts("-", None, 2, session_id=2)
    assert values(site.land(captures=captures * 2).run(attempts.retry_rounds)) == [
        ("info", 1, 3, 0, 2, 1),
        ("info", 2, 2, 0, 1, 1),
        ("info", 3, 1, 1, 0, 0),
    ]


def test_failure_message_references_last_success_in_same_session(site):
    site.land(
        captures=make_attempts("-+-") + make_attempts("-", first_seq=15, session_id=2)
    )
    failures_df = site.run(run_logs.write_request_log).where("level = 'ERROR'")
    rows = [
        (seq, message.split()[4])
        for seq, message in values(failures_df, "seq", "message")
    ]
    assert rows == [(0, "None"), (15, "None"), (20, "10")]


def test_checkpoints_use_last_line_for_completion_and_skip_truncated_requests(site):
    messages_by_session = {
        1: [make.request_log_message("a"), make.COMPLETED],
        2: [
            make.request_log_message("a"),
            make.request_log_message("b", 12.0),
            make.COMPLETED,
            make.request_log_message("c")[:-1],
        ],
        3: ["started"],
    }
    log_rows = [
        log_row(10 * session_id + index, "info", message, session_id)
        for session_id, messages in messages_by_session.items()
        for index, message in enumerate(messages)
    ]
    columns = [
        "session_id",
        "line_count",
        "completed",
        "checkpoint_seq",
        "drug_name",
        "drug_id",
    ]
    site.land(run_log=log_rows[::-1] * 2)
    assert values(site.run(run_logs.session_checkpoints), *columns) == [
        (1, 2, True, None, None, None),
        (2, 4, False, 21, "b", 12),
        (3, 1, False, None, None, None),
    ]


def test_price_entries_are_classified_by_first_matching_rule(site):
    no_pharmacy_result = {**make.result(1, cash=None), "pharmacy": None}
    body = make.prices_body(
        no_pharmacy_result,
        make.result(1, CASH=1, cash=None, GOLD=None),
        make.result(2, CASH=0),
    )
    captures = [capture(seq, "prices", [None], body) for seq in (1, 1, 2)]
    site.land(captures=[*captures, capture(3, "prices", [None], body, status=503)])
    assert values(site.run(responses.price_entry_census)) == [
        ("CASH", "KEPT", 4, 2),
        ("GOLD", "NO_AMOUNT", 2, 2),
        ("cash", "NO_PHARMACY", 2, 2),
        ("cash", "OTHER_TYPE", 2, 2),
    ]
