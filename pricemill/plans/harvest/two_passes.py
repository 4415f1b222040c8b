"""Run a full harvest into empty tables, repairing failed requests before logging completion.

Each pass first persists the selected responses, then derives the result rows, followed by the
repair queue and the log. Every write is tagged with its pass, so a restart skips completed writes.
The phases are independent here and run concurrently.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, dense_rank, desc, row_number, when

from pricemill.operators.keyed import union_all, drop_null_rows
from pricemill.operators.staging import ScratchSpace, run_concurrently
from pricemill.phases import ADJ, COMBOS, PHASES, Phase
from pricemill.plans.harvest.answers import (
    FAILED,
    match_request_responses,
    parse_responses,
)
from pricemill.plans.harvest.session import CollectorSession, Session, rank_responses
from pricemill.plans.harvest.stored_rows import to_stored_rows
from pricemill.plans.harvest.work_lists import request_key_exprs, work_list
from pricemill.plans.recovery.insertion import insert_after_anchors
from pricemill.plans.recovery.repair import get_recovered_responses
from pricemill.sources.tables import Table
from pricemill.sources.workspace import Workspace

SECTION = "with_repair"

# A request is queued for repair after this many failed attempts.
MAX_ATTEMPTS = 2

_FIRST_PASS, _REPAIR = "first-pass", "repair"
_SESSION_ID = 1


def early_answers(captures: DataFrame, phase: Phase) -> DataFrame:
    """Return each request's first non-failed response within its first `MAX_ATTEMPTS` attempts.

    Falls back to the last of those attempts if they all failed. Spark applies the rank limit in
    each task before the shuffle, so a frequently polled request does not cause skew.
    """
    request_window = Window.partitionBy(*phase.request)
    response_seq = when(col("outcome") != FAILED, col("seq"))
    priority_window = request_window.orderBy(response_seq.asc_nulls_last(), desc("seq"))
    return (
        parse_responses(drop_null_rows(captures, phase.request), phase)
        .withColumn("attempt", dense_rank().over(request_window.orderBy("seq")))
        .where(col("attempt") <= MAX_ATTEMPTS)
        .withColumn("choice", row_number().over(priority_window))
        .where("choice = 1")
        .drop("attempt", "choice")
    )


def _write_ranked_responses(
    table: Table, responses: DataFrame, sort_columns: list[str], tag: str
) -> DataFrame:
    with ScratchSpace() as scratch:
        staged = scratch.materialize(responses)
        return table.replace(rank_responses(staged, staged.select(*sort_columns)), tag)


def _run_first_pass(
    given: Workspace, fresh: Workspace, phase: Phase
) -> tuple[Session, DataFrame]:
    """Run a phase's first pass and return its session and persisted result rows."""
    responses = match_request_responses(
        work_list(given, phase), given.read("captures"), phase, early_answers
    )
    table = fresh.table(f"{phase.name}_first_answers")
    sort_columns = ["seq", *phase.request]
    session = CollectorSession(
        _write_ranked_responses(table, responses, sort_columns, _FIRST_PASS), phase
    )
    lineage_columns = ["seq", "pos", *["request_drug_id"] * (phase is COMBOS)]
    rows = session.stored_rows(0, "bigint(NULL) AS failure_id", *lineage_columns)
    return session, fresh.table(phase.result_table).replace(rows, _FIRST_PASS)


def _run_repair_pass(
    fresh: Workspace, queue: DataFrame, phase: Phase, first_rows: DataFrame
) -> tuple[Session, DataFrame]:
    """Run a phase's repair pass and return its session and the full persisted result table."""
    recovered = get_recovered_responses(
        queue, fresh.read("captures"), first_rows, phase
    )
    table = fresh.table(f"{phase.name}_late_answers")
    responses = _write_ranked_responses(table, recovered, ["failure_id"], _REPAIR)
    rows = insert_after_anchors(first_rows, to_stored_rows(responses, phase))
    stored_rows = fresh.table(phase.result_table).replace(rows, _REPAIR)
    return Session(responses, phase), stored_rows


def _build_run_log(
    sessions: Sequence[Session],
    build_lines: Callable[[Session, int, int], DataFrame],
    last_seq: int,
) -> tuple[DataFrame, int]:
    """Return the sessions' log lines, numbered after `last_seq`, and an upper bound on `seq`."""
    *offsets, end_seq = accumulate(
        (session.turn_count + 1 for session in sessions), initial=last_seq
    )
    return (
        union_all(
            build_lines(session, _SESSION_ID, offset)
            for session, offset in zip(sessions, offsets)
        ),
        end_seq,
    )


def _select_lineage(phase: Phase, rows: DataFrame) -> DataFrame:
    if phase is COMBOS:
        rows = rows.withColumn("drug_id", col("request_drug_id"))
    return rows.selectExpr(
        *request_key_exprs(phase),
        "line_no AS position",
        "seq",
        "pos",
        "failure_id AS failed_seq",
    )


def harvest_with_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Harvest every work list from scratch, then repair requests that failed twice.

    The first pass uses each request's first capture, or its second if the first failed, and writes
    the rows in capture order. A failed request is queued under the `seq` of its last attempt in
    that pass, anchored to the last row written before it. The repair pass inserts the rows of its
    latest response after that anchor, or at the end if the anchor is missing or ambiguous.

    The four stored tables, `failed_requests` and `run_log` start empty in `out_dir/with_repair`,
    which other jobs can use as their output directory. A rerun only completes interrupted work.
    Returns each final row's `position`, request, capture and, if it was repaired, `failed_seq`.
    """
    source = Workspace(spark, data_dir, out_dir)
    target = source.section(SECTION)
    queue = target.table("failed_requests")
    log = target.table("run_log")

    sessions, results = zip(
        *run_concurrently(
            *(partial(_run_first_pass, source, target, p) for p in PHASES)
        )
    )
    failures = union_all(
        session.queue_rows(_SESSION_ID, col("seq")) for session in sessions
    )
    log_lines, last_seq = _build_run_log(sessions, Session.request_lines, last_seq=0)
    queued, _ = run_concurrently(
        partial(queue.replace, failures, _FIRST_PASS),
        partial(log.replace, log_lines, _FIRST_PASS),
    )

    repair_tasks = [
        partial(_run_repair_pass, target, queued, phase, rows)
        for phase, rows in zip(PHASES, results)
    ]
    sessions, results = zip(*run_concurrently(*repair_tasks))
    repaired_ids = union_all(session.turns.select("failure_id") for session in sessions)
    queue.replace(queued.join(repaired_ids, "failure_id", "left_anti"), _REPAIR)
    log_lines, _ = _build_run_log(sessions, Session.log_lines, last_seq)
    log.append(log_lines, _REPAIR)

    lineage = union_all(map(_select_lineage, PHASES, results))
    return lineage.select("phase", "position", *ADJ.request, "seq", "pos", "failed_seq")
