"""Find and queue missed requests: those before the checkpoint with no results or queue entry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from pricemill.operators.bloom import bloom_prefilter
from pricemill.operators.keyed import earliest, lookup_join, union_all, drop_null_rows
from pricemill.operators.ordered import Sequences, max_before, with_row_number
from pricemill.operators.staging import ScratchSpace, materialize, run_concurrently
from pricemill.phases import REQUEST_KEY, PHASES, Phase
from pricemill.plans.harvest.ledger import Ledger
from pricemill.plans.harvest.work_lists import request_key_exprs, work_list
from pricemill.plans.monitoring.run_logs import parse_failures, parse_lines
from pricemill.plans.recovery.resume import ResumePlan
from pricemill.sources.schemas import RESULT_COLUMNS
from pricemill.sources.workspace import Workspace, as_harvested


def find_unfinished_requests(
    entries_df: DataFrame, stored_df: DataFrame, phase: Phase, scratch: ScratchSpace
) -> DataFrame:
    """Return each unfinished request's first entry, anchored to the previous finished request."""
    last_lines_df = stored_df.groupBy(*phase.result_key).agg(
        F.max("line_no").alias("last_line_no")
    )
    joined_df = scratch.materialize(
        lookup_join(entries_df, last_lines_df, phase.result_key)
    )
    finished_entry = expr(
        "IF(last_line_no IS NULL, NULL, struct(line_no, pos, last_line_no))"
    )
    unfinished_df = (
        Sequences.of(
            joined_df.withColumn("phase", lit(phase.name)),
            ["phase"],
            ["line_no", "pos"],
        )
        .with_running(done=max_before(finished_entry))
        .rows.where("last_line_no IS NULL")
        .selectExpr(
            *phase.request, "line_no", "pos", "done.last_line_no AS anchor_line_no"
        )
    )
    return earliest(
        drop_null_rows(unfinished_df, phase.request), phase.request, ["line_no", "pos"]
    )


def get_logged_outcomes(run_log_df: DataFrame, phase: Phase) -> DataFrame:
    """Return the latest logged outcome, ANSWERED or FAILED, for each request in the log."""
    phase_log_df = run_log_df.where(col("phase") == phase.name)
    answered_df = parse_lines(phase_log_df).where("kind = 'REQUEST'")
    events_df = union_all(
        df.selectExpr(*phase.request, "seq", f"{failed} AS failed")
        for df, failed in [(answered_df, False), (parse_failures(phase_log_df), True)]
    )
    latest_outcome = expr("IF(max_by(failed, seq), 'FAILED', 'ANSWERED') AS evidence")
    return events_df.groupBy(*phase.request).agg(latest_outcome)


def _find_missed_requests(workspace: Workspace, phase: Phase) -> DataFrame:
    ledger = Ledger(workspace, phase)
    keys = phase.request
    queued_df = ledger.queue.read_or_empty().where(col("phase") == phase.name)
    pending_df = (
        ResumePlan(workspace, phase)
        .work.select(*keys)
        .union(queued_df.select(*keys))
        .distinct()
    )
    outcomes_df = get_logged_outcomes(
        ledger.log.read_or_empty(log_phase=phase.name), phase
    )
    entries_df = work_list(workspace, phase)
    stored_df = ledger.stored.read_or_empty()
    with ScratchSpace() as scratch:
        unfinished_df = find_unfinished_requests(entries_df, stored_df, phase, scratch)
        missed_df = (
            lookup_join(
                lookup_join(unfinished_df, pending_df, keys, "left_anti"),
                outcomes_df,
                keys,
            )
            .fillna("UNLOGGED", ["evidence"])
            .selectExpr(
                *request_key_exprs(phase),
                "evidence",
                "line_no",
                "pos",
                "anchor_line_no",
            )
        )
        return materialize(
            missed_df.where("phase <> 'combos' OR evidence <> 'ANSWERED'")
        )


def _to_failure_records(
    workspace: Workspace, phase: Phase, missed: DataFrame
) -> tuple[DataFrame, int]:
    """Return the missed requests joined to their anchor rows, and the phase's max failure ID."""
    ledger = Ledger(workspace, phase)
    last_ids = ledger.last_numbers()
    anchors_df = as_harvested(ledger.stored.read_or_empty()).select(
        col("line_no").alias("anchor_line_no"),
        struct(*RESULT_COLUMNS[phase.name]).alias("last_success_row"),
    )
    anchored_df = lookup_join(
        missed,
        bloom_prefilter(anchors_df, missed, ["anchor_line_no"]),
        ["anchor_line_no"],
    )
    step_expr = f"{PHASES.index(phase)} AS step"
    return (
        anchored_df.selectExpr("*", step_expr, f"{last_ids.session_id}L AS session_id"),
        last_ids.failure_id,
    )


def queue_missed_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue requests that have no results and that neither a restart nor a repair would pick up.

    Requests are appended to `failed_requests` in a single write, in work-list order. Each is
    anchored to the last row of the nearest finished request before its first entry, so a repair
    inserts its results at the original position. Coupons without a pharmacy are excluded, as are
    combos requests logged as answered, since those responses can legitimately be empty.

    Returns each request with its latest logged outcome in `evidence` (ANSWERED, FAILED or
    UNLOGGED) and the line numbers of its first entry and its anchor.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    phase_dfs = run_concurrently(
        *(partial(_find_missed_requests, workspace, phase) for phase in PHASES)
    )
    missed_df = union_all(phase_dfs)
    if missed_count := missed_df.count():
        tasks = [
            partial(_to_failure_records, workspace, *args)
            for args in zip(PHASES, phase_dfs)
        ]
        failure_dfs, max_failure_ids = zip(*run_concurrently(*tasks))
        order_by = ["step", "line_no", "pos"]
        next_id = max(max_failure_ids) + 1
        anchored_df = materialize(union_all(failure_dfs))
        records_df = with_row_number(
            anchored_df, order_by, "failure_id", next_id, row_count=missed_count
        ).selectExpr(
            "*",
            "current_timestamp() AS failed_at",
            "IF(phase = 'adj', 'COUPON', NULL) AS type",
            "concat('no stored result, ', lower(evidence)) AS error",
        )
        queue_table = workspace.table("failed_requests")
        queue_table.append(records_df.select(*queue_table.columns))
    return missed_df.select(*REQUEST_KEY, "evidence", "line_no", "anchor_line_no")
