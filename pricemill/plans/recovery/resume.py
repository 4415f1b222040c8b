"""Resume an interrupted run from its checkpoint, the last request known to have a response.

The checkpoint is the last complete request logged by the phase's latest session. If that session
finished or logged no such request, the last stored row is used instead. A phase with no stored rows
restarts from the beginning. If the checkpoint is not on the work list, no work is scheduled because
the resume position cannot be determined.

Each job overwrites `PHASE_batches` with the remaining work-list entries and records the checkpoint
in `reports/PHASE_restart`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, max_by

from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.ordered import Sequences, min_after, with_row_number
from pricemill.operators.staging import materialize, run_concurrently
from pricemill.phases import (
    ADJ,
    REQUEST_KEY,
    COMBOS,
    INFO,
    PHASE_NAMES,
    PHASES,
    PRICES,
    Phase,
)
from pricemill.plans.harvest.work_lists import extract_entries, work_list
from pricemill.plans.monitoring.run_logs import (
    SESSION_KEY,
    extract_checkpoints,
    get_latest_session,
)
from pricemill.sources.tables import Table
from pricemill.sources.workspace import Workspace

# Number of requests the collector sends per batch.
BATCH_SIZE = 100


class Checkpoint(NamedTuple):
    """The request at which a run stopped, and the source it was read from (`log` or `results`)."""

    source: str
    request: dict[str, object]


def batch_no() -> Column:
    """Return the 1-based batch number for a row's `position`."""
    return expr(f"(position - 1) DIV {BATCH_SIZE} + 1 AS batch_no")


def find_checkpoint(
    run_log: Table, results_df: DataFrame, phase: Phase
) -> Checkpoint | None:
    """Return the phase's checkpoint, or None if it has no stored results."""
    keys = phase.result_key
    session, last_row = run_concurrently(
        extract_checkpoints(get_latest_session(run_log, phase)).first,
        results_df.orderBy(desc("line_no")).select(*keys).first,
    )
    if last_row is None:
        return None
    if session is not None and session.checkpoint_seq is not None:
        return Checkpoint("log", {column: session[column] for column in keys})
    return Checkpoint("results", last_row.asDict())


def entries_after(
    entries_df: DataFrame, checkpoint: Checkpoint, phase: Phase
) -> DataFrame | None:
    """Return the work-list entries after the checkpoint, or None if the checkpoint is not listed.

    A duplicate drug name resumes after its first occurrence, and a duplicate pack after its last.
    """
    matching_df = entries_df
    for column, value in checkpoint.request.items():
        matching_df = matching_df.where(col(column).eqNullSafe(value))
    positions_df = matching_df.select("line_no", "pos")
    position = positions_df.orderBy(
        "line_no", "pos", ascending=phase.resumes_after_first
    ).first()
    if position is None:
        return None
    line_no, pos = position
    return entries_df.where(
        f"line_no >= {line_no} AND (line_no > {line_no} OR pos > {pos})"
    )


class ResumePlan:
    """A phase's `checkpoint`, whether it is on the work list (`is_listed`), and remaining `work`."""

    def __init__(self, workspace: Workspace, phase: Phase) -> None:
        entries_df = work_list(workspace, phase)
        results_df = workspace.read_or_empty(phase.result_table)
        self.checkpoint, self._entry_count = run_concurrently(
            lambda: find_checkpoint(workspace.table("run_log"), results_df, phase),
            entries_df.count,
        )
        remaining_df = (
            entries_after(entries_df, self.checkpoint, phase)
            if self.checkpoint
            else entries_df
        )
        self.is_listed = self.checkpoint is not None and remaining_df is not None
        self.work = entries_df.limit(0) if remaining_df is None else remaining_df

    def batches(self, *columns: str) -> DataFrame:
        """Return `position`, `batch_no` and the given columns for the remaining entries."""
        numbered_df = with_row_number(
            self.work, ["line_no", "pos"], "position", row_count=self._entry_count
        )
        return numbered_df.select("position", batch_no(), *columns)


def _resume_phase(workspace: Workspace, phase: Phase, columns: list[str]) -> DataFrame:
    plan = ResumePlan(workspace, phase)

    def write_report() -> None:
        source, request = plan.checkpoint or ("none", {})
        report_name = f"{phase.name}_restart"
        workspace.report(
            report_name, source=source, on_work_list=plan.is_listed, **request
        )

    def write_batches() -> DataFrame:
        batches_df = plan.batches("line_no", *columns)
        return workspace.table(f"{phase.name}_batches").replace(batches_df)

    return run_concurrently(write_batches, write_report)[0]


def resume_info_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch the drug names remaining after the checkpoint of an interrupted info run."""
    return _resume_phase(Workspace(spark, data_dir, out_dir), INFO, ["drug_name"])


def resume_combo_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch the drugs remaining after the checkpoint of an interrupted combos run."""
    return _resume_phase(
        Workspace(spark, data_dir, out_dir), COMBOS, ["drug_name", "drug_id"]
    )


def resume_price_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch the packs remaining after the checkpoint of an interrupted prices run."""
    return _resume_phase(
        Workspace(spark, data_dir, out_dir), PRICES, ["drug_id", "drug_name", "qty"]
    )


def resume_adj_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch the coupon prices remaining after the checkpoint of an interrupted adj run."""
    columns = ["drug_id", "drug_name", "qty", "pharmacy_id"]
    return _resume_phase(Workspace(spark, data_dir, out_dir), ADJ, columns)


def verify_checkpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that each interrupted session's checkpoint is still on its phase's work list.

    A session whose checkpoint is not `found` cannot be resumed by position.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    run_log_df = workspace.read("run_log").where(col("phase").isin(*PHASE_NAMES))
    checkpoints_df = materialize(
        extract_checkpoints(run_log_df).where("checkpoint_seq IS NOT NULL")
    )

    def verify_phase(phase: Phase) -> DataFrame:
        keys = phase.request
        sessions_df = checkpoints_df.where(col("phase") == phase.name)
        entries_df = extract_entries(workspace.read_or_empty(phase.input_table), phase)
        matched_df = lookup_join(
            entries_df, sessions_df.select(*keys).distinct(), keys, "left_semi"
        )
        return lookup_join(
            sessions_df, matched_df.selectExpr(*keys, "true AS found").distinct(), keys
        )

    return union_all(map(verify_phase, PHASES)).selectExpr(
        *SESSION_KEY, "checkpoint_seq", "found IS NOT NULL AS found"
    )


def request_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the first and last work-list occurrence of each info and adj request.

    `next_line_no` is the entry after the last occurrence, where a run stopped there would resume.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    entries_df = union_all(
        work_list(workspace, phase).withColumn("phase", lit(phase.name))
        for phase in (INFO, ADJ)
    )
    return (
        Sequences.of(entries_df, ["phase"], ["line_no"])
        .with_running(next_line_no=min_after("line_no"))
        .rows.groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("occurrences"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            max_by("next_line_no", "line_no").alias("next_line_no"),
        )
    )
