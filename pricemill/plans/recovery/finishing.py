"""Resume interrupted runs by position and log the remaining work as the original runs would have.

A phase's new rows extend the next phase's work list, so every phase persists its agenda before
anything is appended. An agenda is a snapshot of the entries after the checkpoint, with their
responses. It is complete once its session is in the run log, which is written after the rows.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.staging import ScratchSpace, run_concurrently
from pricemill.phases import ADJ, PHASES, Phase
from pricemill.plans.harvest.answers import FAILED, match_request_responses
from pricemill.plans.harvest.ledger import Ledger
from pricemill.plans.harvest.session import CollectorSession, Session, rank_responses
from pricemill.plans.recovery.resume import ResumePlan
from pricemill.sources.tables import create_single_row_df
from pricemill.sources.workspace import Workspace


class InterruptedRun:
    """The remaining work of one phase's interrupted run. Call `plan`, then `finish`."""

    def __init__(self, workspace: Workspace, phase: Phase) -> None:
        self._workspace = workspace
        self._phase = phase
        self._agendas = workspace.table(f"{phase.name}_agendas")
        self._ledger = Ledger(workspace, phase)

    def plan(self) -> Session:
        """Return the session that finishes the run, writing its agenda first if it is missing."""
        if self._agendas.find(self._tag) is None:
            self._write_agenda()
        return CollectorSession(
            self._agendas.read_path(self._agendas.find(self._tag)), self._phase
        )

    def finish(self, session: Session) -> None:
        """Write the session's rows and failures, then its log, unless it is already logged."""
        if self._ledger.log.find(self._tag) is None:
            write_session = self._ledger.open()
            self._ledger.log.append(write_session(session, self._tag), self._tag)

    @cached_property
    def _tag(self) -> str:
        """The latest agenda's tag, or a new tag if none exists or a later run superseded it."""
        count = len(self._agendas.paths())
        latest_tag, next_tag = (
            f"{self._phase.name}-agenda-{number}" for number in (count, count + 1)
        )
        return latest_tag if count and not self._is_superseded(latest_tag) else next_tag

    def _is_superseded(self, tag: str) -> bool:
        log = self._ledger.log
        if (log_path := log.find(tag)) is None:
            return False
        tagged_position, latest_position = (
            lines.where(col("phase") == self._phase.name)
            .agg(F.max(struct("session_id", "seq")))
            .first()
            for lines in (log.read_path(log_path), log.read(log_phase=self._phase.name))
        )
        return tagged_position != latest_position

    def _write_agenda(self) -> None:
        keys = self._phase.request
        with ScratchSpace() as scratch:
            entries = scratch.materialize(
                ResumePlan(self._workspace, self._phase).batches(*keys)
            )
            responses = match_request_responses(
                entries, self._workspace.read("captures"), self._phase
            )
            agenda = rank_responses(
                lookup_join(entries, responses, keys, "inner"),
                entries.select("position"),
            )
            self._agendas.append(agenda, self._tag)


def _build_log_lines(session: Session) -> DataFrame:
    requests = session.turns.selectExpr(
        "turn AS line_pos",
        f"IF(outcome = '{FAILED}', 'FAILURE', 'REQUEST') AS kind",
        "batch_no",
        *session.phase.request,
        "bigint(row_count) AS rows_added",
        f"IF(outcome = '{FAILED}', rows_before > 0, NULL) AS had_success",
    )
    spark = requests.sparkSession
    completion = create_single_row_df(
        spark, line_pos=session.turn_count + 1, kind="COMPLETED", rows_added=0
    )
    return union_all([requests, completion]).withColumn(
        "phase", lit(session.phase.name)
    )


def finish_stopped_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Finish each phase's interrupted run from its checkpoint, and log it for the next restart.

    Processes the entries that the `resume_*` jobs list when this job starts, in order and including
    duplicates. New rows are appended to the stored tables, unanswered requests are added to
    `failed_requests`, and `run_log` gets a new session per phase. A rerun completes any interrupted
    work and otherwise skips a phase until another run of it has been logged.

    Returns one row per log line of those sessions: REQUEST for an entry with any response, FAILURE
    for one whose attempts failed, and a final COMPLETED. Entries never attempted have no line.
    `had_success` indicates whether the session had added rows before a failure.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    runs = [InterruptedRun(workspace, phase) for phase in PHASES]
    sessions = run_concurrently(*(run.plan for run in runs))
    for run, session in zip(runs, sessions):
        run.finish(session)
    return union_all(map(_build_log_lines, sessions)).select(
        "phase",
        "line_pos",
        "kind",
        "batch_no",
        *ADJ.request,
        "rows_added",
        "had_success",
    )
