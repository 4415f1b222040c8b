"""Persistent tables that a phase's sessions update and all other jobs read."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricemill.operators.keyed import union_all
from pricemill.operators.staging import run_concurrently
from pricemill.phases import Phase
from pricemill.plans.harvest.session import Session
from pricemill.plans.harvest.work_lists import deduplicate_entries
from pricemill.sources.schemas import STORED_COLUMNS
from pricemill.sources.workspace import Workspace, as_harvested

# Runs the tagged writes that must precede a session's log lines, then returns those lines.
LedgerEntryBuilder = Callable[[Session, str], DataFrame]


class HighWaterMarks(NamedTuple):
    """The highest ids and sequence numbers in use. `line_no` and `session_id` are per phase."""

    line_no: int
    failure_id: int
    seq: int
    session_id: int


class Ledger:
    """A phase's result table, plus the repair queue and run log shared by all phases.

    The result table is the source of truth for completed requests, whichever job wrote it.
    """

    def __init__(self, workspace: Workspace, phase: Phase) -> None:
        self._phase = phase
        self.stored = workspace.table(phase.result_table)
        self.queue = workspace.table("failed_requests")
        self.log = workspace.table("run_log")
        self._requests = workspace.known_keys(self.stored, "requests", phase.result_key)
        content_cols = STORED_COLUMNS[phase.name]
        self._rows = workspace.known_keys(
            self.stored, "rows", content_cols, as_harvested
        )

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return the requests with no stored result. `requests` must already be deduplicated."""
        return self._requests.new_among(requests)

    def remaining(self, entries: DataFrame) -> DataFrame:
        """Return one work list entry for each request with no stored result."""
        return self.unanswered(deduplicate_entries(entries, self._phase))

    def open(self) -> LedgerEntryBuilder:
        """Prefetch the state needed to write one session and return a function that writes it.

        The reads can run while the session is being built. The session becomes the latest of its
        phase. Its rows are deduplicated against stored rows, both as they are now and as they were
        before cleaning; the comparison includes price timestamps. Writes already committed with
        the same tag are skipped.
        """
        high_water_marks, filter_new_rows, queue = run_concurrently(
            self.last_numbers, self._rows.sieve, self.queue.read_or_empty
        )
        session_id = high_water_marks.session_id + 1

        def update_queue(session: Session, tag: str) -> None:
            failures = session.unqueued(queue, session_id, high_water_marks.failure_id)
            if session.row_count:
                self.queue.replace(union_all([session.unsettled(queue), failures]), tag)
            else:
                # No requests were resolved, so append to avoid rewriting the queue on empty polls.
                aligned_failures = union_all([queue.limit(0), failures])
                self.queue.append(aligned_failures, tag)

        def write_session(session: Session, tag: str) -> DataFrame:
            log_lines, *_ = run_concurrently(
                lambda: session.log_lines(session_id, high_water_marks.seq),
                lambda: self.stored.append(
                    filter_new_rows(session.stored_rows(high_water_marks.line_no)), tag
                ),
                lambda: update_queue(session, tag),
            )
            return log_lines

        return write_session

    def settle(self, session: Session) -> None:
        """Dequeue the requests that produced rows, so a repair does not write duplicates."""
        if session.row_count and self.queue.exists():
            self.queue.replace(session.unsettled(self.queue.read()))

    def last_numbers(self) -> HighWaterMarks:
        """Return the high-water marks across the result table, repair queue and run log.

        A repaired failure is no longer in the queue, but its id remains on the rows it produced.
        """
        session_id_expr = (
            f"IF(phase = '{self._phase.name}', session_id, NULL) AS session_id"
        )
        used_ids = union_all(
            [
                self.stored.read_or_empty().select("line_no", "failure_id"),
                self.queue.read_or_empty().select("failure_id"),
                self.log.read_or_empty().selectExpr("seq", session_id_expr),
            ]
        )
        max_ids = used_ids.selectExpr(
            *(f"zeroifnull(max({name}))" for name in HighWaterMarks._fields)
        )
        return HighWaterMarks(*max_ids.first())
