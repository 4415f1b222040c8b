"""Run a single harvest phase so that it can be resumed after an interruption at any point.

Each run is a session. It first persists the selected responses, then derives all other outputs
from that write: result rows, errors, quarantine, failures and the log. The outputs are tagged with
the session and written concurrently, except for the log, which is written after all the others.
After an interruption, the next run finishes the incomplete session from its stored responses,
skipping completed writes, before processing new requests.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricemill.operators.staging import materialize, run_concurrently
from pricemill.phases import ADJ, COMBOS, INFO, PRICES, Phase
from pricemill.plans.harvest.answers import (
    ACCEPTED,
    ERROR,
    FAILED,
    QUARANTINED,
    explode_result_rows,
)
from pricemill.plans.harvest.ledger import LedgerEntryBuilder, Ledger
from pricemill.plans.harvest.session import Session, turns_for
from pricemill.plans.harvest.work_lists import deduplicate_entries
from pricemill.sources.schemas import LANDED_SCHEMAS
from pricemill.sources.workspace import Workspace

RESULT_SCHEMAS = {
    INFO: """drug_name string, drug_id bigint, drug_class string, sub_name string, schedule int,
        description string, image_url string, seq bigint""",
    COMBOS: """drug_name string, request_drug_id bigint, pos int, drug_id bigint,
        generic_status string, form string, dosage string, qtys array<int>, seq bigint""",
    PRICES: """drug_id bigint, drug_name string, qty int, pos int, pharmacy_id bigint,
        pharmacy_name string, type string, price decimal(12,2), price_status string, seq bigint""",
    ADJ: """drug_name string, drug_id bigint, qty int, pharmacy_id bigint, group_id string,
        bin string, pcn string, type string, outcome string, seq bigint""",
}


def _filter_completed_responses(answers: DataFrame) -> DataFrame:
    return answers.where(col("outcome").isin(*ACCEPTED, ERROR))


class Stage:
    """The output tables of a phase. `tidy` optionally transforms result rows before writing."""

    def __init__(
        self,
        workspace: Workspace,
        phase: Phase,
        tidy: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.phase = phase
        self.answers = workspace.table(f"{phase.name}_answers")
        self.results = workspace.table(phase.name, RESULT_SCHEMAS[phase])
        self.errors = workspace.table(
            "info_errors", "drug_name string, err_msg string, seq bigint"
        )
        self.quarantine = workspace.table(f"{phase.name}_quarantine")
        self.failed = workspace.table(f"{phase.name}_failed")
        self.log = workspace.table(f"{phase.name}_log", LANDED_SCHEMAS["run_log"])
        self._done = workspace.known_keys(
            self.answers, "done", phase.request, _filter_completed_responses
        )
        self._tidy = tidy

    def is_complete(self) -> bool:
        """Return whether at least one session exists and the latest has logged its completion."""
        session_count = self._sessions()
        return session_count > 0 and self.log.find(self._tag(session_count)) is not None

    def undone(self, entries: DataFrame) -> DataFrame:
        """Return one entry per pending request, including failed and quarantined requests."""
        return self._done.new_among(deduplicate_entries(entries, self.phase))

    def run(self, entries: DataFrame, captures: DataFrame) -> None:
        """Process the pending requests (see `undone`) in work-list order."""
        if self.answers.exists():
            self.finish_interrupted()
            entries = materialize(self.undone(entries))
        self.record(partial(turns_for, entries, captures, self.phase))

    def finish_interrupted(self) -> None:
        """Complete the remaining writes of the latest session if it was interrupted."""
        if (session_number := self._sessions()) and not self.is_complete():
            stored_responses = self.answers.read_path(
                self.answers.find(self._tag(session_number))
            )
            self._publish(stored_responses, session_number, self._open(session_number))

    def record(self, build_ranked_responses: Callable[[], DataFrame]) -> DataFrame:
        """Record a new session from `rank_responses` output and return the persisted responses."""
        session_number = self._sessions() + 1
        stored_responses, build_ledger_entry = run_concurrently(
            lambda: self.answers.append(
                build_ranked_responses(), self._tag(session_number)
            ),
            partial(self._open, session_number),
        )
        self._publish(stored_responses, session_number, build_ledger_entry)
        return stored_responses

    def _sessions(self) -> int:
        return len(self.answers.paths())

    def _tag(self, session_number: int) -> str:
        return f"{self.phase.name}-session-{session_number}"

    def _publish(
        self,
        answers: DataFrame,
        session_number: int,
        build_ledger_entry: LedgerEntryBuilder,
    ) -> None:
        tag = self._tag(session_number)
        log_lines, _ = run_concurrently(
            lambda: build_ledger_entry(Session(answers, self.phase), tag),
            partial(self._write_by_outcome, answers, tag),
        )
        self.log.append(log_lines, tag)

    def _open(self, session_number: int) -> LedgerEntryBuilder:
        last_seq = (
            self.log.read().agg(F.max("seq")).first()[0] if self.log.exists() else 0
        )
        return lambda session, _: session.log_lines(session_number, last_seq)

    def _write_by_outcome(self, answers: DataFrame, tag: str) -> None:
        def select_by_outcome(outcomes: tuple[str, ...], *columns: str) -> DataFrame:
            matching = answers.where(col("outcome").isin(*outcomes))
            return matching.selectExpr(*self.phase.request, *columns, "seq")

        rows = explode_result_rows(answers, self.phase).select(*self.results.columns)
        writes = [
            (self.results.append, self._tidy(rows) if self._tidy else rows),
            (self.failed.replace, select_by_outcome((FAILED,), "detail AS reason")),
        ]
        if self.phase is INFO:
            writes.append(
                (self.errors.append, select_by_outcome((ERROR,), "detail AS err_msg"))
            )
        if self.phase is COMBOS:
            quarantined = select_by_outcome(
                QUARANTINED, "outcome AS reason", "detail AS drug_equivalents"
            )
            writes.append((self.quarantine.replace, quarantined))
        run_concurrently(*[partial(write, df, tag) for write, df in writes])


class StoredStage(Stage):
    """A stage that also updates the stored tables read by all other jobs.

    Its rows are appended to the phase's result table, unless another job has already written them,
    and become the next phase's input. Failures are queued in `failed_requests` for repair, and the
    log is appended to `run_log` as a new session.
    """

    def __init__(self, workspace: Workspace, phase: Phase) -> None:
        super().__init__(workspace, phase)
        self.ledger = Ledger(workspace, phase)
        self.log = self.ledger.log

    def _open(self, session_number: int) -> LedgerEntryBuilder:
        return self.ledger.open()
