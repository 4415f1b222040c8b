"""Build the outputs of a single phase run in the schemas of the stored tables.

A session processes its requests in a fixed order. That order determines the numbering of its rows,
log lines and failures, and identifies the last row written before each failure.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit, struct, when

from pricemill.functions.log_lines import (
    COMPLETED,
    format_failure_message,
    format_log_line,
    to_escaped_json,
    format_request_message,
)
from pricemill.operators.keyed import lookup_join
from pricemill.operators.ordered import rank_within_buckets, resolve_global_ranks
from pricemill.phases import ADJ, Phase
from pricemill.plans.harvest.answers import FAILED, QUARANTINED, match_entry_responses
from pricemill.plans.harvest.stored_rows import (
    LINE_STEP,
    next_line_boundary,
    to_stored_rows,
)
from pricemill.sources.schemas import RESULT_COLUMNS, STORED_COLUMNS
from pricemill.sources.tables import create_single_row_df

# Aliases for a request's work-list position, since result rows have their own `line_no` and `pos`.
WORK_LIST_ORDER = {"line_no": "entry_line_no", "pos": "entry_pos"}

_ROW_COUNT = "zeroifnull(array_size(rows))"


def rank_responses(responses: DataFrame, sort_keys: DataFrame) -> DataFrame:
    """Rank responses by `sort_keys` so they can be written and then loaded into a `Session`."""
    return rank_within_buckets(lambda: responses, sort_keys, _ROW_COUNT)


def listed_answers(
    entries: DataFrame,
    captures: DataFrame,
    phase: Phase,
    entry_count: int | None = None,
) -> DataFrame:
    """Return the latest response per work-list request, with the `WORK_LIST_ORDER` columns."""
    return match_entry_responses(
        entries, captures, phase, entry_count
    ).withColumnsRenamed(WORK_LIST_ORDER)


def turns_for(entries: DataFrame, captures: DataFrame, phase: Phase) -> DataFrame:
    """Rank `listed_answers` in work-list order, so the last row written is a valid checkpoint."""
    sort_keys = entries.select(*WORK_LIST_ORDER).withColumnsRenamed(WORK_LIST_ORDER)
    entry_count = entries.count()
    build_responses = partial(listed_answers, entries, captures, phase, entry_count)
    return rank_within_buckets(build_responses, sort_keys, _ROW_COUNT, entry_count)


class Session:
    """The responses of a single run, loaded from the persisted output of `rank_responses`.

    `turns` holds each response with its global rank (`turn`), its `row_count` and the number of
    preceding result rows (`rows_before`).
    """

    def __init__(self, ranked_responses: DataFrame, phase: Phase) -> None:
        self.phase = phase
        globally_ranked, self.turn_count, self.row_count = resolve_global_ranks(
            ranked_responses, "turn", "rows_so_far"
        )
        self.turns = globally_ranked.selectExpr(
            "*", f"{_ROW_COUNT} AS row_count", "rows_so_far - row_count AS rows_before"
        )

    def stored_rows(self, last_line_no: int, *extra_columns: str) -> DataFrame:
        """Return the result rows, numbered in multiples of `LINE_STEP` after `last_line_no`."""
        line_no = f"{next_line_boundary(last_line_no)} + (rows_before + pos - 1) * {LINE_STEP} AS line_no"
        rows = to_stored_rows(self.turns, self.phase)
        return rows.selectExpr(
            line_no, *STORED_COLUMNS[self.phase.name], *extra_columns
        )

    def request_lines(self, session_id: int, last_seq: int) -> DataFrame:
        """Return one log line per request, with sequence numbers starting after `last_seq`."""
        return self._lines(self._messages(), session_id, last_seq)

    def log_lines(self, session_id: int, last_seq: int) -> DataFrame:
        """Return the `request_lines` followed by the completion line."""
        spark = self.turns.sparkSession
        completion = create_single_row_df(
            spark, turn=self.turn_count + 1, level="INFO", message=COMPLETED
        )
        return self._lines(self._messages().union(completion), session_id, last_seq)

    def queue_rows(self, session_id: int, failure_id: Column) -> DataFrame:
        """Return the failed requests in the `failed_requests` schema."""
        failures = self._failures().select(
            failure_id.alias("failure_id"),
            lit(self.phase.name).alias("phase"),
            lit(session_id).cast("bigint").alias("session_id"),
            col("captured_at").alias("failed_at"),
            *self.phase.request,
            col("detail").alias("error"),
            "last_success_row",
        )
        return (
            failures.withColumn("type", lit("COUPON"))
            if self.phase is ADJ
            else failures
        )

    def unsettled(self, queue: DataFrame) -> DataFrame:
        """Return the repair queue, excluding requests that produced rows in this session."""
        phase_expr = f"'{self.phase.name}' AS phase"
        resolved_keys = self.turns.where("row_count > 0").selectExpr(
            phase_expr, *self.phase.request
        )
        return lookup_join(
            queue, resolved_keys, ["phase", *self.phase.request], "left_anti"
        )

    def unqueued(
        self, queue: DataFrame, session_id: int, last_failure_id: int
    ) -> DataFrame:
        """Return the `queue_rows` for failed requests that are not already queued."""
        join_keys = ["phase", *self.phase.request]
        failures = self.queue_rows(session_id, col("turn") + last_failure_id)
        return lookup_join(
            failures, queue.select(*join_keys).distinct(), join_keys, "left_anti"
        )

    def anchors(self) -> DataFrame:
        """Return the candidate `last_success_row` values, keyed by a failure's `rows_before`.

        A response cannot anchor a failure if the next response has rows, so nearly all rows are
        filtered out before the join with the failures.
        """
        anchor_responses = self.turns.where(
            "row_count > 0 AND zeroifnull(next_weight) = 0"
        )
        last_rows = to_stored_rows(anchor_responses, self.phase).where(
            "pos = row_count"
        )
        return last_rows.select(
            col("rows_so_far").alias("rows_before"),
            struct(*RESULT_COLUMNS[self.phase.name]).alias("last_success_row"),
        )

    def _failures(self) -> DataFrame:
        """Return the failed requests, each joined to its `last_success_row` if one exists."""
        return lookup_join(
            self.turns.where(col("outcome") == FAILED), self.anchors(), ["rows_before"]
        )

    def _messages(self) -> DataFrame:
        """Build log messages. Failures cite the preceding row by its number within the session."""
        phase = self.phase
        is_unresolved = col("outcome").isin(FAILED, *QUARANTINED)
        cause = expr(f"IF(outcome = '{FAILED}', detail, outcome)")
        failure_message = format_failure_message(
            phase, expr("nullif(rows_before, 0)"), cause
        )
        return self.turns.withColumn("type", lit("COUPON")).select(
            "turn",
            when(is_unresolved, "ERROR").otherwise("INFO").alias("level"),
            when(is_unresolved, failure_message)
            .otherwise(format_request_message(phase))
            .alias("message"),
        )

    def _lines(self, messages: DataFrame, session_id: int, last_seq: int) -> DataFrame:
        return messages.select(
            (col("turn") + last_seq).alias("seq"),
            lit(self.phase.name).alias("phase"),
            lit(session_id).cast("bigint").alias("session_id"),
            format_log_line(current_timestamp(), col("level"), col("message")).alias(
                "line"
            ),
        )


class CollectorSession(Session):
    """A session that uses the collector's log format.

    Every non-failed response is logged as a request, even if it produces no rows, and failure
    messages include the full `last_success_row`.
    """

    def _messages(self) -> DataFrame:
        responses = self.turns.where(col("outcome") != FAILED).withColumn(
            "type", lit("COUPON")
        )
        requests = responses.select(
            "turn", lit("INFO"), format_request_message(self.phase)
        )
        last_success_json = to_escaped_json(col("last_success_row"))
        failure_message = format_failure_message(
            self.phase, last_success_json, col("detail")
        )
        failures = self._failures().select("turn", lit("ERROR"), failure_message)
        return requests.union(failures).toDF("turn", "level", "message")
