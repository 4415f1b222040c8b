"""Read, rotate and write the run logs. Duplicate deliveries of a line are always counted once."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_trunc,
    desc,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    row_number,
    struct,
    when,
)

from pricemill.functions import log_lines
from pricemill.functions.attempts import failure_cause, is_successful
from pricemill.functions.binding import with_pushdown_barrier
from pricemill.functions.json_text import is_json_object
from pricemill.functions.log_lines import (
    COMPLETED,
    FAILURE_PREFIX,
    REQUEST_PREFIX,
    SEPARATOR,
)
from pricemill.functions.numbers import parse_integer
from pricemill.functions.text import after_first, before_first
from pricemill.operators.keyed import union_all
from pricemill.operators.ordered import Sequences, max_before
from pricemill.operators.staging import materialize
from pricemill.phases import ADJ, PHASE_NAMES, PHASES, SESSION_KEY, Phase
from pricemill.sources.tables import Table
from pricemill.sources.workspace import Workspace

_NUMBER_PATTERN = f"([0-9]+|{log_lines.MISSING_VALUE})"
_REQUEST_IDS_PATTERN = (
    f"{re.escape(log_lines.FAILURE_ID_LABEL)}{_NUMBER_PATTERN}"
    f"(?:{re.escape(log_lines.FAILURE_QTY_LABEL)}{_NUMBER_PATTERN}"
    rf"{re.escape(log_lines.FAILURE_PHARMACY_LABEL)}{_NUMBER_PATTERN})?\z"
)


def parse_lines(run_log: DataFrame) -> DataFrame:
    """Parse each log line into a timestamp, level, kind, message and any request fields."""
    line, message = col("line"), col("message")
    prefix_length = len(log_lines.TIME_PATTERN) + 2 * len(SEPARATOR)
    is_request_line = col("is_parsed") & message.startswith(REQUEST_PREFIX)
    request_text = when(is_request_line, after_first(message, REQUEST_PREFIX))
    kind = (
        when(~col("is_parsed"), "UNPARSED")
        .when(col("request").isNotNull(), "REQUEST")
        .when(is_request_line, "BROKEN_REQUEST")
        .when(message.startswith(FAILURE_PREFIX), "FAILURE")
        .when(message == COMPLETED, "COMPLETED")
        .otherwise("OTHER")
    )
    request_columns = log_lines.request_columns(col("request"))
    return (
        run_log.distinct()
        .withColumns(
            {
                "logged_at": log_lines.parse_log_timestamp(line),
                "level": log_lines.parse_log_level(line),
            }
        )
        .withColumn("is_parsed", expr("logged_at IS NOT NULL AND level <> ''"))
        .selectExpr(
            "seq",
            *SESSION_KEY,
            "is_parsed",
            "IF(is_parsed, logged_at, NULL) AS logged_at",
            "IF(is_parsed, level, NULL) AS level",
            f"IF(is_parsed, substr(line, {prefix_length} + length(level) + 1), line) AS message",
        )
        .withColumn(
            "request", with_pushdown_barrier(log_lines.parse_request_json(request_text))
        )
        .select(
            "seq",
            *SESSION_KEY,
            "logged_at",
            "level",
            kind.alias("kind"),
            "message",
            *request_columns,
        )
    )


def parse_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw log lines into the typed table `parsed_log`, with request fields as columns.

    Invalid lines are retained: lines that do not match the log format have kind UNPARSED, and
    truncated request lines have kind BROKEN_REQUEST.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.table("parsed_log").replace(parse_lines(workspace.read("run_log")))


def extract_checkpoints(run_log: DataFrame) -> DataFrame:
    """Return whether each session's last line marks completion and, if not, its last valid request."""
    line = col("line")
    request_text = after_first(line, REQUEST_PREFIX)
    valid_request = when(
        is_json_object(request_text), struct("seq", request_text.alias("text"))
    )
    is_completed = F.max("seq").eqNullSafe(
        F.max(when(line.contains(COMPLETED), col("seq")))
    )
    request_columns = log_lines.request_columns(col("request"))
    return (
        run_log.groupBy(*SESSION_KEY)
        .agg(is_completed.alias("completed"), F.max(valid_request).alias("last"))
        .withColumn("last", expr("IF(completed, NULL, last)"))
        .withColumn(
            "request",
            with_pushdown_barrier(log_lines.parse_request_json(col("last.text"))),
        )
        .select(
            *SESSION_KEY,
            "completed",
            col("last.seq").alias("checkpoint_seq"),
            *request_columns,
        )
    )


def session_checkpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each logged session completed and, if not, its last checkpoint.

    A completion message only counts on the session's last line. Truncated request lines are skipped.
    """
    run_log = Workspace(spark, data_dir, out_dir).read("run_log")
    line_counts = run_log.groupBy(*SESSION_KEY).agg(
        count_distinct("seq").alias("line_count")
    )
    return line_counts.join(extract_checkpoints(run_log), list(SESSION_KEY))


def get_latest_session(run_log: Table, phase: Phase) -> DataFrame:
    """Return the lines of a phase's latest session, pruning other partitions of the written log."""
    lines = run_log.read_or_empty(log_phase=phase.name).where(
        col("phase") == phase.name
    )
    if session_ids := run_log.partition_values("session_id", log_phase=phase.name):
        lines = lines.where(col("session_id") >= max(map(int, session_ids)))
    return lines.where(col("session_id") == lines.agg(F.max("session_id")).scalar())


def sort_for_write(lines: DataFrame) -> DataFrame:
    """Range-partition and sort to limit files per session and spread long sessions across tasks."""
    return lines.repartitionByRange(*SESSION_KEY, "seq").sortWithinPartitions(
        *SESSION_KEY, "seq"
    )


def get_latest_sessions(run_log: DataFrame) -> DataFrame:
    """Return the lines of each phase's two latest sessions, with `slot` as current or previous."""
    session_rank = row_number().over(
        Window.partitionBy("phase").orderBy(desc("session_id"))
    )
    slots = (
        run_log.select(*SESSION_KEY)
        .distinct()
        .withColumn("age", session_rank)
        .where("age <= 2")
        .selectExpr(*SESSION_KEY, "IF(age = 1, 'current', 'previous') AS slot")
    )
    retained_lines = run_log.join(slots, list(SESSION_KEY))
    return retained_lines.select(
        "seq", *SESSION_KEY, "slot", "line", "capture_seq"
    ).distinct()


def rotate_run_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retain the logs of each phase's current and previous sessions and drop older ones.

    Overwrites `run_log`, which is partitioned by phase, slot and session, so downstream jobs see
    only the retained sessions.
    """
    run_log = Workspace(spark, data_dir, out_dir).existing_table("run_log")
    return run_log.replace(sort_for_write(get_latest_sessions(run_log.read()))).drop(
        "capture_seq"
    )


def parse_failures(run_log: DataFrame) -> DataFrame:
    """Extract the request fields and error from each failure log line."""
    line, failure, remainder, request = map(col, ["line", "failure", "rest", "request"])

    def extract_integer(group_index: int, data_type: str) -> Column:
        return parse_integer(
            regexp_extract(request, _REQUEST_IDS_PATTERN, group_index), data_type
        )

    last_row = before_first(failure, log_lines.FAILURE_NAME_LABEL)
    return (
        run_log.where(line.contains(log_lines.FAILURE_MARKER))
        .distinct()
        .withColumn("failure", after_first(line, log_lines.FAILURE_MARKER))
        .withColumn(
            "rest",
            with_pushdown_barrier(after_first(failure, log_lines.FAILURE_NAME_LABEL)),
        )
        .where(remainder.contains(log_lines.FAILURE_ERROR_LABEL))
        .withColumn("request", before_first(remainder, log_lines.FAILURE_ERROR_LABEL))
        .select(
            "seq",
            *SESSION_KEY,
            regexp_replace(request, _REQUEST_IDS_PATTERN, "").alias("drug_name"),
            extract_integer(1, "bigint").alias("drug_id"),
            extract_integer(2, "int").alias("qty"),
            extract_integer(3, "bigint").alias("pharmacy_id"),
            nullif(
                after_first(remainder, log_lines.FAILURE_ERROR_LABEL), lit("")
            ).alias("error"),
            (last_row != log_lines.MISSING_VALUE).alias("had_success"),
        )
    )


def logged_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconstruct failed requests from the log, for runs that stopped before their repair step.

    `had_success` is true if the session wrote any rows before the failure.
    """
    return parse_failures(Workspace(spark, data_dir, out_dir).read("run_log"))


def build_log_entries(captures: DataFrame) -> DataFrame:
    """Build one request or failure log entry for each attempt in a known phase.

    Failure entries include the cause and the `seq` of the preceding success in the session.
    """
    attempts = materialize(
        captures.where(col("phase").isin(*PHASE_NAMES))
        .withColumn("cause", when(~is_successful(), failure_cause()))
        .select("seq", *SESSION_KEY, "captured_at", *ADJ.request, "type", "cause")
        .distinct()
    )
    cause = col("cause")
    last_success = max_before(when(cause.isNull(), col("seq")))
    attempts = (
        Sequences.of(attempts, SESSION_KEY, ["seq"])
        .with_running(last_success=last_success)
        .rows
    )
    messages = [
        when(
            col("phase") == phase.name,
            when(cause.isNull(), log_lines.format_request_message(phase)).otherwise(
                log_lines.format_failure_message(phase, col("last_success"), cause)
            ),
        )
        for phase in PHASES
    ]
    return attempts.select(
        "seq",
        *SESSION_KEY,
        date_trunc("millisecond", "captured_at").alias("logged_at"),
        expr("IF(cause IS NULL, 'INFO', 'ERROR') AS level"),
        coalesce(*messages).alias("message"),
    )


def write_request_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write captured attempts to the run log so later runs can resume from it.

    The entries become the latest lines and sessions in `run_log`, replacing any written by a
    previous call. Their stored `seq` and `session_id` are offset as needed to follow all other
    lines. Returns the entries with the original `seq` and `session_id` of their captures.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    run_log = workspace.table("run_log")
    captures = workspace.read("captures")
    existing_lines = run_log.read_or_empty()
    non_capture_lines = existing_lines.where("capture_seq IS NULL")
    max_log_ids = non_capture_lines.agg(F.max("seq"), F.max("session_id")).first()
    min_capture_ids = captures.agg(F.min("seq"), F.min("session_id")).first()
    id_columns = {"capture_seq": col("seq"), "capture_session_id": col("session_id")}
    if None not in (*max_log_ids, *min_capture_ids):
        for name, max_id, min_id in zip(
            ["seq", "session_id"], max_log_ids, min_capture_ids, strict=True
        ):
            id_columns[name] = col(name) + max(max_id + 1 - min_id, 0)

    line = log_lines.format_log_line(col("logged_at"), col("level"), col("message"))
    entries = build_log_entries(captures).withColumns({**id_columns, "line": line})
    if existing_lines.where("capture_seq IS NOT NULL").isEmpty():
        written = run_log.append(sort_for_write(entries))
    else:
        written = run_log.replace(
            sort_for_write(union_all([entries, non_capture_lines]))
        )
    return written.where("capture_seq IS NOT NULL").selectExpr(
        "capture_seq AS seq",
        "phase",
        "capture_session_id AS session_id",
        "logged_at",
        "level",
        "message",
    )
