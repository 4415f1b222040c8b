"""Failure, retry and coverage metrics for request attempts.

An attempt is successful if it returns status 200 and a well-formed JSON object. Response bodies are
validated during the scan and never shuffled. Skewed keys (long sessions and frequently polled
requests) are split across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    struct,
    to_json,
    when,
)

from pricemill.functions.attempts import is_successful
from pricemill.functions.clock import utc_date
from pricemill.operators.ordered import Sequences, max_before, min_after
from pricemill.operators.staging import materialize
from pricemill.phases import ADJ, REQUEST_KEY, SESSION_KEY
from pricemill.sources.workspace import Workspace

MIN_BURST_LENGTH = 3

# 2^14 registers give a standard error below 1 percent.
_SKETCH_PRECISION = 14
_NUMBERS_PER_ROW = 10_000


def distinct_attempts(captures: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate captures to one row per attempt, with `seq`, `columns` and `succeeded`."""
    return captures.select(
        "seq", *columns, is_successful().alias("succeeded")
    ).distinct()


def _with_next_success(
    captures: DataFrame, group_keys: tuple[str, ...], *columns: str
) -> DataFrame:
    attempts = materialize(distinct_attempts(captures, *group_keys, *columns))
    next_success = min_after(expr("IF(succeeded, seq, NULL)"))
    return (
        Sequences.of(attempts, group_keys, ["seq"])
        .with_running(next_success=next_success)
        .rows
    )


def build_failure_records(captures: DataFrame) -> DataFrame:
    """Return each failed attempt with the preceding successful request in its session."""
    attempt_columns = [*SESSION_KEY, *ADJ.request, "type", "status", "error"]
    attempts = materialize(distinct_attempts(captures, *attempt_columns))
    successful_request = when(col("succeeded"), struct("seq", *ADJ.request))
    return (
        Sequences.of(attempts, SESSION_KEY, ["seq"])
        .with_running(last=max_before(successful_request))
        .rows.where("NOT succeeded")
        .selectExpr(
            "seq",
            *attempt_columns,
            "last.seq AS last_success_seq",
            *[f"last.{column} AS last_{column}" for column in ADJ.request],
        )
    )


def dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each failed attempt with the preceding success in its session.

    Overwrites `dead_letters` rather than appending, because a late-arriving success changes the
    records of subsequent failures.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.table("dead_letters").replace(
        build_failure_records(workspace.read("captures"))
    )


def find_failure_bursts(
    captures: DataFrame, min_length: int = MIN_BURST_LENGTH
) -> DataFrame:
    """Find runs of consecutive failures in each session by grouping on the next success."""
    return (
        _with_next_success(captures, SESSION_KEY, "captured_at")
        .where("NOT succeeded")
        .groupBy(*SESSION_KEY, "next_success")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("failures"),
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
        )
        .where(col("failures") >= min_length)
        .withColumn("recovered", col("next_success").isNotNull())
        .drop("next_success")
    )


def failure_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find three or more consecutive failures in a session, which indicate blocking or an outage.

    `recovered` is true if the session had a later success.
    """
    return find_failure_bursts(Workspace(spark, data_dir, out_dir).read("captures"))


def outcomes_by_attempt_no(captures: DataFrame) -> DataFrame:
    """Count successful, retried and abandoned attempts by phase and attempt number."""
    # A streak is the attempts up to and including a success, or those after the last success.
    streaks = (
        _with_next_success(captures, REQUEST_KEY)
        .groupBy(*REQUEST_KEY, expr("IF(succeeded, seq, next_success) AS ended_by"))
        .agg(count("*").alias("length"))
    )
    counts_by_length = streaks.groupBy("phase", "length").agg(
        count("ended_by").alias("succeeded"),
        expr("count_if(ended_by IS NULL) AS abandoned"),
    )
    # n attempts have fewer than sqrt(2n) distinct streak lengths, so these windows are small.
    phase_window = Window.partitionBy("phase")
    attempt_count = expr("sum(succeeded + abandoned)").over(
        phase_window.orderBy(desc("length"))
    )
    previous_length = lag("length", default=0).over(phase_window.orderBy("length"))
    # Generate attempt numbers in chunks, since a request's failure streak can be arbitrarily long.
    chunk_end = f"least(low + {_NUMBERS_PER_ROW} - 1, length)"
    return (
        counts_by_length.withColumns(
            {"attempts": attempt_count, "shorter": previous_length}
        )
        .selectExpr(
            "*", f"explode(sequence(shorter + 1, length, {_NUMBERS_PER_ROW})) AS low"
        )
        .repartition(
            captures.sparkSession.sparkContext.defaultParallelism, "phase", "low"
        )
        .selectExpr("*", f"explode(sequence(low, {chunk_end})) AS n")
        .selectExpr(
            "phase",
            "int(n) AS attempt_no",
            "attempts",
            "IF(n = length, succeeded, 0) AS succeeded",
            "IF(n = length, attempts - succeeded - abandoned, attempts) AS retried",
            "IF(n = length, abandoned, 0) AS abandoned",
        )
    )


def retry_rounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the requests recovered or abandoned in each retry round, per phase.

    A request's attempt number starts at 1 and resets after each success. For each attempt number,
    `attempts` is broken down into `succeeded`, `retried` and `abandoned`.
    """
    return outcomes_by_attempt_no(Workspace(spark, data_dir, out_dir).read("captures"))


def coverage_by_day(captures: DataFrame) -> DataFrame:
    """Estimate daily and cumulative counts of distinct successful requests per phase."""
    sketch = hll_sketch_agg(to_json(struct(*ADJ.request)), _SKETCH_PRECISION)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("phase").orderBy("day")
    )
    return (
        captures.where(is_successful())
        .groupBy("phase", utc_date(col("captured_at")).alias("day"))
        .agg(sketch.alias("sketch"))
        .select(
            "phase",
            "day",
            hll_sketch_estimate("sketch").alias("day_requests"),
            hll_sketch_estimate(cumulative_sketch).alias("total_requests"),
        )
    )


def approx_daily_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct successful requests per phase, by UTC day and cumulatively.

    Only one HyperLogLog sketch per phase and day is shuffled, and their running union gives the
    cumulative totals.
    """
    return coverage_by_day(Workspace(spark, data_dir, out_dir).read("captures"))
