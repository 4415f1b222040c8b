"""Streaming health metrics for the collector.

Redelivered rows must be deduplicated however late they arrive, so the state store retains every
`seq`. Rows are first projected to a few flags, and partial aggregation reduces long sessions and
busy hours before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, max_by, window

from pricemill.functions.attempts import is_successful
from pricemill.functions.log_lines import (
    COMPLETED,
    FAILURE_MARKER,
    REQUEST_MARKER,
    parse_log_timestamp,
)
from pricemill.phases import SESSION_KEY
from pricemill.sources.workspace import Workspace
from pricemill.streaming.runner import materialize_aggregate, read_landed_stream

# Forbidden and Too Many Requests: the service is up but rejects the collector's requests.
REFUSED_STATUSES = (403, 429)


def stream_failure_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate attempt counts and failure rates by phase and UTC hour.

    Late captures are assigned to an hour by event time. Updates `failure_rates`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rates_df = (
        read_landed_stream(workspace, "captures")
        .select(
            "seq", "phase", "captured_at", "status", is_successful().alias("succeeded")
        )
        .dropDuplicates(["seq"])
        .withColumn("hour_start", window("captured_at", "1 hour")["start"])
        .groupBy("phase", "hour_start")
        .agg(
            count("*").alias("attempts"),
            count_if(~col("succeeded")).alias("failures"),
            count_if(isnull("status")).alias("no_response"),
            count_if(col("status").isin(*REFUSED_STATUSES)).alias("refused"),
        )
        .selectExpr("*", "failures / attempts AS failure_rate")
    )
    return materialize_aggregate(
        workspace, "failure_rates", rates_df, ["phase", "hour_start"]
    )


def stream_session_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the run logs into progress metrics for each session.

    A session is `completed` only if its latest log line reports completion. Updates
    `session_progress`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    line = col("line")
    parsed_columns = [
        parse_log_timestamp(line).alias("logged_at"),
        line.contains(REQUEST_MARKER).alias("is_request"),
        line.contains(FAILURE_MARKER).alias("is_failure"),
        line.contains(COMPLETED).alias("completes"),
    ]
    progress_df = (
        read_landed_stream(workspace, "run_log")
        .select("seq", *SESSION_KEY, *parsed_columns)
        .dropDuplicates(["seq"])
        .groupBy(*SESSION_KEY)
        .agg(
            count_if("is_request").alias("requests"),
            count_if("is_failure").alias("failures"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("last_active_at"),
            max_by("completes", "seq").alias("completed"),
        )
    )
    return materialize_aggregate(
        workspace, "session_progress", progress_df, SESSION_KEY
    )
