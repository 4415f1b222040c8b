"""Ingest captures from all phases, split responses from failures and track unresolved failures."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from pricemill.functions.attempts import is_successful
from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.staging import (
    ScratchSpace,
    cached,
    cached_on_disk,
    run_concurrently,
)
from pricemill.phases import REQUEST_KEY, PHASE_NAMES
from pricemill.sources.tables import create_single_row_df
from pricemill.sources.workspace import Workspace
from pricemill.streaming.runner import batch_tag, run_foreach_batch, read_landed_stream

_REQUEST_SCHEMA = (
    "phase string, drug_name string, drug_id bigint, qty int, pharmacy_id bigint"
)
_RESPONSE_SCHEMA = (
    "seq bigint, captured_at timestamp, body string, answers bigint, batch_id bigint"
)
_ROUTES = ("answered", "failed", "unknown")


def _merge_latest_responses(
    stored: DataFrame, answered: DataFrame, batch_id: int
) -> DataFrame:
    """Return the latest response and the cumulative response count for each request.

    Stored rows record the last batch counted, so replaying a batch is idempotent.
    """
    committed_count = F.max(when(col("batch_id") == batch_id, col("answers")))
    return (
        union_all([stored, answered.withColumn("answers", lit(1))])
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max(struct("seq", "captured_at", "body")).alias("newest"),
            coalesce(committed_count, F.sum("answers")).alias("answers"),
        )
        .selectExpr(*REQUEST_KEY, "newest.*", "answers", f"{batch_id}L AS batch_id")
    )


def _stage_and_count(
    batch_df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, dict[str, int]]:
    """Stage a batch's failed and unknown-phase captures, counting all routes in the same pass.

    Each micro-batch has its own SparkSession, so the caller's session stays serializable despite
    the observation.
    """
    observation = Observation()
    metrics = [count_if(col("route") == route).alias(route) for route in _ROUTES]
    rejected_df = batch_df.observe(observation, *metrics).where("route <> 'answered'")
    return scratch.materialize(rejected_df), observation.get


def _filter_by_route(captures_df: DataFrame, route: str) -> DataFrame:
    return captures_df.where(col("route") == route).drop("route")


def stream_ingest_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest landed captures, keeping the latest response and response count for each request.

    Upserts into `newest_answers`, partitioned by phase. Failed captures are appended exactly once
    to `failed_captures`, and captures with an unknown phase to `quarantined_captures`. A batch and
    its counts are recorded in `ingest_log` only after all three writes complete.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    captures_df = read_landed_stream(workspace, "captures")
    responses_table = workspace.keyed_table(
        "newest_answers",
        f"{_REQUEST_SCHEMA}, {_RESPONSE_SCHEMA}",
        REQUEST_KEY,
        partition_by=["phase"],
    )
    failed_table = workspace.table("failed_captures")
    quarantine_table = workspace.table("quarantined_captures")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        merge_fn = partial(_merge_latest_responses, batch_id=batch_id)
        # Response bodies are large, so cache them on the executors and keep them out of both appends.
        with cached_on_disk(batch_df), ScratchSpace() as scratch:
            rejected_df, counts = _stage_and_count(batch_df, scratch)
            run_concurrently(
                partial(
                    responses_table.merge,
                    _filter_by_route(batch_df, "answered"),
                    merge_fn,
                ),
                partial(
                    failed_table.append, _filter_by_route(rejected_df, "failed"), tag
                ),
                partial(
                    quarantine_table.append,
                    _filter_by_route(rejected_df, "unknown"),
                    tag,
                ),
            )
        log_entry_df = create_single_row_df(
            spark, batch_id=batch_id, **dict.fromkeys(_ROUTES, 0) | counts
        )
        workspace.json_table("ingest_log").append(log_entry_df, tag)

    route = (
        when(~col("phase").isin(*PHASE_NAMES), "unknown")
        .when(is_successful(), "answered")
        .otherwise("failed")
    )
    deduplicated_df = captures_df.dropDuplicates(["seq"]).withColumn("route", route)
    run_foreach_batch(workspace, "newest_answers", deduplicated_df, write_batch)
    return responses_table.read().drop("batch_id")


def _get_latest_successes(*successes: DataFrame) -> DataFrame:
    return (
        union_all(successes)
        .groupBy(*REQUEST_KEY)
        .agg(F.max("success_seq").alias("success_seq"))
    )


def stream_open_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the dead letter queue, where a failure stays open until a later attempt succeeds.

    `open_failures` holds failed attempts until they are resolved; the job returns them aggregated
    by request. `last_successes` stores the latest success for each request, so that late-arriving
    failures are resolved too.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    attempts_df = read_landed_stream(workspace, "captures").select(
        *REQUEST_KEY, "seq", "status", "error", is_successful().alias("succeeded")
    )
    successes_table = workspace.keyed_table(
        "last_successes", f"{_REQUEST_SCHEMA}, success_seq long", REQUEST_KEY
    )
    dead_letter_table = workspace.keyed_table(
        "open_failures", attempts_df.drop("succeeded").schema, REQUEST_KEY
    )

    def merge_open_failures(queued_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        failures_df = queued_df.unionByName(
            batch_df.where("NOT succeeded").drop("succeeded")
        ).distinct()
        joined_df = lookup_join(
            failures_df,
            successes_table.read(successes_table.buckets_of(batch_df)),
            REQUEST_KEY,
        )
        return joined_df.where("success_seq IS NULL OR seq > success_seq")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            successes_df = batch_df.where("succeeded").withColumnRenamed(
                "seq", "success_seq"
            )
            successes_table.merge(
                _get_latest_successes(successes_df), _get_latest_successes
            )
            dead_letter_table.merge(batch_df, merge_open_failures)

    run_foreach_batch(workspace, "open_failures", attempts_df, write_batch)
    return (
        dead_letter_table.read()
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("open_failures"),
            F.min("seq").alias("first_seq"),
            expr("max(struct(seq AS last_seq, status, error)) AS last"),
        )
        .select(*REQUEST_KEY, "open_failures", "first_seq", "last.*")
    )
