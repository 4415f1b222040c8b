"""Match and group failures by anchor: the last row their session wrote before the failure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from pricemill.functions.numbers import normalize_number
from pricemill.operators.bloom import bloom_prefilter
from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.ordered import Sequences, sum_before
from pricemill.operators.staging import materialize
from pricemill.phases import ADJ, INFO, PHASES, PRICES, Phase
from pricemill.sources.schemas import REQUIRED_COLUMNS
from pricemill.sources.workspace import Workspace, as_harvested

_ANCHOR_GROUP_KEY = ["phase", "last_success_row"]
_QUEUED_REQUEST_COLUMNS = [*ADJ.request, "type"]


def _normalize_for_matching(df: DataFrame, phase: Phase) -> DataFrame:
    """Drop placeholder rows, which are ambiguous anchors, and normalize prices (9.2 = 9.20)."""
    if phase in (PRICES, ADJ):
        df = df.where("pharmacy_id <> 0")
    return (
        df.withColumn("price", normalize_number(col("price")))
        if phase is PRICES
        else df
    )


def anchor_matches(failures: DataFrame, stored: DataFrame, phase: Phase) -> DataFrame:
    """Return the match count per `failure_id` with a stored anchor, and its line if unique."""
    join_keys = REQUIRED_COLUMNS[phase.name]
    stored = as_harvested(stored) if phase is INFO else stored
    anchored_failures = failures.where("last_success_row IS NOT NULL")
    anchors = _normalize_for_matching(
        anchored_failures.select("failure_id", "last_success_row.*"), phase
    )
    candidates = bloom_prefilter(
        stored, anchors, [name for name in join_keys if name != "price"]
    )
    # Many failures and stored rows can share an anchor; aggregate first to avoid join fan-out.
    match_counts = (
        _normalize_for_matching(candidates, phase)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("match_count"),
            expr("IF(count(*) = 1, min(line_no), NULL) AS anchor_line_no"),
        )
    )
    matched_anchors = lookup_join(anchors, match_counts, join_keys, "inner")
    return matched_anchors.select("failure_id", "match_count", "anchor_line_no")


def match_anchors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether each queued failure's `last_success_row` matches exactly one stored row.

    A repair can insert the missing rows at their original position only if the verdict is UNIQUE.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    queue = workspace.read("failed_requests")

    def match_phase_anchors(phase: Phase) -> DataFrame:
        failures = queue.where(col("phase") == phase.name)
        stored = workspace.table(phase.result_table).read_or_empty()
        return failures.join(
            anchor_matches(failures, stored, phase), "failure_id", "left"
        )

    verdict = """CASE
        WHEN last_success_row IS NULL THEN 'NO_ANCHOR'
        WHEN match_count IS NULL THEN 'NOT_FOUND'
        WHEN match_count = 1 THEN 'UNIQUE'
        ELSE 'AMBIGUOUS'
    END"""
    return union_all(map(match_phase_anchors, PHASES)).selectExpr(
        "failure_id",
        "phase",
        "coalesce(match_count, 0) AS match_count",
        f"{verdict} AS verdict",
        "anchor_line_no",
    )


def group_by_anchor(queue: DataFrame) -> DataFrame:
    """Return one row per phase and `last_success_row`, with the queued requests as an array."""
    queued_request = struct(
        "failure_id", struct(*_QUEUED_REQUEST_COLUMNS).alias("request")
    )
    return (
        queue.groupBy(*_ANCHOR_GROUP_KEY)
        .agg(
            F.min("failure_id").alias("first_failure_id"),
            count("*").alias("request_count"),
            sort_array(collect_list(queued_request))["request"].alias("requests"),
        )
        .withColumn("has_anchor", col("last_success_row").isNotNull())
        .select("first_failure_id", "phase", "has_anchor", "request_count", "requests")
    )


def failed_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the queued failures by anchor, with their requests ordered by `failure_id`.

    A group's requests are collected into an array and must fit in one row. If a long outage may
    have queued millions of failures with the same anchor, use `failed_group_members`.
    """
    return group_by_anchor(Workspace(spark, data_dir, out_dir).read("failed_requests"))


def rank_within_anchor_groups(queue: DataFrame) -> DataFrame:
    """Return each failure with its group's `first_failure_id` and its rank (`place`) within it."""
    groups = queue.groupBy(*_ANCHOR_GROUP_KEY).agg(
        F.min("failure_id").alias("first_failure_id")
    )
    columns = ["failure_id", "phase", *_QUEUED_REQUEST_COLUMNS]
    members = materialize(
        lookup_join(queue, groups, _ANCHOR_GROUP_KEY).select(
            "first_failure_id", *columns
        )
    )
    return (
        Sequences.of(members, ["first_failure_id"], ["failure_id"])
        .with_running(earlier=sum_before(lit(1)))
        .rows.selectExpr("first_failure_id", "earlier + 1 AS place", *columns)
    )


def failed_group_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each queued failure its anchor group and rank, for groups of any size.

    Uses the same groups as `failed_groups`, but returns a row per failure, not an array per group.
    """
    return rank_within_anchor_groups(
        Workspace(spark, data_dir, out_dir).read("failed_requests")
    )
