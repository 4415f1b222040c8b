"""Find requests that have no stored result, matching by key rather than by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from pricemill.functions.text import slugify
from pricemill.operators.keyed import (
    keys_with_presence,
    lookup_join,
    union_all,
    drop_null_rows,
)
from pricemill.operators.ordered import Sequences, sum_before
from pricemill.operators.staging import materialize
from pricemill.phases import ADJ, REQUEST_KEY, COMBOS, PHASES, Phase
from pricemill.plans.harvest.answers import FAILED, newest_answers
from pricemill.plans.harvest.work_lists import extract_entries
from pricemill.plans.recovery.resume import batch_no
from pricemill.sources.workspace import Workspace

# A combos request requires a quantity and a pharmacy; these are the values the collector uses.
COMBOS_QUANTITY = 30
COMBOS_PHARMACY_ID = 3


def _get_phase_progress(workspace: Workspace, phase: Phase) -> DataFrame:
    expected_requests = extract_entries(
        workspace.read_or_empty(phase.input_table), phase
    )
    results = workspace.read_or_empty(phase.result_table)
    if phase is not COMBOS:
        return keys_with_presence(expected_requests, results, phase.request, "is_done")
    # Join on `drug_name`: combos rows hold the ids of their dosages, not the requested id.
    completed_drugs = results.selectExpr("drug_name", "true AS is_done").distinct()
    requests = expected_requests.select(*phase.request).distinct()
    return lookup_join(requests, completed_drugs, ["drug_name"]).fillna(
        False, ["is_done"]
    )


def get_pending_requests(workspace: Workspace, phase: Phase) -> DataFrame:
    """Return the distinct requests of one phase that have no stored result."""
    return (
        _get_phase_progress(workspace, phase)
        .where("NOT is_done")
        .select(*phase.request)
    )


def get_request_progress(workspace: Workspace) -> DataFrame:
    """Return every distinct request derived from the stored tables, with an `is_done` flag."""
    return union_all(
        _get_phase_progress(workspace, phase).withColumn("phase", lit(phase.name))
        for phase in PHASES
    )


def remaining_work(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the requests of every phase that have no stored result yet.

    Unlike resuming by position, this also finds gaps left by failures and is unaffected by row
    order or duplicates.
    """
    progress = get_request_progress(Workspace(spark, data_dir, out_dir))
    return progress.where("NOT is_done").select(*REQUEST_KEY)


def unanswered_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the pending requests that failed or were never attempted in the new crawl.

    `reason` and `seq` describe the last attempt; both are null if there was none. All other pending
    requests can be completed from the captures without fetching anything.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    captures = workspace.read("captures")

    def find_unanswered(phase: Phase) -> DataFrame:
        pending = drop_null_rows(get_pending_requests(workspace, phase), phase.request)
        outcomes = pending.join(
            newest_answers(captures, phase), list(phase.request), "left"
        )
        is_unanswered = col("outcome").isNull() | (col("outcome") == FAILED)
        return outcomes.where(is_unanswered).selectExpr(
            f"'{phase.name}' AS phase", *phase.request, "seq", "detail AS reason"
        )

    return union_all(map(find_unanswered, PHASES)).select(*REQUEST_KEY, "seq", "reason")


def build_manifest(requests: DataFrame) -> DataFrame:
    """Number each phase's requests in key order and add the request variables to send."""
    phase, name = col("phase"), col("drug_name")
    return (
        Sequences.of(materialize(requests), ["phase"], ADJ.request)
        .with_running(earlier=sum_before(lit(1)))
        .rows.withColumn("position", col("earlier") + 1)
        .select(
            phase,
            "position",
            batch_no(),
            name,
            when(phase == "info", slugify(name))
            .when(phase == "prices", name)
            .alias("var_drug"),
            col("drug_id").alias("var_drug_id"),
            expr(f"IF(phase = 'combos', {COMBOS_QUANTITY}, qty) AS var_quantity"),
            expr(
                f"IF(phase = 'combos', {COMBOS_PHARMACY_ID}, pharmacy_id) AS var_pharmacy_id"
            ),
        )
    )


def request_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the pending requests into batches of request variables for the collector.

    Overwrites `request_manifest`, a JSON table partitioned by phase. Coupons without a pharmacy
    need no request and are excluded.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    requests = get_request_progress(workspace).where(
        "NOT is_done AND (phase <> 'adj' OR pharmacy_id IS NOT NULL)"
    )
    table = workspace.json_table("request_manifest", partition_by=["phase"])
    return table.replace(build_manifest(requests.select(*REQUEST_KEY)))
