"""Reconcile each stored table with its upstream table. A missing table is treated as empty."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
)

from pricemill.functions.log_lines import COMPLETED
from pricemill.operators.keyed import lookup_join, union_all
from pricemill.phases import ADJ, COMBOS, INFO, PHASE_NAMES, PHASES, PRICES, Phase
from pricemill.plans.harvest.work_lists import extract_entries
from pricemill.plans.recovery.backlog import get_request_progress
from pricemill.sources.workspace import Workspace


def _get_completion_status(run_log: DataFrame) -> DataFrame:
    """Return, per phase, whether the last log line of its latest session reports completion."""
    return (
        run_log.where(col("phase").isin(*PHASE_NAMES))
        .groupBy("phase", "session_id")
        .agg(max_by(col("line").contains(COMPLETED), "seq").alias("completed"))
        .groupBy("phase")
        .agg(max_by("completed", "session_id").alias("log_complete"))
    )


def stage_reconcile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each phase's results with its work list and log, and flag the next phase to run.

    A phase is complete if it has results, no expected request is missing and its log reports
    completion. Row counts alone are not enough, since a request can produce any number of rows.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    row_counts = [
        workspace.read_or_empty(phase.result_table).selectExpr(
            f"'{phase.name}' AS phase", f"{step} AS step", "count(*) AS result_rows"
        )
        for step, phase in enumerate(PHASES)
    ]
    progress = get_request_progress(workspace).select("phase", "is_done")
    metrics = union_all(
        [
            *row_counts,
            progress,
            _get_completion_status(workspace.read_or_empty("run_log")),
        ]
    )
    phases = metrics.groupBy("phase").agg(
        F.max("step").alias("step"),
        count("is_done").alias("wanted"),
        count_if("is_done").alias("done"),
        expr("count_if(NOT is_done) AS missing"),
        F.max("result_rows").alias("result_rows"),
        expr("count_if(log_complete) > 0 AS log_complete"),
    )
    phases = phases.selectExpr(
        "*", "result_rows > 0 AND missing = 0 AND log_complete AS complete"
    )
    summary = phases.agg(
        collect_list(struct("*")).alias("four_phases"),
        expr("min(step) FILTER (WHERE NOT complete) AS next_step"),
    )
    return (
        summary.select(inline("four_phases"), "next_step")
        .withColumn("run_next", expr("step <=> next_step"))
        .drop("step", "next_step")
    )


def stage_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trace every listed drug through the stored tables and report the phase where it stopped.

    Each count is limited to what the previous one covers: prices of listed packs, then routing of
    their coupons. Rolling up from coupon to pack to drug avoids sending all of a drug's rows to a
    single task.
    """
    read = Workspace(spark, data_dir, out_dir).read_or_empty

    def aggregate_flags(*flags: str) -> list[Column]:
        return [bool_or(flag).alias(flag) for flag in flags]

    prices = read("price_rows").selectExpr(
        *PRICES.request,
        "IF(type = 'COUPON', nullif(pharmacy_id, 0), NULL) AS pharmacy_id",
        "true AS is_priced",
    )
    routes = (
        read("adj_rows")
        .where("bin IS NOT NULL")
        .selectExpr(*ADJ.request, "true AS is_routed")
    )
    per_pharmacy = (
        union_all([prices, routes])
        .groupBy(*ADJ.request)
        .agg(*aggregate_flags("is_priced", "is_routed"))
        .where("is_priced")
    )

    packs = extract_entries(read("combo_rows"), PRICES).selectExpr(
        *PRICES.request, "true AS is_pack"
    )
    per_pack = (
        union_all([per_pharmacy, packs])
        .groupBy(*PRICES.request)
        .agg(
            *aggregate_flags("is_pack", "is_priced"),
            count("pharmacy_id").alias("coupons"),
            expr("count(pharmacy_id) FILTER (WHERE is_routed) AS routed_coupons"),
        )
        .where("is_pack")
    )

    ids = extract_entries(read("info_rows"), COMBOS).selectExpr(
        "drug_name", "drug_id AS info_id"
    )
    names = extract_entries(read("drug_names"), INFO).selectExpr(
        "drug_name", "true AS is_listed"
    )
    stopped_at = """CASE
        WHEN info_ids = 0 THEN 'info'
        WHEN packs = 0 THEN 'combos'
        WHEN priced_packs = 0 THEN 'prices'
        WHEN routed_coupons = 0 THEN 'adj'
    END"""
    return (
        union_all([per_pack, ids.distinct(), names])
        .groupBy("drug_name")
        .agg(
            *aggregate_flags("is_listed"),
            count("info_id").alias("info_ids"),
            count_if("is_pack").alias("packs"),
            count_if("is_priced").alias("priced_packs"),
            expr("coalesce(sum(coupons), 0) AS coupons"),
            expr("coalesce(sum(routed_coupons), 0) AS routed_coupons"),
        )
        .where("is_listed")
        .selectExpr("* EXCEPT (is_listed)", f"{stopped_at} AS stopped_at")
    )


def orphan_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the stored rows with no matching request in their phase's work list."""
    read = Workspace(spark, data_dir, out_dir).read_or_empty

    def find_orphans(phase: Phase) -> DataFrame:
        join_keys = INFO.request if phase is COMBOS else phase.request
        requests = (
            extract_entries(read(phase.input_table), phase)
            .select(*join_keys)
            .distinct()
        )
        unmatched_rows = lookup_join(
            read(phase.result_table), requests, join_keys, "left_anti"
        )
        return unmatched_rows.withColumn("phase", lit(phase.name))

    return union_all(map(find_orphans, PHASES)).select("phase", "line_no", *ADJ.request)
