"""Insert the results of failed requests that later succeeded at their original positions.

Recovered rows are inserted directly after their failure's anchor row, or appended if there is none.
Each job adds them to its phase's result table in a single write before removing the repaired
requests from `failed_requests`. Recovered rows retain their `failure_id`, so rerunning a job that
was interrupted between the two writes does not create duplicates. Recovered requests without an
anchor are listed in `reports/PHASE_unanchored_repairs`.

Each job returns the repaired table. `position` is a consecutive row number, which requires a sort
only if the result is read, and `line_no` is the row's line number when it was first stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pricemill.operators.bloom import bloom_prefilter
from pricemill.operators.keyed import lookup_join, drop_null_rows
from pricemill.operators.ordered import with_row_number
from pricemill.operators.staging import materialize, run_concurrently
from pricemill.phases import ADJ, COMBOS, INFO, PRICES, Phase
from pricemill.plans.harvest.answers import ACCEPTED, newest_answers
from pricemill.plans.recovery.anchors import anchor_matches
from pricemill.plans.recovery.insertion import Spacing, plan_insertion
from pricemill.sources.schemas import RESULT_COLUMNS
from pricemill.sources.workspace import Workspace


def get_recovered_responses(
    queue_df: DataFrame, captures_df: DataFrame, stored_df: DataFrame, phase: Phase
) -> DataFrame:
    """Return each queued request's accepted response, with its first failure's ID and anchor."""
    keys = list(phase.request)
    phase_queue_df = drop_null_rows(queue_df.where(col("phase") == phase.name), keys)
    first_failures_df = phase_queue_df.groupBy(*keys).agg(
        F.min("failure_id").alias("failure_id")
    )
    responses_df, anchors_df = run_concurrently(
        lambda: newest_answers(
            bloom_prefilter(captures_df, phase_queue_df, keys), phase
        ),
        lambda: anchor_matches(phase_queue_df, stored_df, phase),
    )
    accepted_df = responses_df.where(col("outcome").isin(*ACCEPTED))
    return accepted_df.join(first_failures_df, keys).join(
        anchors_df, "failure_id", "left"
    )


def _repair_phase(workspace: Workspace, phase: Phase) -> DataFrame:
    result_table = workspace.table(phase.result_table)
    original_line_no = expr(
        "IF(failure_id IS NULL, coalesce(original_line_no, line_no), NULL)"
    )
    stored_df = result_table.read_or_empty().withColumn(
        "original_line_no", original_line_no
    )
    queue_table = workspace.existing_table("failed_requests")
    queue_df = queue_table.read()
    captures_df = workspace.read("captures")
    responses_df, spacing = run_concurrently(
        lambda: materialize(
            get_recovered_responses(queue_df, captures_df, stored_df, phase)
        ),
        lambda: Spacing.of(stored_df),
    )

    def write_report() -> None:
        unanchored_df = responses_df.where("anchor_line_no IS NULL").select(
            "failure_id", *phase.request
        )
        workspace.json_table(f"reports/{phase.name}_unanchored_repairs").replace(
            unanchored_df
        )

    def write_and_dequeue() -> None:
        insertion.store(result_table)
        resolved_df = responses_df.select(
            lit(phase.name).alias("phase"), *phase.request
        )
        queue_table.replace(
            lookup_join(queue_df, resolved_df, resolved_df.columns, "left_anti")
        )

    insertion, _ = run_concurrently(
        lambda: plan_insertion(stored_df, spacing, responses_df, phase), write_report
    )
    row_count = spacing.row_count + insertion.added
    repaired_df, _ = run_concurrently(
        lambda: with_row_number(
            insertion.rows, ["line_no"], "position", row_count=row_count
        ),
        write_and_dequeue,
    )
    columns = RESULT_COLUMNS[phase.name]
    return repaired_df.selectExpr(
        "position", "original_line_no AS line_no", "failure_id", *columns
    )


def repair_drug_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge recovered info responses into `info_rows`, skipping error responses."""
    return _repair_phase(Workspace(spark, data_dir, out_dir), INFO)


def repair_drug_combos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge recovered combos responses into `combo_rows` at their original positions."""
    return _repair_phase(Workspace(spark, data_dir, out_dir), COMBOS)


def repair_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge recovered price responses into `price_rows` at their original positions."""
    return _repair_phase(Workspace(spark, data_dir, out_dir), PRICES)


def repair_adjudications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge recovered adj responses into `adj_rows` at their original positions."""
    return _repair_phase(Workspace(spark, data_dir, out_dir), ADJ)
