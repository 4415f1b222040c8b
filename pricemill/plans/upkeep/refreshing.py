"""Refresh all stored tables from a new crawl and retire entries withdrawn from the catalog.

Phases run in order, each deriving its requests from the table just refreshed, so removing a drug or
a pack cascades to all dependent rows. Rows are grouped by result key, the part of the request they
store: a name for info and combos, a pack for prices, and a pack and pharmacy for adj.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pricemill.functions.attempts import parse_response
from pricemill.functions.fingerprints import row_hash
from pricemill.operators.bloom import bloom_prefilter
from pricemill.operators.keyed import earliest, lookup_join, union_all
from pricemill.operators.ordered import with_row_number
from pricemill.operators.staging import (
    ScratchSpace,
    cached_on_disk,
    materialize,
    run_concurrently,
)
from pricemill.phases import REQUEST_KEY, INFO, PHASES, Phase
from pricemill.plans.harvest.answers import ERROR
from pricemill.plans.harvest.ledger import Ledger
from pricemill.plans.harvest.names import extract_page_names
from pricemill.plans.harvest.session import Session, turns_for
from pricemill.plans.harvest.work_lists import extract_entries
from pricemill.sources.schemas import STORED_COLUMNS
from pricemill.sources.workspace import Workspace, as_harvested

_CONCEPT_BODY_SCHEMA = "struct<data: struct<drugConcept: struct<selected_index: int>>>"


def _add_new_names(workspace: Workspace) -> None:
    table = workspace.table("drug_names")
    order_by = ["page_id", "pos"]
    stored = table.read_or_empty()
    listed_names = earliest(
        extract_page_names(workspace.read("index_pages")), INFO.request, order_by
    )
    with ScratchSpace() as scratch:
        new_names = scratch.materialize(
            listed_names.join(stored, "drug_name", "left_anti")
        )
        if count := new_names.count():
            next_line_no = stored.selectExpr("zeroifnull(max(line_no)) + 1").first()[0]
            numbered_names = with_row_number(
                new_names, order_by, "line_no", next_line_no, row_count=count
            )
            table.append(numbered_names.select(*table.columns))


def find_withdrawn_names(responses: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the names whose info response is an error that has `data` but no `drugConcept`."""
    errors = responses.where(col("outcome") == ERROR).select("seq")
    candidates = bloom_prefilter(
        captures.where(col("phase") == INFO.name), errors, ["seq"]
    )
    return (
        candidates.withColumn("doc", parse_response(_CONCEPT_BODY_SCHEMA))
        .where("doc.data IS NOT NULL AND doc.data.drugConcept IS NULL")
        .join(errors, "seq", "left_semi")
        .select("drug_name")
    )


def plan_refresh_actions(
    retention_flags: DataFrame, stored: DataFrame, fresh: DataFrame, phase: Phase
) -> DataFrame:
    """Return each result key's `action`, with its row count and digest before and after.

    A key is retained if it appears in `retention_flags` and all its flags are true. Everything is
    computed in one aggregation, so each task shuffles only one row for a repeatedly polled pack.
    """
    digest_sql = f"CAST({row_hash(STORED_COLUMNS[phase.name])} AS decimal(28))"
    inputs = [
        retention_flags.select(*phase.result_key, "is_wanted"),
        as_harvested(stored).selectExpr(*phase.result_key, f"{digest_sql} AS stored"),
        fresh.selectExpr(*phase.result_key, f"{digest_sql} AS fresh"),
    ]
    action_sql = """CASE
        WHEN bool_and(is_wanted) IS NOT TRUE THEN 'RETIRED'
        WHEN count(fresh) > 0 THEN 'FRESH'
        WHEN count(stored) > 0 THEN 'KEPT'
        ELSE 'MISSING'
    END"""
    agg_exprs = [f"{action_sql} AS action"]
    for metric, agg_fn in [("rows", "count"), ("digest", "sum")]:
        after_sql = f"decode({action_sql}, 'FRESH', {agg_fn}(fresh), 'KEPT', {agg_fn}(stored), 0)"
        agg_exprs += [
            f"zeroifnull({agg_fn}(stored)) AS {metric}_before",
            f"{after_sql} AS {metric}_after",
        ]
    return union_all(inputs).groupBy(*phase.result_key).agg(*map(expr, agg_exprs))


def _refresh_phase(workspace: Workspace, phase: Phase) -> DataFrame:
    ledger = Ledger(workspace, phase)
    captures = workspace.read("captures")
    entries = extract_entries(workspace.read_or_empty(phase.input_table), phase)
    stored = ledger.stored.read_or_empty()
    retention_flags = [entries.selectExpr("*", "true AS is_wanted")]
    # Cache the work list: it is reused for a count, a sample, a filter, response matching and the diff.
    with cached_on_disk(entries), ScratchSpace() as scratch:
        session, last_numbers = run_concurrently(
            lambda: Session(
                scratch.materialize(turns_for(entries, captures, phase)), phase
            ),
            ledger.last_numbers,
        )
        if phase is INFO:
            withdrawn = find_withdrawn_names(session.turns, captures)
            retention_flags.append(withdrawn.selectExpr("*", "false AS is_wanted"))
        fresh = session.stored_rows(last_numbers.line_no)
        actions = materialize(
            plan_refresh_actions(union_all(retention_flags), stored, fresh, phase)
        )
        has_changes, digest = actions.selectExpr(
            "any(digest_before <> digest_after)",
            "bit_xor(xxhash64(digest_before)) FILTER (WHERE action <> 'KEPT' AND rows_before > 0)",
        ).first()
        if has_changes:
            stored_with_action = lookup_join(
                stored, actions.select(*phase.result_key, "action"), phase.result_key
            )
            # The tag identifies the removed rows, which makes archiving idempotent across restarts.
            tag = f"version-{ledger.stored.version()}-rows-{abs(digest or 0):x}"
            archive = workspace.table(f"archive/{phase.result_table}")
            run_concurrently(
                lambda: archive.append(
                    stored_with_action.where("action <> 'KEPT'"), tag
                ),
                lambda: ledger.settle(session),
            )
            retained = stored_with_action.where("action = 'KEPT'").drop("action")
            ledger.stored.replace(union_all([retained, fresh]))
    return actions.withColumn("phase", lit(phase.name))


def refresh_stored_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update all stored tables from the new crawl, retiring withdrawn entries and their dependents.

    Newly listed names are first appended to `drug_names`. A result key that is no longer requested,
    or a name the service no longer recognizes, is RETIRED and its rows are deleted. A key whose
    responses produce rows is FRESH, and these replace its stored rows. Any other key is KEPT, or
    MISSING if it has no rows.

    Removed rows are first appended to `archive/TABLE` with their key's action. Unchanged tables are
    not rewritten, so a rerun only completes the work left by an interrupted run. Returns each key
    with its action and its row count before and after.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    _add_new_names(workspace)
    actions = union_all(_refresh_phase(workspace, phase) for phase in PHASES)
    return actions.select(*REQUEST_KEY, "action", "rows_before", "rows_after")
