"""Incrementally update the stored harvest by key, feeding each phase's new rows to the next."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.staging import materialize
from pricemill.phases import PHASE_NAMES, PHASES, Phase
from pricemill.plans.harvest.session import (
    WORK_LIST_ORDER,
    rank_responses,
    listed_answers,
    turns_for,
)
from pricemill.plans.harvest.stage import StoredStage
from pricemill.plans.harvest.work_lists import request_key_exprs, extract_entries
from pricemill.sources.workspace import Workspace

log = logging.getLogger(__name__)


def _record_new_responses(
    stage: StoredStage, requests: DataFrame, captures: DataFrame
) -> DataFrame:
    """Record and return the responses that have result rows or that no earlier session logged."""
    if not stage.answers.exists():
        return stage.record(lambda: turns_for(requests, captures, stage.phase))
    responses = listed_answers(requests, captures, stage.phase)
    join_keys = [*stage.phase.request, "seq"]
    logged = (
        stage.answers.read()
        .where("zeroifnull(array_size(rows)) = 0")
        .select(*join_keys)
        .distinct()
    )
    new_responses = materialize(lookup_join(responses, logged, join_keys, "left_anti"))
    if new_responses.isEmpty():
        log.info(
            "skipping phase %s: no remaining request has a new capture",
            stage.phase.name,
        )
        return new_responses
    return stage.record(
        lambda: rank_responses(
            new_responses, new_responses.select(*WORK_LIST_ORDER.values())
        )
    )


def _summarize_outcomes(
    requests: DataFrame, responses: DataFrame, phase: Phase
) -> DataFrame:
    """Return each request with its status and the number of rows it added.

    For combos, any result row completes every request with the same drug name.
    """
    added = responses.selectExpr(
        *phase.request, "seq", "bigint(array_size(rows)) AS rows_added"
    )
    added = added.where("rows_added > 0")
    result_key = phase.result_key
    completed = added.selectExpr(*result_key, "true AS is_done").distinct()
    return lookup_join(
        lookup_join(requests, added, phase.request), completed, result_key
    ).selectExpr(
        *request_key_exprs(phase),
        "zeroifnull(rows_added) AS rows_added",
        "seq",
        "was_wanted IS NULL AS newly_wanted",
        "is_done IS NULL AS still_remaining",
    )


def _continue_stage(
    workspace: Workspace, stage: StoredStage, input_snapshot: DataFrame
) -> DataFrame:
    phase = stage.phase
    entries = extract_entries(workspace.read_or_empty(phase.input_table), phase)
    pending = stage.ledger.remaining(entries)
    prior_requests = extract_entries(input_snapshot, phase).selectExpr(
        *phase.request, "true AS was_wanted"
    )
    requests = materialize(
        lookup_join(pending, prior_requests.distinct(), phase.request)
    )
    return _summarize_outcomes(
        requests,
        _record_new_responses(stage, requests, workspace.read("captures")),
        phase,
    )


def continue_stored_harvest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    phase: str | None = None,
) -> DataFrame:
    """Process the pending requests of all four phases in order, so new rows feed the next phase.

    Rows are appended to the stored tables, unanswered requests are added to `failed_requests`, and
    `run_log` is written last. Pass `phase` to run only that phase. Any interrupted session is
    completed first, and a phase with no new data since its last session writes nothing.

    Returns each request processed in this run, with its `rows_added` count and the `seq` of the
    source capture. `newly_wanted` marks requests generated only by rows added in this run, and
    `still_remaining` marks those that still have no stored result.
    """
    if phase is not None and phase not in PHASE_NAMES:
        raise ValueError(
            f"unknown phase {phase!r}: choose one of {', '.join(PHASE_NAMES)}"
        )
    workspace = Workspace(spark, data_dir, out_dir)
    stages = [StoredStage(workspace, stage_phase) for stage_phase in PHASES]
    for stage in stages:
        stage.finish_interrupted()
    selected = [stage for stage in stages if phase in (None, stage.phase.name)]
    inputs = [workspace.read_or_empty(stage.phase.input_table) for stage in selected]
    return union_all(
        _continue_stage(workspace, stage, df) for stage, df in zip(selected, inputs)
    )
