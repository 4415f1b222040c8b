"""Test the physical plan properties that job performance depends on."""

import pytest

from pricemill.operators.bloom import bloom_prefilter
from pricemill.phases import ADJ, COMBOS, INFO, PHASES, PRICES
from pricemill.plans.harvest.answers import (
    match_entry_responses,
    match_request_responses,
    newest_answers,
    explode_result_rows,
)
from pricemill.plans.harvest.work_lists import work_list
from pricemill.plans.pricing.offers import get_coupon_offers
from pricemill.sources.workspace import Workspace
from tests.support import get_physical_plan, settings


@pytest.fixture
def workspace(spark, sample_dir):
    """Yield the sample workspace with auto-broadcast joins disabled to simulate large tables."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, large_table_conf):
        yield Workspace(spark, sample_dir)


@pytest.mark.parametrize(
    ("phase", "shuffles"), [(INFO, 2), (COMBOS, 2), (PRICES, 2), (ADJ, 3)]
)
def test_response_bodies_are_parsed_once_and_never_shuffled(workspace, phase, shuffles):
    responses_df = match_request_responses(
        work_list(workspace, phase), workspace.read("captures"), phase
    )
    plan_lines = get_physical_plan(
        explode_result_rows(responses_df, phase)
    ).splitlines()
    [parse_index] = [
        i
        for i, line in enumerate(plan_lines)
        if "from_json" in line and "body#" in line
    ]
    assert not any("body#" in line for line in plan_lines[:parse_index])
    assert any(f"EqualTo(phase,{phase.name})" in line for line in plan_lines)
    assert (
        sum("Exchange hashpartitioning(drug_name" in line for line in plan_lines)
        == shuffles
    )
    # Two more exchanges build and broadcast the filter that drops unrequested bodies before parsing.
    assert sum("Exchange" in line for line in plan_lines) == shuffles + 2
    assert any("BroadcastHashJoin" in line for line in plan_lines[parse_index:])


@pytest.mark.parametrize("phase", PHASES)
def test_work_list_is_matched_to_responses_in_one_shuffle(workspace, phase):
    plan = get_physical_plan(
        match_entry_responses(
            work_list(workspace, phase), workspace.read("captures"), phase
        )
    )
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning(drug_name")
    assert "Join" not in after_shuffle and "body#" not in after_shuffle
    assert before_shuffle.index("partial_max") < before_shuffle.index("body#")
    assert before_shuffle.index("body#") < before_shuffle.index("BroadcastHashJoin")
    assert f"EqualTo(phase,{phase.name})" in before_shuffle


def test_bloom_prefilter_runs_before_json_parsing(workspace):
    captures_df = workspace.read("captures")
    failures_df = workspace.read("failed_requests")
    plan = get_physical_plan(
        newest_answers(
            bloom_prefilter(captures_df, failures_df, PRICES.request), PRICES
        )
    )
    assert plan.index("from_json") < plan.index("BroadcastHashJoin")
    assert "EqualTo(phase,prices)" in plan


def test_coupon_offers_use_one_shuffle_with_column_pruning_and_predicate_pushdown(
    workspace,
):
    plan = get_physical_plan(get_coupon_offers(workspace.read("price_rows")))
    assert plan.count("Exchange") == 1
    assert "partial_" in plan
    assert "EqualTo(type,COUPON)" in plan
    assert "_name" not in plan
