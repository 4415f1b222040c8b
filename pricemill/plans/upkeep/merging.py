"""Merge the results of a new crawl into the rows stored by earlier runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, struct

from pricemill.functions.numbers import parse_integer_list, parse_price
from pricemill.operators.keyed import latest, lookup_join, union_all, drop_null_rows
from pricemill.operators.staging import ScratchSpace
from pricemill.phases import COMBOS, INFO, PRICES, Phase
from pricemill.plans.harvest.answers import match_request_responses, explode_result_rows
from pricemill.plans.harvest.work_lists import work_list
from pricemill.sources.schemas import RESULT_COLUMNS
from pricemill.sources.workspace import Workspace, as_harvested

_INFO_VALUE_COLUMNS = [
    column for column in RESULT_COLUMNS[INFO.name] if column != "drug_name"
]
_PRICE_KEY = ["drug_id", "drug_name", "qty", "pharmacy_id", "type"]


def _get_incoming_rows(workspace: Workspace, phase: Phase) -> DataFrame:
    responses = match_request_responses(
        work_list(workspace, phase), workspace.read("captures"), phase
    )
    return explode_result_rows(responses, phase)


def _upsert(
    workspace: Workspace,
    phase: Phase,
    stored: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Update `current_PHASE`, rewriting only buckets whose stored or incoming rows changed."""
    with ScratchSpace() as scratch:
        fresh = _get_incoming_rows(workspace, phase).select(
            "pos", *RESULT_COLUMNS[phase.name]
        )
        fresh = scratch.materialize(fresh)
        schema = merge_fn(stored, fresh).schema
        table = workspace.keyed_table(f"current_{phase.name}", schema, phase.request)
        table.derive(merge_fn, stored, fresh)
    return table.read()


def remove_regenerated_combos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the stored combos, excluding those that the new crawl also produces.

    The crawl's rows can then be appended without creating duplicates. Quantities are compared as
    parsed lists, so whitespace is ignored. Rows with an invalid list are always retained.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    join_keys = [
        "drug_id",
        "drug_name",
        "generic_status",
        "form",
        "dosage",
        "list",
        "is_valid",
    ]
    fresh = _get_incoming_rows(workspace, COMBOS).selectExpr(
        "*", "qtys AS list", "true AS is_valid"
    )
    stored = (
        workspace.read("combo_rows")
        .withColumn("list", parse_integer_list(col("qtys")))
        .withColumn("is_valid", expr("qtys IS NULL OR list IS NOT NULL"))
    )
    retained = lookup_join(
        stored, fresh.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return retained.drop("list", "is_valid")


def merge_prices(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return each request's latest response, deduplicated to the last row per pharmacy and type.

    `stored` rows are ordered by `fetched_at` and `line_no`; `fresh` rows always count as newer.
    Pharmacy ID 0 means no pharmacy and is converted to null.
    """
    candidates = union_all(
        [
            stored.selectExpr("*", "false AS is_fresh"),
            fresh.selectExpr("*", "true AS is_fresh", "bigint(pos) AS line_no"),
        ]
    )
    order_by = ["is_fresh", "fetched_at", "line_no"]
    candidates = candidates.withColumn("pharmacy_id", expr("nullif(pharmacy_id, 0)"))
    candidates = candidates.select(*_PRICE_KEY, *order_by, "pharmacy_name", "price")
    # After deduplication a request has at most one row per pharmacy and type, however often it was
    # polled, so the window partitions stay small.
    response_version = "struct(is_fresh, fetched_at)"
    is_latest_response = f"{response_version} = max({response_version}) OVER (PARTITION BY drug_id, drug_name, qty)"
    return (
        latest(candidates, _PRICE_KEY, order_by)
        .withColumn("in_newest", expr(is_latest_response))
        .where("in_newest")
        .withColumn("origin", expr("IF(is_fresh, 'fresh', 'stored')"))
        .select(*_PRICE_KEY, "pharmacy_name", "price", "origin")
    )


def upsert_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly harvested prices into the stored ones, keeping each request's latest response.

    A new response replaces all rows for its request, so pharmacies it no longer lists are removed.
    Updates `current_prices`, merging and rewriting only the buckets of changed requests. The result
    always matches a full rebuild from the current contents of `price_rows`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    stored = drop_null_rows(workspace.read_or_empty("price_rows"), PRICES.request)
    stored = stored.withColumn("price", parse_price(col("price")))
    return _upsert(workspace, PRICES, stored, merge_prices)


def merge_info(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return each drug's incoming or latest stored row, with change type and changed columns."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select("drug_name", struct(*_INFO_VALUE_COLUMNS).alias(alias))

    change_type_sql = """CASE
        WHEN stored IS NULL THEN 'INSERTED'
        WHEN fresh IS NULL THEN 'KEPT'
        WHEN stored <=> fresh THEN 'UNCHANGED'
        ELSE 'UPDATED'
    END"""
    changed_columns = [
        expr(
            f"IF(change <> 'UPDATED' OR stored.{name} <=> fresh.{name}, NULL, '{name}')"
        )
        for name in _INFO_VALUE_COLUMNS
    ]
    return (
        pack_values(latest(stored, INFO.request, ["line_no"]), "stored")
        .join(pack_values(fresh, "fresh"), "drug_name", "full")
        .selectExpr(
            "*", "coalesce(fresh, stored) AS merged", f"{change_type_sql} AS change"
        )
        .withColumn("changed_columns", concat_ws(",", *changed_columns))
        .select("drug_name", "merged.*", "change", "changed_columns")
    )


def upsert_drug_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly harvested drug info into the stored info and report the changes per drug.

    An incoming row replaces the whole stored row, but an error response deletes nothing. Updates
    the changed buckets of `current_info`. Every run compares against the original harvested values
    of the latest row per name in `info_rows`, so reruns and cleaning do not affect the report.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    stored = as_harvested(workspace.table("info_rows").read_or_empty())
    valid_rows = drop_null_rows(
        stored.select("line_no", *RESULT_COLUMNS[INFO.name]), INFO.request
    )
    return _upsert(workspace, INFO, valid_rows, merge_info)
