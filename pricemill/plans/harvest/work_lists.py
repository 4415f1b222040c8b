"""Derive each phase's work list of requests from the stored results of the previous phase."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from pricemill.functions.numbers import parse_integer_list
from pricemill.operators.keyed import earliest, latest, drop_null_rows
from pricemill.phases import ADJ, PRICES, Phase
from pricemill.sources.schemas import RESULT_COLUMNS
from pricemill.sources.workspace import Workspace


def request_key_exprs(phase: Phase) -> list[str]:
    """Return SQL expressions for `phase` and all request columns, with nulls for unused columns."""
    column_types = RESULT_COLUMNS[ADJ.name]
    null_exprs = [
        f"{column_types[name]}(NULL) AS {name}"
        for name in ADJ.request[len(phase.request) :]
    ]
    return [f"'{phase.name}' AS phase", *phase.request, *null_exprs]


def filter_complete_requests(df: DataFrame, phase: Phase) -> DataFrame:
    """Drop rows with a null request key column, except `pharmacy_id`, which some prices lack."""
    return drop_null_rows(
        df, [column for column in phase.request if column != "pharmacy_id"]
    )


def extract_entries(input_rows: DataFrame, phase: Phase) -> DataFrame:
    """Extract a phase's work list, keeping duplicates. `line_no` and `pos` define its order."""
    if phase is PRICES:
        quantities = posexplode(parse_integer_list(col("qtys"))).alias("pos", "qty")
        entries = input_rows.select("*", quantities)
    else:
        entries = input_rows.withColumn("pos", lit(0))
    if phase is ADJ:
        entries = entries.where("type = 'COUPON'")
    return filter_complete_requests(entries, phase).select(
        "line_no", "pos", *phase.request
    )


def deduplicate_entries(entries: DataFrame, phase: Phase) -> DataFrame:
    """Deduplicate by request key, keeping the entry that an interrupted run would resume after."""
    deduplicate = earliest if phase.resumes_after_first else latest
    return deduplicate(
        entries.select("line_no", "pos", *phase.request),
        phase.request,
        ["line_no", "pos"],
    )


def work_list(workspace: Workspace, phase: Phase) -> DataFrame:
    """Read a phase's work list. Raises an error if its input table is missing."""
    return extract_entries(workspace.read(phase.input_table), phase)
