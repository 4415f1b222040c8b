"""Backfill the stored price and adjudication tables from the captures."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from pricemill.functions.numbers import MONEY_TYPE, NO_PRICE_TEXT
from pricemill.operators.keyed import union_all
from pricemill.operators.staging import materialize
from pricemill.phases import ADJ, PRICES, Phase
from pricemill.plans.harvest.ledger import Ledger
from pricemill.plans.harvest.session import Session, turns_for
from pricemill.plans.harvest.work_lists import extract_entries
from pricemill.sources.workspace import Workspace

log = logging.getLogger(__name__)


def append_missing(
    workspace: Workspace, phase: Phase, input_rows: DataFrame
) -> DataFrame:
    """Append rows for requests missing from a phase's stored table, and return the new rows.

    Rows are written in work-list order so that the last one is a valid checkpoint.
    """
    ledger = Ledger(workspace, phase)
    empty_result = (
        ledger.stored.read_or_empty().withColumn("pos", lit(None).cast("int")).limit(0)
    )
    missing_entries = materialize(ledger.remaining(extract_entries(input_rows, phase)))
    if missing_entries.isEmpty():
        log.info("skipping phase %s: no request is missing", phase.name)
        return empty_result

    session = Session(
        materialize(turns_for(missing_entries, workspace.read("captures"), phase)),
        phase,
    )
    if not session.row_count:
        log.info(
            "phase %s has missing requests, but no capture gives rows for them",
            phase.name,
        )
        return empty_result

    ledger.settle(session)
    return ledger.stored.append(
        session.stored_rows(ledger.last_numbers().line_no, "pos")
    )


def top_up_prices_and_adjudications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing prices, then backfill missing claim routing for all prices.

    Returns the rows that this run appended to `price_rows` and `adj_rows`. Requests with a stored
    placeholder row count as processed, and existing rows are never modified.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    prices = append_missing(workspace, PRICES, workspace.read(PRICES.input_table))
    adjudications = append_missing(
        workspace, ADJ, workspace.read_or_empty(ADJ.input_table)
    )
    appended = union_all(
        rows.withColumn("phase", lit(phase.name))
        for phase, rows in [(PRICES, prices), (ADJ, adjudications)]
    )
    price = nullif(col("price"), lit(NO_PRICE_TEXT)).cast(MONEY_TYPE).alias("price")
    return appended.select(
        "phase",
        *ADJ.request,
        "pos",
        "pharmacy_name",
        "type",
        price,
        "group_id",
        "bin",
        "pcn"
    )
