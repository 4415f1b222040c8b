"""Backfill the stored tables from historical CSV exports, for requests with no stored results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from pricemill.functions.fingerprints import fingerprint_exprs
from pricemill.functions.numbers import parse_price, price_status
from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.ordered import with_row_number
from pricemill.operators.staging import ScratchSpace, materialize, run_concurrently
from pricemill.phases import REQUEST_KEY, PHASES, PRICES, Phase
from pricemill.plans.harvest.ledger import Ledger
from pricemill.plans.harvest.stored_rows import LINE_STEP, next_line_boundary
from pricemill.plans.upkeep.result_files import exports_of, folder_of, load_records
from pricemill.sources.csv_exports import CsvExports
from pricemill.sources.schemas import RESULT_COLUMNS, STORED_COLUMNS
from pricemill.sources.workspace import Workspace

_MICROS_PER_SECOND = 1_000_000


def with_import_actions(
    records_df: DataFrame, ledger: Ledger, phase: Phase
) -> DataFrame:
    """Add an import `action` to each typed record. `records_df` is expected to be a scan."""
    required_columns = [name for name in phase.result_key if name != "pharmacy_id"]
    value_columns = list(RESULT_COLUMNS[phase.name])
    if phase is PRICES:
        required_columns.append("type")
        value_columns[value_columns.index("price")] = "typed_price"
        raw_price = col("price")
        records_df = records_df.withColumn(
            "typed_price", struct(parse_price(raw_price), price_status(raw_price))
        )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))
    dedup_keys = {
        name: expr(sql)
        for name, sql in fingerprint_exprs(["file_id", *value_columns]).items()
    }
    complete_df = records_df.where(is_complete).withColumns(dedup_keys)

    requests_df = complete_df.groupBy(*phase.result_key).agg(
        F.max("file_id").alias("newest_file_id")
    )
    first_records_df = complete_df.groupBy(*dedup_keys).agg(
        F.min("record_no").alias("first_record_no")
    )
    joined_df = lookup_join(
        complete_df, ledger.unanswered(requests_df), phase.result_key
    )
    action_expr = """CASE
        WHEN newest_file_id IS NULL THEN 'STORED'
        WHEN file_id < newest_file_id THEN 'SUPERSEDED'
        WHEN record_no > first_record_no THEN 'REPEAT'
        ELSE 'IMPORTED'
    END AS action"""
    classified_df = lookup_join(
        joined_df, first_records_df, list(dedup_keys)
    ).selectExpr(*records_df.columns, action_expr)
    return classified_df.union(
        records_df.where(~is_complete).selectExpr("*", "'INCOMPLETE'")
    )


def _build_backfill_rows(
    stored_df: DataFrame, imported_df: DataFrame, row_count: int, phase: Phase
) -> DataFrame:
    """Assign imported records line numbers, and price timestamps, that precede all stored rows."""
    timestamp_expr = (
        f"min(unix_micros(fetched_at)) - {_MICROS_PER_SECOND}"
        if phase is PRICES
        else "0"
    )
    first_line_no, fetched_at_micros = stored_df.selectExpr(
        "zeroifnull(min(line_no))", timestamp_expr
    ).first()
    base_line_no = next_line_boundary(first_line_no) - (row_count + 2) * LINE_STEP
    backfill_df = imported_df.selectExpr(
        "*",
        f"{base_line_no}L + position * {LINE_STEP} AS line_no",
        f"timestamp_micros({fetched_at_micros or 0}) AS fetched_at",
    )
    return backfill_df.select("line_no", *STORED_COLUMNS[phase.name])


def _import_phase(workspace: Workspace, exports: CsvExports, phase: Phase) -> DataFrame:
    ledger = Ledger(workspace, phase)
    loaded = load_records(exports.where(col("folder") == folder_of(phase)), phase)
    with ScratchSpace() as scratch:
        loaded = loaded._replace(checked=scratch.materialize(loaded.checked))
        records_df = materialize(with_import_actions(loaded.typed, ledger, phase))
        incomplete_df = records_df.where("action = 'INCOMPLETE'").selectExpr(
            "file_id",
            "record_no",
            f"to_json(struct({', '.join(RESULT_COLUMNS[phase.name])})) AS text",
            "'incomplete request' AS reason",
        )
        with_file_names_df = lookup_join(
            incomplete_df, exports.files.select("file_id", "file_name"), ["file_id"]
        )
        quarantine_table = workspace.table(f"imported_{phase.name}_quarantine")
        quarantine_table.replace(union_all([loaded.rejected, with_file_names_df]))

    imported_df = records_df.where("action = 'IMPORTED'")
    row_count = imported_df.count()
    imported_df = with_row_number(
        imported_df, ["file_id", "record_no"], "position", row_count=row_count
    )
    if row_count:
        ledger.stored.append(
            _build_backfill_rows(
                ledger.stored.read_or_empty(), imported_df, row_count, phase
            )
        )
    report_df = union_all([imported_df, records_df.where("action <> 'IMPORTED'")])
    return report_df.selectExpr(
        "file_id",
        "record_no",
        f"'{phase.name}' AS phase",
        *phase.result_key,
        "action",
        "position",
    )


def import_result_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Import historical CSV exports into the stored tables so their requests are not refetched.

    A record is INCOMPLETE if a required request field is null, STORED if its request already has
    stored rows, SUPERSEDED if a newer file covers its request, and REPEAT if it duplicates an
    earlier record in the same file. All others are IMPORTED in `position` order. In `csv_dir`,
    which contains the four phase folders, files whose names sort later are considered newer.

    Imported rows are ordered before all existing rows, which are not rewritten. The files have no
    timestamps, so `fetched_at` is set to one second before the oldest stored price, or to the Unix
    epoch if there is none. Malformed and incomplete records are written to
    `imported_PHASE_quarantine`. The import is idempotent.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    exports = exports_of(workspace, csv_dir, ".csv")
    exports = exports.numbered_by_name() if csv_dir else exports
    records_df = union_all(
        run_concurrently(
            *(partial(_import_phase, workspace, exports, p) for p in PHASES)
        )
    )
    return records_df.select("file_id", "record_no", *REQUEST_KEY, "action", "position")
