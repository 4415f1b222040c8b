"""Migrate the working folder of a collector that stored its results in CSV and log files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when
from pyspark.sql.types import StructType

from pricemill.functions.csv_text import field_at, split_fields
from pricemill.functions.text import before_first
from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.ordered import with_row_number
from pricemill.operators.staging import materialize
from pricemill.phases import PHASE_NAMES, PHASES
from pricemill.plans.upkeep.result_files import folder_of, load_records
from pricemill.sources.csv_exports import CsvExports
from pricemill.sources.schemas import LANDED_SCHEMAS
from pricemill.sources.text_files import read_lines
from pricemill.sources.workspace import Workspace

# File names used by the collector.
NAMES_FILE = "all_drug_names.csv"
IMAGE_LOG_FILE = "img_downloader.log"
CURRENT_LOG_SUFFIX = "_log.log"
PREVIOUS_LOG_SUFFIX = "_log_prev.log"


def _write_numbered_table(
    workspace: Workspace, table_name: str, df: DataFrame, order_by: list[str]
) -> None:
    columns = StructType.fromDDL(LANDED_SCHEMAS[table_name]).names
    workspace.table(table_name).replace(
        with_row_number(materialize(df), order_by, columns[0]).select(*columns)
    )


def _import_results(workspace: Workspace, folder: str) -> None:
    lines = read_lines(workspace.spark, folder, "*.csv")
    exports = CsvExports.from_lines(lines)
    fetch_times = lines.selectExpr("file_id", "modified_at AS fetched_at").distinct()
    order_by = ["fetched_at", "file_id", "record_no"]

    names = exports.records.where(col("file_name") == NAMES_FILE)
    names = names.where("record_no > 0 OR text <> 'drug_name'")
    names = names.withColumn("drug_name", field_at(split_fields(col("text")), lit(0)))
    _write_numbered_table(
        workspace, "drug_names", lookup_join(names, fetch_times, ["file_id"]), order_by
    )

    rejected = []
    for phase in PHASES:
        loaded = load_records(exports.where(col("folder") == folder_of(phase)), phase)
        _write_numbered_table(
            workspace,
            phase.result_table,
            lookup_join(loaded.typed, fetch_times, ["file_id"]),
            order_by,
        )
        rejected.append(loaded.rejected)
    workspace.table("import_quarantine").replace(union_all(rejected))


def _is_phase_log_file(suffix: str) -> Column:
    return col("file_name").isin([phase + suffix for phase in PHASE_NAMES])


def _import_logs(workspace: Workspace, folder: str) -> None:
    lines = read_lines(workspace.spark, folder, "*.log")
    lines = lines.withColumn("line", regexp_replace("line", r"\r\z", ""))
    order_by = ["file_id", "block", "serial"]
    _write_numbered_table(
        workspace,
        "image_log",
        lines.where(col("file_name") == IMAGE_LOG_FILE),
        order_by,
    )

    session_id = when(_is_phase_log_file(PREVIOUS_LOG_SUFFIX), 1).when(
        _is_phase_log_file(CURRENT_LOG_SUFFIX), 2
    )
    run_log = lines.withColumns(
        {
            "phase": before_first(col("file_name"), "_"),
            "session_id": session_id.cast("bigint"),
        }
    )
    _write_numbered_table(
        workspace,
        "run_log",
        run_log.where("session_id IS NOT NULL"),
        ["session_id", *order_by],
    )


def import_collector_files(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Overwrite the tables in `out_dir` with the collector's files, read recursively from `folder`.

    Result files are in folders such as `drug_prices`. They contain no timestamps, so modification
    time is used to order the files and as the fetch time of their prices. Malformed records go to
    `import_quarantine`. A phase's previous log becomes session 1 and its current log session 2.
    """
    workspace = Workspace(spark, folder, out_dir)
    _import_results(workspace, folder)
    _import_logs(workspace, folder)
