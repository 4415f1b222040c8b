"""Explicit schemas of the landed tables. Nothing is inferred, so `bin` keeps its leading zeros."""

from collections.abc import Mapping

# The columns of each phase's result records, in file order, without line number or fetch time.
RESULT_COLUMNS = {
    "info": {
        "drug_name": "string",
        "drug_id": "bigint",
        "drug_class": "string",
        "sub_name": "string",
        "schedule": "int",
        "description": "string",
        "image_url": "string",
    },
    "combos": {
        "drug_id": "bigint",
        "drug_name": "string",
        "generic_status": "string",
        "form": "string",
        "dosage": "string",
        "qtys": "string",
    },
    "prices": {
        "drug_id": "bigint",
        "drug_name": "string",
        "qty": "int",
        "pharmacy_id": "bigint",
        "pharmacy_name": "string",
        "type": "string",
        "price": "string",
    },
    "adj": {
        "drug_name": "string",
        "drug_id": "bigint",
        "qty": "int",
        "pharmacy_id": "bigint",
        "group_id": "string",
        "bin": "string",
        "pcn": "string",
        "type": "string",
    },
}

# The columns required in every record of a phase. Adj records without a pharmacy lack `type`.
REQUIRED_COLUMNS = {
    phase: [name for name in columns if (phase, name) != ("adj", "type")]
    for phase, columns in RESULT_COLUMNS.items()
}

# The data columns of a stored row, excluding its line number.
STORED_COLUMNS = {
    phase: [*columns, *["fetched_at"] * (phase == "prices")]
    for phase, columns in RESULT_COLUMNS.items()
}


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


_COMBINED_RESULT_SCHEMA = _to_ddl(
    {k: v for columns in RESULT_COLUMNS.values() for k, v in columns.items()}
)
_REQUEST_SCHEMA = (
    "drug_name string, drug_id bigint, qty int, pharmacy_id bigint, type string"
)

LANDED_SCHEMAS = {
    "index_pages": "page_id bigint, letter string, status int, html string, captured_at timestamp",
    "captures": f"""seq bigint, phase string, session_id bigint, {_REQUEST_SCHEMA},
        status int, body string, error string, captured_at timestamp""",
    "drug_names": "line_no bigint, drug_name string",
    "info_rows": f"line_no bigint, {_to_ddl(RESULT_COLUMNS['info'])}",
    "combo_rows": f"line_no bigint, {_to_ddl(RESULT_COLUMNS['combos'])}",
    "price_rows": f"line_no bigint, {_to_ddl(RESULT_COLUMNS['prices'])}, fetched_at timestamp",
    "adj_rows": f"line_no bigint, {_to_ddl(RESULT_COLUMNS['adj'])}",
    "failed_requests": f"""failure_id bigint, phase string, session_id bigint, failed_at timestamp,
        {_REQUEST_SCHEMA}, error string, last_success_row struct<{_COMBINED_RESULT_SCHEMA}>""",
    "run_log": "seq bigint, phase string, session_id bigint, line string",
    "image_log": "line_no bigint, line string",
    "csv_files": "file_id bigint, folder string, file_name string, content string",
}

# The log has one partition per session. Not every phase value is a valid folder name, and a
# session stays in the current slot until log rotation finds a newer one.
TABLE_LAYOUTS = {
    "run_log": {
        "partition_by": ["log_phase", "slot", "session_id"],
        "defaults": {
            "log_phase": f"IF(phase IN {tuple(RESULT_COLUMNS)}, phase, 'other')",
            "slot": "'current'",
        },
    }
}

# Maps each info column modified by cleaning to the column that preserves its original value.
SOURCE_COLUMNS = {"description": "source_description", "image_url": "source_image_url"}

# Metadata that jobs add to a stored row alongside its landed columns. Rewrites must preserve it.
_REPAIR_METADATA_SCHEMA = "original_line_no bigint, failure_id bigint"
METADATA_SCHEMAS = {
    "info_rows": f"{_REPAIR_METADATA_SCHEMA}, {_to_ddl(dict.fromkeys(SOURCE_COLUMNS.values(), 'string'))}",
    "combo_rows": _REPAIR_METADATA_SCHEMA,
    "price_rows": _REPAIR_METADATA_SCHEMA,
    "adj_rows": _REPAIR_METADATA_SCHEMA,
    "run_log": "capture_seq bigint",
}
METADATA_COLUMNS = (
    "original_line_no",
    "failure_id",
    "capture_seq",
    *SOURCE_COLUMNS.values(),
)
