"""Parse and format the collector's log lines: `yyyy-MM-dd HH:mm:ss,SSS - LEVEL - message`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from pricemill.functions.clock import format_utc
from pricemill.functions.json_text import (
    parse_json_object,
    variant_integer,
    variant_text,
)
from pricemill.functions.text import collapse_line_breaks
from pricemill.phases import ADJ, Phase

# The collector's log format and the messages that restarts depend on.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss,SSS"
SEPARATOR = " - "
REQUEST_PREFIX = "Request parameters: "
FAILURE_PREFIX = "Request failed at row "
FAILURE_NAME_LABEL = " for Drug: "
FAILURE_ID_LABEL = " with ID: "
FAILURE_QTY_LABEL = ", Qty: "
FAILURE_PHARMACY_LABEL = ", and Pharmacy ID: "
FAILURE_ERROR_LABEL = ". Error: "
MISSING_VALUE = "None"
COMPLETED = "Scraping process completed."

REQUEST_MARKER = f"{SEPARATOR}INFO{SEPARATOR}{REQUEST_PREFIX}"
FAILURE_MARKER = f"{SEPARATOR}ERROR{SEPARATOR}{FAILURE_PREFIX}"

_TIMESTAMP_REGEX = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
)
_REQUEST_SCHEMA = """struct<
    drug_name: variant, drug_id: variant, qty: variant, pharmacy_id: variant, type: variant>"""
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def parse_log_timestamp(line: Column) -> Column:
    """Parse a line's leading timestamp as UTC, returning null if it is missing or invalid."""
    timestamp_str = translate(substring(line, 1, len(TIME_PATTERN)), ",", ".")
    return when(
        line.rlike(_TIMESTAMP_REGEX),
        concat(timestamp_str, lit("Z")).try_cast("timestamp"),
    )


def parse_log_level(line: Column) -> Column:
    """Extract the log level after the timestamp, returning an empty string if there is none."""
    return regexp_extract(line, f"{_TIMESTAMP_REGEX}{SEPARATOR}([A-Z]+){SEPARATOR}", 1)


def parse_request_json(text: Column) -> Column:
    """Parse a logged request into a struct of variants; null if `text` is not a JSON object."""
    return parse_json_object(text, _REQUEST_SCHEMA)


def request_columns(request: Column) -> list[Column]:
    """Convert `parse_request_json` output to typed columns. Missing or invalid fields are null."""
    return [
        variant_text(request["drug_name"]).alias("drug_name"),
        variant_integer(request["drug_id"], "bigint").alias("drug_id"),
        variant_integer(request["qty"], "int").alias("qty"),
        variant_integer(request["pharmacy_id"], "bigint").alias("pharmacy_id"),
        variant_text(request["type"]).alias("type"),
    ]


def format_request_message(phase: Phase) -> Column:
    """Build the success log message for the request in the current row."""
    fields = (*phase.request, "type") if phase is ADJ else phase.request
    return concat(lit(REQUEST_PREFIX), to_json(struct(*fields), _JSON_OPTIONS))


def to_escaped_json(struct_col: Column) -> Column:
    """Serialize a struct to JSON, escaping values so they cannot be mistaken for log labels.

    Returns null for null input.
    """
    # Spark emits no space after a key's colon, so ": " only occurs inside strings.
    return replace(to_json(struct_col, _JSON_OPTIONS), lit(": "), lit(r"\u003a "))


def format_failure_message(phase: Phase, last_success: Column, cause: Column) -> Column:
    """Build the failure log message for the request in the current row.

    `last_success` identifies the session's last write before the failure, or is null if none.
    """

    def format_field(label: str, field: str) -> list[Column]:
        value = col(field).cast("string") if field in phase.request else lit(None)
        return [lit(label), coalesce(value, lit(MISSING_VALUE))]

    last_success_str = coalesce(last_success.cast("string"), lit(MISSING_VALUE))
    parts = [
        lit(FAILURE_PREFIX),
        last_success_str,
        *format_field(FAILURE_NAME_LABEL, "drug_name"),
    ]
    if "drug_id" in phase.request:
        parts += format_field(FAILURE_ID_LABEL, "drug_id")
    if "qty" in phase.request:
        parts += format_field(FAILURE_QTY_LABEL, "qty")
        parts += format_field(FAILURE_PHARMACY_LABEL, "pharmacy_id")
    return collapse_line_breaks(concat(*parts, lit(FAILURE_ERROR_LABEL), cause))


def format_log_line(timestamp: Column, level: Column, message: Column) -> Column:
    """Build a complete log line in the collector's format."""
    return concat_ws(SEPARATOR, format_utc(timestamp, TIME_PATTERN), level, message)
