"""Strict JSON parsing.

By default, `from_json` accepts single quotes, ignores trailing content after the first value, and
cannot distinguish truncated input from a field type mismatch. This module wraps the input in an
envelope, as the first value of a two-key map. The parsed map has exactly those keys only if the
input is a single JSON value. The envelope uses a random sentinel key, so the input cannot close
the map early and spoof the rest.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    from_json,
    lit,
    lower,
    map_entries,
    map_keys,
    schema_of_variant,
    try_element_at,
    when,
)

from pricemill.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_SENTINEL_KEY = f"m{uuid.uuid4().hex}"
_ENVELOPE_KEYS = ["text", _SENTINEL_KEY]


def _parse_with_envelope(text: Column, data_type: str) -> Column:
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"text":'), text, lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    return from_json(
        wrapped,
        f"{_SENTINEL_KEY} map<string, {data_type}>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(parsed: Column) -> Column:
    return parsed.unparsed.isNull() & map_keys(parsed[_SENTINEL_KEY]).eqNullSafe(
        lit(_ENVELOPE_KEYS)
    )


def is_json_object(text: Column) -> Column:
    """Return whether `text` is a single well-formed JSON object. Never null."""
    return let(
        _parse_with_envelope(text, "struct<>"),
        lambda parsed: _is_valid_envelope(parsed)
        & parsed[_SENTINEL_KEY]["text"].isNotNull(),
    )


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse `text` as the given struct or map type; null unless it is a single valid JSON object.

    A field that does not match its declared type becomes null without affecting other fields.
    """

    def unwrap_envelope(parsed: Column) -> Column:
        return when(
            _is_valid_envelope(parsed) | is_json_object(text),
            parsed[_SENTINEL_KEY]["text"],
        )

    return let(_parse_with_envelope(text, data_type), unwrap_envelope)


def variant_text(value: Column) -> Column:
    """Extract a string from a variant, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_integer(value: Column, data_type: str) -> Column:
    """Extract an integer from a variant (12.0 becomes 12), returning null for any other value."""
    variant_type = schema_of_variant(value)
    number = value.try_cast("decimal(38,18)")
    has_zero_fraction = variant_type.rlike("^(DECIMAL|DOUBLE)") & (
        number == floor(number)
    )
    return when(
        (variant_type == "BIGINT") | has_zero_fraction, value.try_cast(data_type)
    )


def lookup_ignoring_case(map_col: Column, key: Column) -> Column:
    """Look up `key` in a map case-insensitively, returning the value of the last match."""
    matches = F.filter(
        map_entries(map_col), lambda entry: lower(entry.key) == lower(key)
    )
    return try_element_at(matches, lit(-1))["value"]
