"""Parse and format the prices, ids and quantity lists used in result files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    when,
)

from pricemill.functions.text import before_first

MONEY_TYPE = "decimal(12,2)"

# Placeholder used in result files when the response contained no price.
NO_PRICE_TEXT = "No Price Found"

_PLAIN_DECIMAL = r"\A[0-9]{1,9}(\.[0-9]+)?\z"
_WHITESPACE = r"[ \t\r\n]*+"
_INTEGER = rf"{_WHITESPACE}-?(?:0|[1-9][0-9]*+){_WHITESPACE}"
_INTEGER_LIST = (
    rf"\A{_WHITESPACE}\[(?:{_INTEGER}(?:,{_INTEGER})*+|{_WHITESPACE})\]{_WHITESPACE}\z"
)


def is_plain_price(text: Column) -> Column:
    """Return whether `text` consists only of one to nine digits and an optional fractional part."""
    return text.rlike(_PLAIN_DECIMAL)


def parse_price(text: Column) -> Column:
    """Parse a plain decimal price, rounding once (half up) to cents; null for invalid input."""
    return when(is_plain_price(text), text.try_cast(MONEY_TYPE))


def price_status(text: Column) -> Column:
    """Return OK for a valid price, NO_PRICE for null or the placeholder, and INVALID otherwise."""
    return (
        when(is_plain_price(text), "OK")
        .when(text.isNull() | (text == NO_PRICE_TEXT), "NO_PRICE")
        .otherwise("INVALID")
    )


def format_price(amount: Column) -> Column:
    """Format an amount for a result file: two decimal places, or the placeholder for null."""
    return coalesce(amount.cast("string"), lit(NO_PRICE_TEXT))


def normalize_number(text: Column) -> Column:
    """Strip leading and trailing zero padding from an unsigned decimal string; null if invalid.

    Two results are equal if and only if the numbers are equal, regardless of precision.
    """
    padding_regex = r"\A0+(?=[0-9])|\.0+\z|(\.[0-9]*[1-9])0+\z"
    return when(
        text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), regexp_replace(text, padding_regex, "$1")
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse digits with an optional `.0` suffix as an integer; null if invalid or on overflow."""
    return when(
        text.rlike(r"\A[0-9]+(\.0)?\z"), before_first(text, ".").try_cast(data_type)
    )


def parse_integer_list(text: Column) -> Column:
    """Parse a JSON array containing only 32-bit integers; null for any other input."""
    return from_json(when(text.rlike(_INTEGER_LIST), text), "array<int>")


def format_integer_list(numbers: Column) -> Column:
    """Format an integer array for a result file, e.g. `[30, 60]`; null for null input."""
    elements = array_join(numbers.cast("array<string>"), ", ", "null")
    return concat(lit("["), elements, lit("]"))
