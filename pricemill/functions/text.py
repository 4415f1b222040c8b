"""String functions for names, descriptions and other free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    regexp_replace,
    substr,
    substring_index,
    translate,
    when,
)

_TAG = r"<[^>]++>"
_UNCLOSED_TAG = r"<[^>]*+\z"
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def before_first(text: Column, delimiter: str) -> Column:
    """Return the substring before the first `delimiter`, or the whole string if not found."""
    return substring_index(text, delimiter, 1)


def after_first(text: Column, delimiter: str) -> Column:
    """Return the substring after the first `delimiter`, or null if not found."""
    start = instr(text, delimiter)
    return when(start > 0, substr(text, start + len(delimiter)))


def strip_tags(text: Column) -> Column:
    """Remove HTML tags, matched from a `<` to the next `>`. An empty `<>` is preserved."""
    # Matching and restoring a trailing unclosed tag keeps the scan linear on input with many "<".
    return regexp_replace(text, f"{_TAG}|({_UNCLOSED_TAG})", "$1")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE, "")


def slugify(name: Column) -> Column:
    """Convert a name to its catalog lookup slug: `Abc / Def (Gh)` becomes `Abc-Def-Gh`."""
    hyphenated = translate(strip_whitespace(name), " /()", "--")
    return regexp_replace(hyphenated, r"-(?=-|\z)", "")


def collapse_line_breaks(text: Column) -> Column:
    """Replace each run of line breaks with a space."""
    return regexp_replace(text, r"[\v\x1c-\x1e]+", " ")
