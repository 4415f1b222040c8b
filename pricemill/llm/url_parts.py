"""Extract URL components and normalize equivalent URLs to a canonical form.

Crawled URLs are often malformed, so this uses string operations rather than a strict URL parser.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    transform,
    translate,
    try_url_decode,
    upper,
    when,
)

from pricemill.functions.binding import let

# Query parameters that only track the traffic source and never identify a page.
TRACKING_PARAMETER = r"\A(?i:utm_[a-z_]*|gclid|fbclid|msclkid)(=|\z)"

_AUTHORITY_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_DECORATIONS = r"(?s)\A(.*@)?(www\.)?|\.?(:(80|443)?)?\z"
# Percent-encoded unreserved characters (letters, digits, "-", ".", "_", "~"), safe to decode.
_NEEDLESS_ESCAPE = r"\A%(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def _extract_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _AUTHORITY_PATH_QUERY, group_index), lit(""))


def host_of(url: Column) -> Column:
    """Return the URL authority with A-Z lowercased, or an empty string if there is no `://`.

    The authority runs from the first `://` to the next `/`, `?` or `#`.
    """
    return translate(
        _extract_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path_of(url: Column) -> Column:
    """Return the path between the host and the next `?` or `#`; empty if there is no `://`."""
    return _extract_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the normalized host, path and query, or null if the URL has no host.

    Strips the scheme, credentials, a leading `www.`, ports 80 and 443, the fragment and tracking
    parameters. Decodes unreserved characters, resolves dot segments, removes duplicate and trailing
    slashes, and sorts the query parameters. The path and query remain case-sensitive.
    """
    host = nullif(regexp_replace(host_of(url), _HOST_DECORATIONS, ""), lit(""))
    path = _normalize_path(let(path_of(url), _normalize_escapes))
    return concat(
        host, path, _normalize_query(let(_extract_part(url, 3), _normalize_escapes))
    )


def _normalize_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_chunk(chunk: Column) -> Column:
        escape = left(chunk, lit(3))
        rest = substr(chunk, lit(4))
        return (
            when(chunk.rlike(_NEEDLESS_ESCAPE), concat(try_url_decode(escape), rest))
            .when(chunk.rlike(r"\A%\p{XDigit}{2}"), concat(upper(escape), rest))
            .otherwise(chunk)
        )

    normalized = array_join(transform(split(text, "(?=%)"), normalize_chunk), "")
    return when(text.contains("%"), normalized).otherwise(text)


def _normalize_path(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    def build_path(segments: Column) -> Column:
        resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
        normalized = when(array_contains(segments, ".."), resolved).otherwise(segments)
        return concat_ws("/", lit(""), normalized)

    return let(array_remove(array_remove(split(path, "/"), ""), "."), build_path)


def _normalize_query(query: Column) -> Column:
    params = array_remove(split(query, "&"), "")
    filtered = F.filter(params, lambda param: ~param.rlike(TRACKING_PARAMETER))
    return concat_ws(
        "?", lit(""), nullif(array_join(sort_array(filtered), "&"), lit(""))
    )
