"""Determine the outcome of a captured attempt from its `status`, `body` and `error` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pricemill.functions.binding import with_pushdown_barrier
from pricemill.functions.json_text import is_json_object, parse_json_object


def _http_ok_body() -> Column:
    return expr("IF(status = 200, body, NULL)")


def is_successful() -> Column:
    """Return whether the attempt got HTTP 200 and a well-formed JSON object. Never null."""
    return is_json_object(_http_ok_body())


def parse_response(schema: str) -> Column:
    """Parse the response body using `schema`, returning null for a failed attempt.

    Select the result as a separate column so that the body is parsed only once.
    """
    return with_pushdown_barrier(parse_json_object(_http_ok_body(), schema))


def failure_cause() -> Column:
    """Return a human-readable failure reason for a failed attempt."""
    return expr("""
        CASE
            WHEN status IS NULL THEN concat_ws(': ', 'no response', nullif(error, ''))
            WHEN status <> 200 THEN concat('HTTP status ', status)
            ELSE 'malformed body'
        END
    """)
