"""Helpers that prevent Spark from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` so that downstream filters read the resulting column instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, which would parse a response
    once per condition. Spark does not push a filter below the generator whose output it reads.
    """
    return explode(array(value))
