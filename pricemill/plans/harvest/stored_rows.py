"""Convert harvested rows to the schemas of the stored result tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricemill.functions.numbers import format_integer_list, format_price
from pricemill.phases import COMBOS, PRICES, Phase
from pricemill.plans.harvest.answers import explode_result_rows

# Line number increment for appended rows. The gaps leave room to insert recovered rows later.
LINE_STEP = 1 << 20


def next_line_boundary(line_no: int) -> int:
    """Return the smallest multiple of `LINE_STEP` greater than `line_no`."""
    return (line_no // LINE_STEP + 1) * LINE_STEP


def to_stored_rows(responses: DataFrame, phase: Phase) -> DataFrame:
    """Explode responses into result rows, with quantities and prices in the stored text format."""
    rows = explode_result_rows(responses, phase)
    if phase is COMBOS:
        return rows.withColumn("qtys", format_integer_list(col("qtys")))
    if phase is PRICES:
        formatted = rows.withColumn("price", format_price(col("price")))
        return formatted.withColumnRenamed("captured_at", "fetched_at")
    return rows
