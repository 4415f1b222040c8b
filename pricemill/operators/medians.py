"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from pricemill.operators.ordered import Sequences, sum_after, sum_before
from pricemill.operators.staging import materialize


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of `value_col` per group, averaging the middle two for an even count.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. This counts
    the occurrences of each value and selects those with at most half of the rows on either side.
    """
    counts = materialize(
        df.where(f"{value_col} IS NOT NULL").groupBy(*group_cols, value_col).count()
    )
    return (
        Sequences.of(counts, group_cols, [value_col])
        .with_running(below=sum_before("count"), above=sum_after("count"))
        .rows.where("abs(below - above) <= count")
        .groupBy(*group_cols)
        .agg(avg(value_col).cast("double").alias(output_col))
    )
