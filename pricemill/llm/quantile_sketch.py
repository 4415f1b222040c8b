"""Mergeable quantile sketches stored as rows: the `count` of values per logarithmic `bucket`.

Implements DDSketch (Masson, Rim and Lee, 2019). Merging adds counts, so a sketch does not depend on
how the rows were partitioned, and sketches from several sources or days merge into exactly the
sketch of their union. Quantile estimates have a relative error of at most one percent.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01
# Values at or below this are treated as zero. About 1,700 buckets cover the range up to a billion.
SMALLEST_VALUE = 1e-6

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(SMALLEST_VALUE, _GROWTH))


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from a column of non-negative values, ignoring nulls."""
    log_bucket = when(col(value_col) > SMALLEST_VALUE, ceil(log(_GROWTH, value_col)))
    bucket = coalesce(log_bucket, lit(_ZERO_BUCKET)).alias("bucket")
    return df.where(col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def rescale_sketches(sketches: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Rescale each sketch to `count` values in at most `count` rows, preserving its distribution."""
    window = Window.partitionBy(*keys)
    cumulative = F.sum("count").over(window.orderBy("bucket"))
    total = F.sum("count").over(window)
    scaled_count = F.round(cumulative * count / total) - F.round(
        (cumulative - col("count")) * count / total
    )
    return sketches.withColumn("count", scaled_count.cast("long")).where("count > 0")


def bucket_value() -> Column:
    """Return the representative value of a row's `bucket`."""
    estimate = F.pow(lit(_GROWTH), "bucket") * 2 / (_GROWTH + 1)
    return when(col("bucket") > _ZERO_BUCKET, estimate).otherwise(0.0)


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's value `count` and one named quantile column per entry in `probabilities`."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    quantile_cols = [
        F.min(when(col("reached") >= probability, bucket_value())).alias(name)
        for name, probability in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
