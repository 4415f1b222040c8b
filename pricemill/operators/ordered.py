"""Row numbers and running aggregates over sequences too large for one task.

A window function sends each partition to a single task: the whole table for a global row number, or
a third of it when one session or request is that skewed. This module splits a long sequence into
contiguous range buckets of similar size, identified by the `_piece` column. Each bucket is its own
window partition, and the other buckets' contributions come from a summary with one row per bucket.

Range bounds are sampled from the sort keys and embedded in the plan as literals. They affect only
how the work is distributed, never the result, and a retried task sees the same buckets. The sample
and the summaries scale with `spark.sql.shuffle.partitions`, not with the data.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    desc,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from pricemill.functions.binding import with_pushdown_barrier
from pricemill.operators.keyed import lookup_join
from pricemill.operators.staging import run_concurrently, shuffle_partitions

BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 32_768
SAMPLED_KEYS_PER_BUCKET = 20

# Minimum bucket size: sorting this many rows in one task is faster than sampling them.
MIN_BUCKET_ROWS = 50_000
MIN_BUCKET_ROWS_SETTING = "spark.pricemill.leastPieceRows"


def _sample_range_bounds(
    keys_df: DataFrame, row_count: int | None = None
) -> list[dict]:
    """Sample sorted range bounds that split `keys_df` into buckets of similar size."""
    spark = keys_df.sparkSession
    row_count = keys_df.count() if row_count is None else row_count
    full_buckets = row_count // int(
        spark.conf.get(MIN_BUCKET_ROWS_SETTING, str(MIN_BUCKET_ROWS))
    )
    num_buckets = min(
        shuffle_partitions(spark) * BUCKETS_PER_PARTITION, MAX_BUCKETS, full_buckets
    )
    if num_buckets < 2:
        return []
    fraction = min(1.0, num_buckets * SAMPLED_KEYS_PER_BUCKET / row_count)
    sorted_keys_json = expr("to_json(sort_array(collect_list(struct(*))))")
    sample = json.loads(
        keys_df.sample(fraction, seed=0).agg(sorted_keys_json).first()[0]
    )
    step = max(len(sample) // num_buckets, 1)
    return sample[step::step]


def _with_range_bucket(
    df: DataFrame, bounds: list[dict], key_schema: StructType, where: str
) -> DataFrame:
    """Assign rows matching `where` a bucket ID, `_piece`: the number of bounds <= their key.

    This is a binary search that resolves one bit of the ID per step. Each step is a separate
    projection, which keeps it in generated code, and includes only the bounds it can reach.
    """
    initial_bucket = expr(f"IF({where}, 0, NULL)")
    df = df.withColumns({"_key": struct(*key_schema.names), "_piece": initial_bucket})
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = from_json(
            lit(json.dumps(bounds[2**bit - 1 :: 2 ** (bit + 1)])), ArrayType(key_schema)
        )
        next_bucket = expr("2 * _piece + IF(get(_pivots, _piece) <= _key, 1, 0)")
        df = df.withColumn("_pivots", pivots).withColumn("_piece", next_bucket)
    return df.drop("_pivots", "_key").withColumn(
        "_piece", with_pushdown_barrier(F.col("_piece"))
    )


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    start: int = 1,
    *,
    row_count: int | None = None,
    sums_before: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add consecutive row numbers by `order_cols`, nulls first. The sort key must be unique.

    `sums_before` maps additional output columns to integer columns to sum over the preceding rows.
    `order_cols` are read several times, so `df` should be a scan or materialized. An approximate
    `row_count` saves one of these passes and affects only the bucketing.
    """
    keys_df, sums_before = df.select(*order_cols), sums_before or {}
    bounds = _sample_range_bounds(keys_df, row_count)
    bucketed_df = _with_range_bucket(df, bounds, keys_df.schema, where="true")
    per_bucket = bucketed_df.groupBy("_piece").agg(
        F.count("*").alias(output_col),
        *[F.sum(col).alias(name) for name, col in sums_before.items()],
    )
    totals = {row["_piece"]: row for row in per_bucket.collect()} if bounds else {}

    def get_bucket_offset(column: str) -> Column:
        subtotals = (
            totals[i][column] if i in totals else 0 for i in range(len(bounds))
        )
        offsets = json.dumps(list(accumulate(subtotals, initial=0)))
        return get(from_json(lit(offsets), "array<bigint>"), "_piece")

    window = Window.partitionBy("_piece").orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    columns = {
        output_col: get_bucket_offset(output_col)
        + row_number().over(window)
        + (start - 1)
    }
    for name, col in sums_before.items():
        columns[name] = (
            get_bucket_offset(name) + F.sum(col).over(running_window) - F.col(col)
        )
    return bucketed_df.withColumns(columns).drop("_piece")


def rank_within_buckets(
    make_df: Callable[[], DataFrame],
    keys_df: DataFrame,
    weight: str,
    key_count: int | None = None,
) -> DataFrame:
    """Add per-bucket ranks and cumulative weights in a single pass over the rows.

    Intended for rows that are expensive to compute and about to be written. After the write,
    `resolve_global_ranks` converts the results to global values without a shuffle.

    `keys_df` is a scan of the sort columns with the same distribution as the rows, and is sampled
    while `make_df` builds the plan. `weight` must not be null. Also adds `next_weight`, which is
    null for the last row of each bucket.
    """
    df, bounds = run_concurrently(
        make_df, lambda: _sample_range_bounds(keys_df, key_count)
    )
    window = f"OVER (PARTITION BY _piece ORDER BY {', '.join(keys_df.columns)}"
    return _with_range_bucket(df, bounds, keys_df.schema, where="true").selectExpr(
        "*",
        f"row_number() {window}) AS _rank",
        f"sum({weight}) {window} ROWS UNBOUNDED PRECEDING) AS _weight_so_far",
        f"lead({weight}) {window}) AS next_weight",
    )


def resolve_global_ranks(
    ranked_df: DataFrame, rank_col: str, cum_weight_col: str
) -> tuple[DataFrame, int, int]:
    """Add consecutive 1-based ranks and cumulative weights to written `rank_within_buckets` output.

    Returns the DataFrame, its row count and its total weight.
    """
    last_rows = ranked_df.where("next_weight IS NULL")
    bucket_ends = last_rows.select("_piece", "_rank", "_weight_so_far").collect()
    exprs, totals = [], []
    for name, local_col in [(rank_col, "_rank"), (cum_weight_col, "_weight_so_far")]:
        subtotals = Counter({row["_piece"]: row[local_col] for row in bucket_ends})
        buckets = range(max(subtotals, default=0) + 1)
        *offsets, total = accumulate(
            (subtotals[bucket] for bucket in buckets), initial=0
        )
        exprs.append(
            f"get(from_json('{offsets}', 'array<bigint>'), _piece) + {local_col} AS {name}"
        )
        totals.append(total)
    other_cols = "* EXCEPT (_piece, _rank, _weight_so_far)"
    return ranked_df.selectExpr(other_cols, *exprs), *totals


class RunningAggregate(NamedTuple):
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool

    def frame(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        # Spark evaluates a growing frame in one pass but recomputes a shrinking one for every row.
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum `value` over the preceding rows, or return 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum `value` over the following rows, or return 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum preceding `value`, which is the nearest if it starts with the sort key."""
    return RunningAggregate(value, F.max, greatest, looks_ahead=False)


def min_after(value: Column | str) -> RunningAggregate:
    """Take the minimum following `value`, which is the nearest if it starts with the sort key."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


@dataclass(frozen=True)
class Sequences:
    """Rows that form one ordered sequence per group. Create instances with `Sequences.of`."""

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]
    _has_hot_groups: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "Sequences":
        """Detect hot groups and split them into range buckets, leaving other groups unsplit.

        `order_cols` must be unique within each group. `df` is read several times, so it should be
        a scan or materialized.
        """
        hashed_df = df.withColumn("_hash", xxhash64(*group_cols))
        keys_df = hashed_df.select("_hash", *order_cols)
        bounds = _sample_range_bounds(keys_df)
        hot_keys = {
            key
            for key, count in Counter(b["_hash"] for b in bounds).items()
            if count > 1
        }
        is_hot = (
            f"_hash IN ({', '.join(map(str, sorted(hot_keys)))})"
            if hot_keys
            else "false"
        )
        hot_bounds = [b for b in bounds if b["_hash"] in hot_keys]
        bucketed_df = _with_range_bucket(
            hashed_df, hot_bounds, keys_df.schema, where=is_hot
        )
        return cls(bucketed_df.drop("_hash"), group_cols, order_cols, bool(hot_keys))

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including any running aggregate columns added so far."""
        return self._rows.drop("_piece")

    def where(self, condition: Column | str) -> "Sequences":
        """Filter the rows. Subsequent running aggregates need no additional shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def with_running(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add one column for each running aggregate."""
        partition_cols = [*self._group, "_piece"]
        df = self._rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    agg.frame(partition_cols, self._order)
                )
                for name, agg in aggregates.items()
            }
        )
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        if self._has_hot_groups:
            summary = self._from_other_pieces(aggregates).withColumnsRenamed(carry_cols)
            df = lookup_join(df, broadcast(summary), partition_cols)
        else:
            df = df.withColumns({name: lit(None) for name in carry_cols.values()})
        totals = {
            name: agg.combine(F.col(name), F.col(carry_cols[name]))
            for name, agg in aggregates.items()
        }
        return replace(self, _rows=df.withColumns(totals).drop(*carry_cols.values()))

    def _from_other_pieces(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Aggregate the preceding or following buckets for each bucket of a hot group.

        The result has fewer than two rows per range bound.
        """
        per_bucket = (
            self._rows.where("_piece IS NOT NULL")
            .groupBy(*self._group, "_piece")
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        return per_bucket.withColumns(
            {
                name: agg.aggregate(name).over(agg.frame(self._group, ["_piece"]))
                for name, agg in aggregates.items()
            }
        )
