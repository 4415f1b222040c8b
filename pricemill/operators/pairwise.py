"""Aggregate metrics for co-occurring members without exploding each group into pairs.

Each task reads an Arrow batch of complete groups and, one member at a time, aggregates its
comparisons with each of its neighbours. Memory use is linear in the batch size, and only one row
per pair per batch is shuffled, regardless of how many groups the pair shares.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

_PAIR_METRIC_TYPES = {
    "shared": "bigint",
    "a_lower": "bigint",
    "b_lower": "bigint",
    "difference": "bigint",
    "closeness": "double",
}

# Lets executors run the batch function without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sum_by(indices: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    totals = np.zeros(size, dtype=values.dtype)
    np.add.at(totals, indices, values)
    return totals


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def _aggregate_pair_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Groups are contiguous and sorted by member, so neighbours with higher IDs follow an entry.
        group_sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        values = batch["values"].flatten().to_numpy()
        weights = np.repeat(1 / group_sizes, group_sizes)
        num_following = (
            np.repeat(np.cumsum(group_sizes), group_sizes) - np.arange(len(members)) - 1
        )

        sort_idx = np.argsort(members)
        for positions in np.split(
            sort_idx, np.flatnonzero(np.diff(members[sort_idx])) + 1
        ):
            a_idx = np.repeat(positions, num_following[positions])
            b_idx = _concat_ranges(positions + 1, num_following[positions])
            neighbours, pair_idx = np.unique(members[b_idx], return_inverse=True)
            num_pairs = len(neighbours)
            difference = values[a_idx] - values[b_idx]
            yield pa.record_batch(
                {
                    "a": np.full(num_pairs, members[positions[0]]),
                    "b": neighbours,
                    "shared": np.bincount(pair_idx, minlength=num_pairs),
                    "a_lower": np.bincount(
                        pair_idx[difference < 0], minlength=num_pairs
                    ),
                    "b_lower": np.bincount(
                        pair_idx[difference > 0], minlength=num_pairs
                    ),
                    "difference": _sum_by(pair_idx, num_pairs, difference),
                    "closeness": _sum_by(pair_idx, num_pairs, weights[a_idx]),
                }
            )


def aggregate_pairs(
    df: DataFrame, group_cols: Sequence[str], member_col: str, value_col: str
) -> DataFrame:
    """Return one row per pair of members `a` < `b` that co-occur in at least one group.

    `shared` counts the common groups, and `a_lower` and `b_lower` count those where that member has
    the lower value. `difference` sums a's value minus b's, and `closeness` sums 1 / group size.

    `member_col` and `value_col` must be non-null bigint columns, and members must be unique within
    a group. Designed for a fixed set of members across any number of groups.
    """
    entries = sort_array(collect_list(struct(member_col, value_col))).alias("entries")
    groups = df.groupBy(*group_cols).agg(entries).where("size(entries) > 1")
    schema = ", ".join(
        ["a bigint", "b bigint", *map(" ".join, _PAIR_METRIC_TYPES.items())]
    )
    return (
        groups.selectExpr(
            f"entries.{member_col} AS members", f"entries.{value_col} AS values"
        )
        .mapInArrow(_aggregate_pair_batches, schema)
        .withColumn("difference", col("difference").cast("decimal(20,0)"))
        .groupBy("a", "b")
        .agg(*[F.sum(name).alias(name) for name in _PAIR_METRIC_TYPES])
    )
