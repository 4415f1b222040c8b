"""Aggregate and join rows by key. Null is treated as a regular key value.

Reductions use aggregates, so map-side aggregation reduces a hot key to one row per task before the
shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, count, expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to the scan."""
    return rows.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def _pick_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [column for column in rows.columns if column not in (*keys, *order)]
    agg_expr = expr(
        f"{agg_func}(struct({', '.join([*order, *value_cols])})) AS _picked"
    )
    return rows.groupBy(*keys).agg(agg_expr).selectExpr(*keys, "_picked.*")


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order`. Select only the required columns beforehand."""
    return _pick_row_per_key(rows, keys, order, "max")


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by `order`. Select only the required columns beforehand."""
    return _pick_row_per_key(rows, keys, order, "min")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup_df` with null-safe equality. `lookup_df` must have one row per key.

    Spark broadcasts `lookup_df` only if it is estimated to be small. Otherwise the null-safe
    condition forces a shuffle on each side directly below the join, even if `lookup_df` was just
    grouped by `keys`. Adaptive query execution (AQE) needs that plan shape to split a hot key in
    `rows` across tasks.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def keys_with_presence(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the distinct keys of `rows`, with `output_col` flagging those also in `other_df`."""
    tagged_keys = rows.selectExpr(*keys, "false AS _other").union(
        other_df.selectExpr(*keys, "true")
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            bool_or("_other").alias(output_col), bool_and("_other").alias("_only_other")
        )
        .where("NOT _only_other")
        .drop("_only_other")
    )


def with_group_size(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per `key` as `output_col`, without moving a whole group to one task."""
    return lookup_join(rows, rows.groupBy(key).agg(count("*").alias(output_col)), [key])
