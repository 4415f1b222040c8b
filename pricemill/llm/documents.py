"""Shared helpers for operators that process document DataFrames."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from pricemill.operators.staging import ScratchSpace, materialize

# Per-row overhead, so that rows with empty text still count towards the block size.
_ROW_BYTES = 16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Build the key that identifies and sorts documents: `doc_id` (nulls last), then a text hash.

    Only duplicate rows share a key. It is never null, so joins do not need null-safe equality.
    """
    doc_id = col("doc_id")
    text_hash = xxhash64(sanitized_text()).alias("text_hash")
    return struct(doc_id.isNull().alias("no_id"), doc_id, text_hash).alias("row_key")


def wrap_docs(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a `doc` struct alongside `columns` to avoid column name collisions."""
    return docs.select(struct("*").alias("doc"), *columns)


def unwrap_docs(df: DataFrame, results: Mapping[str, Column | str]) -> DataFrame:
    """Flatten the `doc` struct and add the `results` columns, replacing fields of the same name."""
    fields = df.schema["doc"].dataType.names
    columns = {name.lower(): col("doc")[name].alias(name) for name in fields}
    for name, value in results.items():
        columns[name] = (col(value) if isinstance(value, str) else value).alias(name)
    return df.select(*columns.values())


def salt_duplicates(
    df: DataFrame, hash_col: str, weight: Column, max_weight: int
) -> tuple[DataFrame, int]:
    """Salt skewed keys in `hash_col` and return the rows along with their total `weight`.

    Duplicate rows share a hash and would land in the same task. If their combined weight exceeds
    `max_weight`, each gets its own salted hash, which is materialised so that task retries see the
    same value. All other rows keep their hash.
    """
    key_stats_df = df.groupBy(hash_col).agg(
        F.sum(weight).alias("load"), count("*").alias("repeats")
    )
    is_skewed = (col("repeats") > 1) & (col("load") > max_weight)
    total_weight, has_skew = key_stats_df.agg(
        zeroifnull(F.sum("load")), bool_or(is_skewed)
    ).first()
    if not has_skew:
        return df, total_weight
    skewed_keys_df = materialize(key_stats_df.where(is_skewed).select(hash_col))
    salted_hash = xxhash64(hash_col, monotonically_increasing_id())
    salted_df = materialize(
        df.join(skewed_keys_df, hash_col, "left_semi").withColumn(hash_col, salted_hash)
    )
    return (
        df.join(skewed_keys_df, hash_col, "left_anti").unionByName(salted_df),
        total_weight,
    )


def assign_blocks(texts_df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Hash rows into blocks of about `block_bytes` of `text`; return the rows and the block count.

    The block count scales with the input size. Rows with the same text are distributed like any
    others, as are duplicates of a single row if they would fill more than a quarter of a block.
    """
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    hashed_df = texts_df.withColumn("block", xxhash64("doc_id", "text"))
    hashed_df, total_bytes = salt_duplicates(
        hashed_df, "block", row_bytes, block_bytes // 4
    )
    num_blocks = total_bytes // block_bytes + 1
    return hashed_df.withColumn("block", pmod("block", lit(num_blocks))), num_blocks


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space and eager shuffle cleanup for a job that materialises each step.

    Spark normally keeps shuffle files until garbage collection. Within this context they are
    deleted as soon as a step is written, so peak disk usage is that of the largest step rather
    than the sum of all steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with ScratchSpace() as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
