"""Split a corpus into size-bounded shards by extendible hashing, using only built-in functions.

A bucket is a prefix of the document hashes, encoded as an integer with a leading 1 bit: bucket 1
holds everything, and bucket n splits into 2n and 2n + 1. Only buckets over the limit are split, so
as the corpus grows, a document either stays in its shard or moves to a descendant of that shard.

The directory maps every prefix of a given length to its bucket. The few prefixes that are still
oversized at that length overflow to another page of longer prefixes, so a single deep bucket does
not repeatedly double the whole directory.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from pricemill.llm.documents import (
    salt_duplicates,
    unwrap_docs,
    sanitized_text,
    wrap_docs,
)
from pricemill.operators.staging import ScratchSpace, materialize

SHARD_BYTES = 16 << 20
HASH_BITS = 62

_SPARE_BITS = 2
_BITS_PER_PAGE = 8


class DirectoryPage(NamedTuple):
    """A directory page mapping each `prefix` of `depth` bits to its `shard`, null if oversized."""

    depth: int
    entries: DataFrame


def _with_hash_paths(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return each `doc` with its `n_bytes` and `path`, plus the approximate total size in bytes.

    The path is the document's deepest possible bucket: a leading 1 followed by all its hash bits.
    """
    size = octet_length(sanitized_text()).cast("long").alias("n_bytes")
    hashed = wrap_docs(docs, size, xxhash64("doc_id", sanitized_text()).alias("hash"))
    rows, total = salt_duplicates(
        hashed, "hash", greatest("n_bytes", lit(1)), max_bytes
    )
    path = shiftrightunsigned("hash", 64 - HASH_BITS) + (1 << HASH_BITS)
    return rows.select("doc", "n_bytes", path.alias("path")), total


def _prefix(depth: int) -> Column:
    return shiftright("path", HASH_BITS - depth).alias("prefix")


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add `n_bytes`, `hash_path`, `shard_id`, `shard_depth` and `shard_bytes` to each row.

    A row's size is the UTF-8 byte length of its text, or 0 for null or empty text. The hash covers
    both id and text, which spreads out duplicate texts and rows with a shared or missing id.
    Duplicate rows stay together if they fit in one shard and are salted otherwise. A shard of
    exactly `max_bytes` is not split. A shard exceeds the limit only if it is one oversized text.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold a byte")

    def join_page(rows: DataFrame, page: DirectoryPage) -> DataFrame:
        entries = page.entries.withColumnRenamed("shard", "found")
        joined = rows.withColumn("prefix", _prefix(page.depth)).join(
            entries, "prefix", "left"
        )
        return joined.withColumn("shard", coalesce("shard", "found")).drop("found")

    rows, total_bytes = _with_hash_paths(docs, max_bytes)
    directory = build_directory(rows, total_bytes, max_bytes)
    assigned = reduce(join_page, directory, rows.withColumn("shard", lit(None)))
    fields = {f"shard_{name}": f"shard.{name}" for name in ("id", "depth", "bytes")}
    return unwrap_docs(assigned, {"n_bytes": "n_bytes", "hash_path": "path", **fields})


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write each shard as one Parquet file in `path/shard_id=N`, and return the written rows.

    Rows are sorted by hash within each shard, which gives a reproducible pseudorandom order.
    `path` must not exist yet.
    """
    assigned = assign_shards(docs, max_bytes)
    sorted_rows = assigned.repartition("shard_id").sortWithinPartitions(
        "shard_id", "hash_path"
    )
    sorted_rows.write.partitionBy("shard_id").parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def build_directory(
    rows: DataFrame, total_bytes: int, max_bytes: int
) -> list[DirectoryPage]:
    """Build the directory pages for rows with `path` and `n_bytes`.

    The first page is sized from `total_bytes` and is usually the only one.
    """
    pages = []
    with ScratchSpace() as scratch:
        pending = scratch.materialize(rows.select("path", "n_bytes"))
        min_depth, depth = 0, (total_bytes // max_bytes).bit_length() + _SPARE_BITS
        while True:
            pages.append(
                DirectoryPage(
                    depth, materialize(_entries(pending, min_depth, depth, max_bytes))
                )
            )
            oversized = pages[-1].entries.where("shard IS NULL")
            if oversized.isEmpty():
                return pages
            overflow = pending.withColumn("prefix", _prefix(depth)).join(
                oversized, "prefix", "left_semi"
            )
            pending = scratch.materialize(overflow.drop("prefix"), replacing=pending)
            min_depth, depth = depth + 1, min(depth + _BITS_PER_PAGE, HASH_BITS)


def _entries(sizes: DataFrame, min_depth: int, depth: int, max_bytes: int) -> DataFrame:
    """Map each `depth`-bit prefix to its shallowest leaf bucket at `min_depth` or deeper."""
    aggregates = [
        F.sum("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    prefixes = sizes.selectExpr("*", "path AS low", "path AS high").groupBy(
        _prefix(depth)
    )
    ancestors = (
        prefixes.agg(*aggregates)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(depth))))
        .withColumn("id", expr(f"shiftright(prefix, {depth} - depth)"))
    )
    eligible = (
        ancestors.groupBy("id", "depth")
        .agg(*aggregates)
        .where(f"n_bytes <= {max_bytes} OR low = high")
        .selectExpr("id", "struct(id, depth, n_bytes AS bytes) AS shard")
    )
    candidates = ancestors.select("prefix", "id").join(eligible, "id", "left")
    return candidates.groupBy("prefix").agg(F.min("shard").alias("shard"))
